"""Table readers with declared schemas, the working extracts and stores."""
