"""Incremental versions of the extract: stream-static joins and upserted tables."""
