"""End-to-end jobs over the property-sale tables.

Every public job takes ``(spark, base_dir)``, where ``base_dir`` holds one
Parquet table per source, and returns a DataFrame.
"""
