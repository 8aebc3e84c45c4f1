"""End-to-end jobs. Each job function takes ``(spark, tables_dir)``, reads the tables it
needs from ``<tables_dir>/<name>.parquet`` and returns its result DataFrame."""
