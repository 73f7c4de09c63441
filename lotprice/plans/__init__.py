"""End-to-end jobs. Each public job takes ``(spark, data_dir)``, reads the
project tables stored under ``data_dir`` and returns a DataFrame."""
