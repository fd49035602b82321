"""End-to-end queries: each takes ``(spark, data_folder)`` and returns a DataFrame."""
