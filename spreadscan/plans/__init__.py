"""End-to-end jobs. Each ``*(spark, data_dir, ...)`` function reads the stored input
tables from ``data_dir`` and returns the job's result as a DataFrame."""
