"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(``notifications.parquet``, ``notifications_prior.parquet``,
``notification_revisions.parquet``, ``municipalities.parquet``) and returns a
DataFrame. SQL constants beside a job state the same result for a SQL engine
(DuckDB) over those tables and serve as its test."""
