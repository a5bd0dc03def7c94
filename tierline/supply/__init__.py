"""Supply-chain warehouse jobs built from the library's components.

Every job is a function of ``(spark, data_dir)``. It reads the Parquet tables in that directory,
writes to a new, isolated workspace, and returns the written data or a report. Each module's
companion ``<module>_sql`` holds the equivalent DuckDB queries for jobs that can be expressed in SQL.
"""
