"""Ready-made queries: functions of a session and a folder that holds the raw tables as Parquet.

A query whose result SQL can state has that statement beside it, as a constant in DuckDB's dialect.
The tests run both and compare the rows. Queries that run a job let it write to a scratch folder.
"""
