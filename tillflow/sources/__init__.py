"""Inputs: the Parquet tables jobs read, landed CSV files split into records
and typed staging rows, parallel JDBC reads, and the staging-table load."""
