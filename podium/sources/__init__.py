"""Sources and sinks: Parquet tables, landed CSV and ZIP files, the table catalog."""
