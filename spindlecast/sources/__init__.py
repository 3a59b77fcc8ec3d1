"""Data sources and sinks: Parquet and CSV files, the telemetry server and the serving database."""
