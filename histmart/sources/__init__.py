"""Data sources and sinks: the web service, the landing folder and Parquet tables."""
