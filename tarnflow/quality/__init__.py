"""Data quality reports for topic payloads, raw files and the processed zone."""
