"""Reading and writing topics, tables and CSV exports."""
