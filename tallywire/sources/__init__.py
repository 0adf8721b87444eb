"""Transaction data sources: stored tables, a message log and CSV exports."""
