"""Sources and sinks: raw tables, landing folders, incremental ingestion and catalog tables."""
