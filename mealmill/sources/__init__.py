"""Order data sources and storage: files, messages, zones and tables."""
