"""Data I/O: schema definitions, table storage, and the CSV and JSON loaders."""
