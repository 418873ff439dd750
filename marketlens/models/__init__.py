"""The star schema: staging, enrichment, the eight marts and their catalog."""
