"""Generic DataFrame operators with no marketplace-specific logic."""
