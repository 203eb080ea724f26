"""Data sinks: tables with idempotent writes, key-value stores and quarantine outputs."""
