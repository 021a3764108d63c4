"""Jobs that load tables with schema validation and audit their data."""
