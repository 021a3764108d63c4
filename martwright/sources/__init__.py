"""Data sources and sinks: declared inputs, stored tables, the catalog and databases."""
