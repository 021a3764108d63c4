"""The recent customer activity table and the variants requested by its consumers."""
