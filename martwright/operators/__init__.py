"""Reusable DataFrame transformations and table writes, independent of the shop's data model."""
