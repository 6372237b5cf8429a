"""Readers for the input tables, CSV files, registry, watermarks and listing template."""
