"""Data quality checks for sheets, catalogues and exports."""
