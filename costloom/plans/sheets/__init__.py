"""File-level ingestion, validation and diffing of fetched sheets and uploads."""
