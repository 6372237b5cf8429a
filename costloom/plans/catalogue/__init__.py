"""Cost catalogue maintenance: uploads, accepted and automatic updates, history and backfill."""
