"""Tenant-facing outputs: queued messages, the HTML cost report and workbooks."""
