"""Prep sheets: each tenant's purchases since the last run, in the prep centre's format."""
