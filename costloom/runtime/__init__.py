"""Runtime support for jobs: scratch space, commits and concurrent writes."""
