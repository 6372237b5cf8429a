"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a configured DataStreamWriter, so the caller chooses
the trigger. Progress is checkpointed in the workspace, so a restarted job resumes where it stopped. The
corresponding `stream_*` function replays a stored table through the job and returns the final result.
"""
