"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller sets the trigger
and starts the query. Checkpoints are stored in the warehouse alongside the output tables, so a
restarted job resumes without losing or duplicating rows.

Postings must be processed no matter how late they arrive, so no job uses a watermark.
"""
