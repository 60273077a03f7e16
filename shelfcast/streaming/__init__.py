"""Structured Streaming jobs.

Sinks are idempotent change logs: each micro-batch writes what it changed under its
own ``batch_id`` folder with overwrite, so a batch replayed after a failure rewrites
the same files, and the stream's checkpoint records which input files were consumed.
Readers resolve a log to the current table with the same rule the batch jobs use, so
the streamed result equals the batch result whatever the batch sizes or restarts.
"""
