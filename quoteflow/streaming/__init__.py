"""Structured Streaming jobs driven by arriving pages, raw lines and notices.

Every job keeps its progress in a checkpoint folder and writes through sinks
that are idempotent per micro-batch (a replayed batch overwrites its own
output), so stopping and restarting never loses or repeats rows.
"""
