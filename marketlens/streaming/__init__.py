"""Streaming jobs that update tables incrementally. Late-arriving rows are never dropped.

Each job can be stopped at any point and restarted with the same target. Its output does not
depend on batch boundaries, batch order or restarts.
"""
