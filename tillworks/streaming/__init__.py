"""Structured Streaming jobs that consume a feed and incrementally update stored tables.

No job sets a watermark: a late cancellation must still restock, so late rows are never dropped.
Results do not depend on arrival order, batch boundaries or restarts. Each job stores its tables
and checkpoint in ``target`` and resumes from there.
"""
