"""Structured Streaming versions of the jobs whose results should stay up to date.

Each function takes streaming DataFrames and a lake, and returns a ``StreamJob``. Results don't depend on arrival order
or micro-batch boundaries, and a stopped job resumes from its checkpoint without losing or duplicating rows.

Watermarks are not used: rows are entered months late, duplicates arrive far apart, and one mistyped year would advance
the watermark past all other events. Streaming deduplication therefore keeps one small state row per record; use the
RocksDB state store for these streams, as ``clinlake.session`` does.
"""
