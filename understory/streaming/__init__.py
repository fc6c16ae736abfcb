"""Structured Streaming jobs that process incoming readings and export files.

Readings are delivered at least once and can be days late, and none may be dropped. That rules out
watermarks, and without a watermark the state in executor memory would grow unbounded. Each job
therefore keeps its state in tables, written through ``foreachBatch`` and keyed by batch ID.
"""
