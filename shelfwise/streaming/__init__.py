"""Structured Streaming jobs over landed sale records.

Both jobs use ``foreachBatch`` with writes that are idempotent per batch id,
so a micro-batch replayed after a failure rewrites exactly what its first
attempt wrote; together with the stream's checkpoint (offsets of the files
consumed) a restart neither loses nor repeats records.
"""
