"""Structured Streaming jobs over the feed of daily order extract files.

Each job reads the landing folder as a file stream with a fixed schema, keeps
its progress in a checkpoint, and runs until the available files are
processed (``trigger(availableNow=True)``); run it again to pick up new files.
Jobs that upsert or dedupe apply each micro-batch with ``foreachBatch``, in a
way that is safe to repeat, since a micro-batch is replayed after a failure.
"""
