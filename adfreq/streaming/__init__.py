"""Structured Streaming jobs over the ad log.

Micro-batches are folded into stored tables by ``foreachBatch``.  Each batch
writes snapshot ``batch_id + 1`` of every table it changes and skips a
snapshot that is already committed, so a batch replayed after a stop is
applied exactly once; the query's checkpoint holds the source progress.
"""
