"""Structured Streaming versions of the collector and the notice monitor.

Each stream reads landed feed files with an explicit schema and does its work
in ``foreachBatch``: every micro-batch output is written as the partition of
its batch id with dynamic partition overwrite, and state from earlier batches
is read only from partitions with a smaller id. A replayed batch (after a
restart from the checkpoint) therefore rewrites its own output instead of
adding to it, and nothing depends on where batch boundaries fall.
"""
