"""Structured Streaming loads of bank files as they arrive.

Each stream processes micro-batches with ``foreachBatch``: the batch logic is
the same DataFrame code as the batch jobs, the stored tables are the state,
and every write replaces the partitions of the files it holds (dynamic
partition overwrite), so a micro-batch replayed after a failure writes
nothing twice.  The checkpoint folder records which files were processed, so
a restarted stream resumes after the last completed micro-batch.
"""
