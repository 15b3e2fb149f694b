"""Structured Streaming versions of the incremental panel jobs.

Each job reads a file stream (panel rows or lake files), processes it micro-batch by
micro-batch with ``foreachBatch`` and keeps its progress in a checkpoint folder. What a batch
brings is added to a log and never overwritten, so a job may be stopped at any moment.
"""
