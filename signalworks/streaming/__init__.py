"""Incremental jobs on Structured Streaming.

Micro-batches are handled in ``foreachBatch``: every write is partitioned by
the batch (epoch) id and overwrites only its own partition, so a retried
batch replaces its output instead of adding to it, and key state is read only
from earlier epochs. Late rows are never dropped.
"""
