"""Micro-batch delivery: a trigger, a per-batch writer, and what happens when it fails."""

from quayside.streaming.delivery import DROP, DEAD_LETTER, FAIL, IngestStream, run_batches

__all__ = ["DROP", "DEAD_LETTER", "FAIL", "IngestStream", "run_batches"]
