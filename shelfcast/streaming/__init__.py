"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark, because sales can arrive months late and must still be counted. Per-pair totals are therefore
stored in the output tables rather than Spark's state store, where they could never be evicted. Each job checkpoints
inside its output folder and commits by micro-batch ID, so replaying a batch after a restart is idempotent.
"""
