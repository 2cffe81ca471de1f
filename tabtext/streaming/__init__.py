"""Structured Streaming jobs over files arriving in a landing folder.

Every job checkpoints its progress, so a restart after a stop neither loses
nor repeats an input file.  Stateless jobs (cleaning, scoring) append to a
Parquet folder with Spark's exactly-once file sink.  Running aggregates keep
their state in the state store (no watermark: late rows are never dropped)
and publish changed groups to a result log, one folder per micro-batch,
written idempotently so a replayed batch overwrites itself.
"""
