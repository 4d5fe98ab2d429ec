"""Structured Streaming jobs that maintain tables incrementally.

Late readings are never dropped, and an overwrite may lower a value published long ago. Watermarked
state supports neither requirement, and per-second state without a watermark grows unbounded on the
executors. The jobs therefore store this state in keyed tables on shared storage, sorted by lookup
key. Each micro-batch reads only the pages containing the affected groups and recomputes those
groups; the first batch, often a large backlog, skips the lookup. Every batch is safe to replay,
as Spark does after a crash.

Every job takes its input streams, an output table path, a checkpoint directory and a trigger
``interval``. With ``interval=None`` it processes all available data and stops. Companion tables
are stored alongside the output table.
"""
