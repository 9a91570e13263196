"""Structured Streaming versions of the log pipeline.

Each job reads the landed log (or raw log files) as a stream, keeps its
state in the checkpoint folder, and can be stopped and restarted at any
point: on restart it resumes from the last committed micro-batch.  Outputs
go either through Spark's exactly-once file sink (append-only results) or
through :func:`starmart.streaming.sinks.batch_versioned_writer`, which
stores each micro-batch once under its batch id so replays never duplicate
rows.
"""
