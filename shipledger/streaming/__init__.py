"""Structured Streaming jobs that incrementally update stored datasets.

Changes can arrive weeks late and must not be dropped, so the streams use no event-time watermarks. They do not use
Spark's state store either. State is persisted in datasets partitioned by day or key range, and each micro-batch
reads only the partitions that its rows affect.
"""
