"""Structured Streaming versions of the incremental jobs.

Inputs arrive as Parquet files in a folder (landed page fetches, collected
records).  Each job reads the folder as a stream, keeps its state in Spark's
state store or in tables written per micro-batch, and writes to a sink that
is exactly-once across restarts from its checkpoint.
"""
