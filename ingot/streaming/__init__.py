"""Structured Streaming forms of ingest, deduplication, reports and the warehouse refresh.

A landing table whose load runs arrive as files in a folder is read as a
stream with :func:`landing_stream`; one file per trigger makes one
micro-batch per run when each run lands as one file.  Every query keeps its
progress in a checkpoint folder and can be stopped and restarted at will.
"""
