"""Batch jobs for the lake: ingest, curate, load, report, publish, and the end-to-end refresh.

Functions taking ``(spark, data_dir)`` run a job on the input tables in that directory and return
its result. Jobs that write data also take ``lake_dir``; if omitted, they use a temporary lake.
"""
