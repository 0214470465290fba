"""Batch jobs.

Each job takes a Spark session and an input directory and returns a DataFrame. Jobs that write output
also take ``output_dir``; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
