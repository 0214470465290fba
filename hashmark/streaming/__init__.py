"""Streaming jobs.

Each job is called like a batch job and returns its output table. By default it processes all available
data and stops; rerunning with the same ``output_dir`` resumes from the checkpoint. Spark replays the
last micro-batch after a failure, so all writes are idempotent. No watermarks are used, because
late-arriving rows must always be processed.
"""
