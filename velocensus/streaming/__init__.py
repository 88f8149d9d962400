"""Structured Streaming entry points.

They take the same arguments as the batch jobs, plus a ``TriggerConfig``. None uses a watermark,
because late data must never be dropped. Restarting a job with the same ``output_dir`` resumes it.
"""
