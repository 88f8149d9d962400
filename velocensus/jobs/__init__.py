"""Batch entry points.

Every job takes ``(spark, input_dir)`` and returns its result as a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new subdirectory of the session's
checkpoint directory. Jobs never modify their input directory.
"""
