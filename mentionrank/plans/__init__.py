"""Batch jobs and reports. Each takes ``(spark, input_dir)`` and returns a DataFrame.

Jobs that write output also take ``lake_dir`` and ``run_stamp``. By default they write to a new
lake under the session's shared checkpoint directory and use the current time as the run stamp.
"""
