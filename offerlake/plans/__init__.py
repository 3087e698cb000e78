"""Jobs: each reads the named tables under a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; jobs with side effects (Bronze batches,
Silver snapshots, table snapshots, outboxes) write them under the session's work
root (see :mod:`offerlake.storage`) and return what they wrote, read back.
"""
