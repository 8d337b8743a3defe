"""Jobs: load the input tables from a folder, run an analysis, write what it must write.

Every job takes ``(spark, root)`` plus keyword parameters with reproducible defaults.
"""
