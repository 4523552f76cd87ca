"""Stacked ensembles for imbalanced binary labels, their evaluation, and the
time, memory and disk analytics of their runs, as PySpark DataFrame jobs.

Subpackages: ``sources`` (table reading and writing), ``functions`` (column
expressions), ``operators`` (DataFrame-in, DataFrame-out building blocks),
``plans`` (jobs of ``(spark, tables_dir)``) and ``streaming`` (incremental
versions of two reports).
"""
