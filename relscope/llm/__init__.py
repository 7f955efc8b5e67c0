"""Spark jobs that prepare text corpora for training language models.

Nothing outside this package imports it.  ``relscope.llm.jobs`` has one
function per job, each taking ``(spark, base_dir)``; the modules beside it
hold the operators, which take and return DataFrames.
"""
