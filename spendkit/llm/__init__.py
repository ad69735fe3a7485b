"""Jobs that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and, where a job runs it on a
folder of tables, a ``*_job(spark, sf_dir)`` function that returns one row per
input row.  Nothing else in the library imports this subpackage.
"""
