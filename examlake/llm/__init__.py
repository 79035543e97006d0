"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface over DataFrames and,
where a data folder is enough to run it, a job taking ``(spark, data_dir)``.
Nothing else in the library imports this subpackage.
"""
