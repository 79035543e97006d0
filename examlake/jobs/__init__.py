"""Jobs that read the tables of a data folder and return a result DataFrame.

Every job takes ``(spark, data_dir, **parameters)``; ``data_dir`` holds one
Parquet dataset per table (``exam_entries.parquet``, ``exam_published.parquet``
and so on).
"""
