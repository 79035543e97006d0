"""examlake: Spark jobs for national exam microdata.

Reads delivered exam files, curates them, publishes a state-partitioned
Parquet table with a catalog entry, and answers questions about educational
inequality on it. Everything is built on Spark's DataFrame API.
"""

__version__ = "0.1.0"
