"""Every job and analysis, exposed as a function of a SparkSession and a snapshot directory.

Analyses read the snapshot in place. Jobs that write get a fresh lake, restored from the snapshot
into the cluster's shared directory, so they can be tested without modifying existing data. Each
module has a ``_sql`` counterpart that computes the same results in DuckDB as an independent check.
"""
