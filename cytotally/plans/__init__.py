"""Ready-made queries that bind the operators to the trial's tables and standard cohorts.

Each takes a session and a data folder that holds ``<table>.parquet``; those that read only the five
study tables also take a store. A query that writes takes an ``output`` folder, by default a new one
in the cluster's shared folder.

Where plain SQL can state a result, ``sql/<query>.sql`` does so independently, in DuckDB's dialect,
and the tests compare the two.
"""
