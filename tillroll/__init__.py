"""tillroll: weekly retail order batches, cleaned, loaded and reported on Spark.

The package turns landed order-line records into a clean, partitioned
transactions table and computes the weekly, historical, audit and
recommendation reports from it. Every operator is a plain function of
DataFrames built from Spark's own expressions, so Catalyst can prune,
push down and plan the whole job.

Layout:

- ``functions``  column expressions shared by the operators (text, numbers, batch ids)
- ``sources``    readers for the landed feed, the uploaded files and the run ledger
- ``operators``  the cleaning, audit, report, trend and basket operators
- ``sinks``      writers for the partitioned table, quarantines and CSV reports
- ``plans``      whole jobs and queries that read tables from a folder
- ``streaming``  the same cleaning and reports kept up to date from a stream
"""

__version__ = "0.1.0"
