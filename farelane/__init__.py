"""farelane: batch ELT and analytics for monthly trip records on Spark.

The package lands monthly trip files, loads them into typed, month-partitioned
tables while tolerating a bounded number of bad records, lays tables out for
pruning, checks data quality, and answers count, revenue and top-k questions
over the trip fact tables and their zone dimension. Everything is expressed
with Spark's DataFrame and SQL APIs so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
