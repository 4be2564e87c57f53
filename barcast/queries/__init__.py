"""All jobs and reports, exposed as functions that take a SparkSession and a directory of input tables.

Jobs write to a new scratch directory, so these functions suit exploration and testing. For production runs,
use :mod:`barcast.jobs`, :mod:`barcast.streaming` or the CLI, which accept a persistent output location.

Most functions have a DuckDB reference query that computes the same result, written for clarity rather
than scalability. The tests compare the two.
"""
