"""Entry points for all jobs and reports, each taking a SparkSession and a directory of input tables.

Jobs that write use a new scratch store and return the data read back from it, so inputs are never modified.
Each module has a matching `*_sql` module that computes the same results in DuckDB SQL as an independent check.
"""

from datetime import date

# Default run date. Queries treat the data as of the early morning of this day.
RUN_DATE = date(2023, 1, 1)
