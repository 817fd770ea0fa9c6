"""Predefined queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables and is never modified. Queries that run a job use a new scratch
workspace, which isolates them from each other; use `flybyte.plans` or the CLI to work with a
persistent store. Each module has a matching `*_sql` module with equivalent DuckDB SQL for the tests.
"""

from datetime import date

from flybyte.dates import DateRange, last_sunday, training_cutoff

# The default run date is fixed so that query results are reproducible.
RUN_DATE = date(2025, 6, 30)
PAST_RUN_DATES = DateRange(date(2025, 1, 6), RUN_DATE)
CUTOFF = training_cutoff(last_sunday(RUN_DATE))
