"""Entry points for all reports, analyses and jobs, taking a Spark session and a vault or its path.

These are the named queries run by ``python -m draftwatch query``. Queries that compute ages also
take ``as_of``, and overdue queries take ``grace_days``. The CLI passes the current time, while the
functions default to a fixed timestamp so that results are reproducible for a given input. To set
other parameters, call the functions in ``plans``, ``jobs``, ``streaming`` and ``models`` directly.
Jobs that write tables use a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date, datetime

# Default reference timestamp for age calculations in the named queries.
AS_OF = datetime(2024, 3, 15, 0, 30)
# Start date for historical queries.
FIRST_DAY = date(2019, 1, 1)
