"""Column expressions used by the ingestion and reporting jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Race start text is read with this pattern; a trailing literal zone makes the
# instant UTC whatever the session time zone is.
RACE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ssX"


def full_name(name: Column | str = "name") -> Column:
    """``forename + ' ' + surname`` of a name struct.

    Exactly one space and no trimming; NULL when either part, or the whole
    struct, is NULL (``concat`` propagates NULL, unlike ``concat_ws``).
    """
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def race_timestamp(date: Column | str = "date", time: Column | str = "time") -> Column:
    """Race start as a UTC timestamp from ``yyyy-MM-dd`` and ``HH:mm:ss`` text.

    NULL when either part is NULL or the text does not match the pattern
    exactly (placeholders such as ``\\N``, ``TBC``, ``14:00``, ``25:00:00`` or a
    leading space). A bad value never fails the job, even with ANSI mode on.
    """
    date = F.col(date) if isinstance(date, str) else date
    time = F.col(time) if isinstance(time, str) else time
    text = F.concat(date, F.lit(" "), time, F.lit("Z"))
    return F.try_to_timestamp(text, F.lit(RACE_TIME_PATTERN))


def audit_time(clock: datetime | Column | None = None) -> Column:
    """The load time stamped on written rows: one value per query.

    ``clock`` injects a fixed time (for reproducible loads and tests); by
    default the query's own ``current_timestamp()`` is used.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock.cast("timestamp")
    return F.lit(clock).cast("timestamp")


def position_score(position: Column | str = "position") -> Column:
    """Points for a top-ten place that ignore the official scale: 11 - position."""
    position = F.col(position) if isinstance(position, str) else position
    return (F.lit(11) - position).cast("int")


def wins(position: Column | str = "position") -> Column:
    """Aggregate: the number of rows with ``position = 1`` (0 if none)."""
    position = F.col(position) if isinstance(position, str) else position
    return F.count_if(position == 1)


def points_as_int(points: Column | str = "points") -> Column:
    """Points stored as INT, truncated toward zero (4.5 gives 4); NULL if not a number."""
    points = F.col(points) if isinstance(points, str) else points
    return points.try_cast("int")
