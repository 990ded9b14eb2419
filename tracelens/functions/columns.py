"""Small Column expressions shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelens.schema import US_PER_DAY, US_PER_HOUR, WINDOW_START


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def exact_mean(value: Column | str) -> Column:
    """Mean of a double column, summed as decimals: it does not depend on the
    order of the rows, so equal means are equal keys.  For values below 10**10
    with up to 18 decimal places."""
    value = F.col(value) if isinstance(value, str) else value
    return F.avg(value.cast("decimal(28,18)")).cast("double")


def exact_mean_sql(column: str) -> str:
    """:func:`exact_mean` in DuckDB's SQL: whole units of 10**-22, rounded half up."""
    units = f"replace(sum({column}::VARCHAR::DECIMAL(28, 18))::VARCHAR, '.', '')::HUGEINT"
    return f"(((20000 * {units} + count({column})) // nullif(2 * count({column}), 0))::VARCHAR || 'e-22')::DOUBLE"


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den``, null when ``den`` is 0 or null."""
    return F.lit(100.0) * ratio(num, den)


def trace_bucket(time: Column | str, width_us: int) -> Column:
    """Zero-based bucket number of a trace time, measured from the window start."""
    return F.floor((_c(time) - F.lit(WINDOW_START)) / F.lit(width_us)).cast("bigint")


def trace_day(time: Column | str) -> Column:
    return trace_bucket(time, US_PER_DAY)


def trace_hour(time: Column | str) -> Column:
    return trace_bucket(time, US_PER_HOUR)


def machine_id_text(col: Column | str) -> Column:
    """Machine ids compared as decimal text, the order used for event ties."""
    return _c(col).cast("string")
