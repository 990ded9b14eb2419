"""Decimal rounding of doubles as plain Column arithmetic.

Two rounding rules appear in the analyses:

* ``round_half_even_exact`` rounds to the nearest multiple of ``10**-d`` of
  the double's *exact binary value*, ties to even.  This is what Python's
  ``round(x, d)`` does.  Spark's ``bround`` and ``format_number`` work on a
  decimal rendering of the double instead and disagree on values such as
  0.295 or 0.0005.
* ``round_half_up`` rounds the double's shortest decimal form half away from
  zero, which is exactly Spark's ``round``.

``round_half_even_exact`` stays inside whole-stage code generation: it forms
the product ``x * 10**d`` as an unevaluated sum ``p + err`` of two doubles
(Dekker's error-free product), so the comparison with the half-way point is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, Veltkamp splitting constant
_EXACT_LIMIT = 4503599627370496.0  # 2**52: beyond it a double has no fraction


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    return hi, a - hi


def round_half_even_exact(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` places on the exact binary value, ties to even."""
    x = F.col(x) if isinstance(x, str) else x
    scale = F.lit(float(10 ** digits))
    p = x * scale
    x_hi, x_lo = _split(x)
    s_hi, s_lo = _split(scale)
    err = ((x_hi * s_hi - p) + x_hi * s_lo + x_lo * s_hi) + x_lo * s_lo
    k = F.floor(p).cast("double")
    frac = p - k
    half = F.lit(0.5)
    tie_up = F.when(F.pmod(k, F.lit(2.0)) == 0, F.lit(0.0)).otherwise(F.lit(1.0))
    bump = (F.when(frac > half, 1.0)
            .when(frac < half, 0.0)
            .when(err > 0, 1.0)
            .when(err < 0, 0.0)
            .otherwise(tie_up))
    rounded = (k + bump) / scale
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(x) | (F.abs(p) >= F.lit(_EXACT_LIMIT)), x)
            .otherwise(rounded))


def round_half_up(x: Column | str, digits: int) -> Column:
    """Round the shortest decimal form half away from zero (Spark ``round``)."""
    x = F.col(x) if isinstance(x, str) else x
    return F.round(x, digits)
