"""Numeric column expressions.

All of them are plain Spark expressions, so they stay inside whole-stage
code generation. Divisions go through ``try_divide`` because ANSI mode raises
on a zero divisor, and NaN is turned into NULL where it enters, since Spark
treats NaN as a value that sorts above every number and poisons averages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# no exponent, no NaN or infinity.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    c = _col(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


# ASCII whitespace removed by strip_whitespace: space, tab, LF, CR, VT, FF.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, tabs included.

    Spark's one-argument ``trim`` removes spaces only.
    """
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number; NULL text gives False."""
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL), F.lit(False))


def sigmoid(x: Column | str, center: float = 0.0, scale: float = 1.0) -> Column:
    """Logistic curve ``1 / (1 + e^-((x - center) / scale))``.

    A very negative argument overflows ``exp`` to infinity, which gives 0.0
    rather than an error.
    """
    z = (_col(x) - F.lit(float(center))) / F.lit(float(scale))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def percent_saving(base: Column | str, candidate: Column | str) -> Column:
    """``(base - candidate) / base * 100`` as a double; NULL on a zero base.

    Negative values are valid: the candidate is longer than the base.
    """
    b = _col(base).cast("double")
    c = _col(candidate).cast("double")
    return F.try_divide(b - c, b) * F.lit(100.0)


def rounded_percent_saving(base: Column | str, candidate: Column | str, digits: int = 1) -> Column:
    """Exact ``(base - candidate) / base * 100`` rounded half away from zero.

    Both inputs are integers, so the quotient is a rational number; it is
    rounded with integer arithmetic, which avoids rounding twice. NULL on a
    NULL input or a zero base. The result is a decimal with ``digits`` places.
    """
    b = _col(base).cast("long")
    c = _col(candidate).cast("long")
    num = (b - c) * F.lit(10 ** (digits + 2))
    # |num| / |b| rounded half up is floor((2|num| + |b|) / (2|b|))
    q = _int_div(F.abs(num) * 2 + F.abs(b), F.abs(b) * 2)
    signed = F.when((num < 0) != (b < 0), -q).otherwise(q)
    scaled = signed.cast("decimal(20,0)") / F.lit(10 ** digits)
    return F.when(b != 0, scaled.cast(f"decimal(10,{digits})"))


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of a non-negative long by a positive long; NULL on zero.

    Operands stay below 2**53, so the double quotient of an exact multiple
    is exact.
    """
    return F.try_divide(a - F.pmod(a, b), b).cast("long")


def weighted_sum(terms: Sequence[tuple[float, Column | str]]) -> Column:
    """Sum of ``weight * value``, left to right; any NULL value gives NULL."""
    total = None
    for w, v in terms:
        t = F.lit(float(w)) * _col(v)
        total = t if total is None else total + t
    return total


def clip(c: Column | str, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clip into ``[lo, hi]`` keeping NULL as NULL.

    ``least(greatest(NULL, 0), 1)`` would turn NULL into 0.
    """
    c = _col(c)
    return F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c)


def exact_mean(column: Column | str, scale: int = 4) -> Column:
    """Mean of decimals of up to ``scale`` places as a double.

    The sum and the division are decimal, so equal values have exactly their
    own mean, however many there are and in whatever order they come.
    """
    c = F.col(column) if isinstance(column, str) else column
    return (F.sum(c.cast(f"decimal({14 + scale},{scale})")) / F.count(c).cast("decimal(10,0)")).cast("double")
