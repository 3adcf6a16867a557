"""Column expressions for exact arithmetic, time spans and ordering.

All helpers return built-in Spark expressions, so they run inside whole-stage code generation on the executors.

Rounded ratios are computed on integers. Dividing two decimals first and rounding afterwards rounds twice (the
division already rounds at its result scale), which can move a value such as 2.19949999... to 2.200; the integer
form ``floor((2|a| * 10^k + b) / 2b)`` rounds exactly once, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INT = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative integral decimals a and positive b."""
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def round_ratio(numerator, denominator, places: int, precision: int = 20) -> Column:
    """``round(numerator / denominator, places)``, halves away from zero, exact.

    Both operands must hold integral values (counts, or money already scaled to cents). The result is a
    ``decimal(precision, places)``; it is NULL when either operand is NULL or the denominator is 0.
    """
    a = _col(numerator).cast(_INT)
    b = _col(denominator).cast(_INT)
    sign = F.signum(a) * F.signum(b)
    abs_a, abs_b = F.abs(a), F.abs(b)
    scale = F.lit(10 ** places).cast(_INT)
    quotient = _floor_div(abs_a * scale * 2 + abs_b, abs_b * 2)
    value = (quotient * sign.cast(_INT)).cast(_INT) / scale
    return F.when(b != 0, value.cast(DecimalType(precision, places)))


def cents(money) -> Column:
    """A ``decimal(p,2)`` amount as an integral number of cents."""
    return (_col(money) * 100).cast(_INT)


def round_mean(total, count, places: int, total_scale: int = 0, precision: int = 20) -> Column:
    """Exact mean ``total / count`` rounded once to ``places``; ``total`` may carry ``total_scale`` decimals."""
    numerator = (_col(total) * (10 ** total_scale)).cast(_INT)
    denominator = _col(count).cast(_INT) * (10 ** total_scale)
    return round_ratio(numerator, denominator, places, precision)


def percent(part, whole, places: int, precision: int = 20) -> Column:
    """``100 * part / whole`` rounded once to ``places``; NULL when ``whole`` is 0 or NULL."""
    return round_ratio(_col(part).cast(_INT) * 100, whole, places, precision)


def ratio_double(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL.

    The operands are exact sums and counts; one floating division keeps the full double precision, whereas a
    decimal quotient would already be cut to six places.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d)


def month_start(ts) -> Column:
    """First day of the calendar month of a zone-less timestamp, as a date."""
    return F.trunc(_col(ts), "month")


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds, keeping the time of day; NULL if either side is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def mean_seconds(sum_micros, count) -> Column:
    """Mean duration in seconds from a sum of microseconds and a count of non-NULL spans."""
    n = _col(sum_micros).cast("double")
    d = _col(count).cast("double")
    return F.when(d != 0, n / d / 1000000.0)


def sum_micros(micros) -> Column:
    """Overflow-safe aggregate sum of microsecond spans (a ``long`` sum of long spans overflows at scale)."""
    return F.sum(_col(micros).cast("decimal(20,0)"))


def money_text(money) -> Column:
    """An amount as text with comma-grouped thousands and exactly two decimals, such as ``1,234.50``."""
    return F.format_number(_col(money), 2)
