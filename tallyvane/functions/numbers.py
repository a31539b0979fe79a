"""Column expressions for arithmetic, rounding and unit conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, format_string, when

ZERO_CELSIUS_IN_KELVIN = 273.15

# Binary size units in increasing powers of 1,024.
SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert Kelvin to degrees Celsius without rounding."""
    return kelvin - ZERO_CELSIUS_IN_KELVIN


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(F.abs(value) < float("inf"), value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient of integers or decimals, truncated towards zero."""
    return call_function("div", dividend, divisor)


def rounded_ratio(total: Column, count: Column, decimals: int) -> Column:
    """Round ``total / count`` to ``decimals`` places; return null unless ``count`` is positive.

    ``total`` must be an integer or decimal. Rounding uses only integer division, so an exact tie
    such as 1.005 always rounds away from zero, regardless of summation order.
    """
    scale = 10**decimals
    scaled_ratio = integer_divide(F.abs(total) * (2 * scale) + count, count * 2)
    return when(
        count > 0, when(total < 0, -scaled_ratio).otherwise(scaled_ratio) / scale
    )


def rounded_mean(value: Column, decimals: int = 2) -> Column:
    """Compute the exact mean of values cast to six decimals, rounded by :func:`rounded_ratio`."""
    return rounded_ratio(F.sum(value.cast("decimal(22,6)")), F.count(value), decimals)


def format_fixed_point(value: Column, decimals: int = 2) -> Column:
    """Format a number with exactly ``decimals`` decimal places and no negative zero."""
    return value.cast(f"decimal(38,{decimals})").cast("string")


def readable_size(size: Column) -> Column:
    """Format a byte count in the largest unit whose value is at least 1, e.g. ``1.50 KiB``."""

    def format_in_unit(power: int) -> Column:
        return format_string(f"%.2f {SIZE_UNITS[power]}", size / 1024**power)

    candidates = [
        when(size >= 1024**power, format_in_unit(power))
        for power in range(1, len(SIZE_UNITS))
    ]
    return coalesce(*reversed(candidates), when(size.isNotNull(), format_in_unit(0)))
