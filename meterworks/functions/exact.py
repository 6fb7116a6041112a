"""Fixed-point sums and means that round like decimal arithmetic, with the performance of doubles.

Floating-point addition depends on row order: 0.125 can come out as 0.12499..., which changes rounded results by
0.01 between runs. ``DECIMAL(38, 9)`` avoids this but is many times slower. Instead, each value is split into
integer hundredths and a remainder in integer billionths. Doubles add integers exactly up to 2**53, so both
parts sum exactly in any order, for values with up to nine decimal places and totals of up to 1e13 kWh.

Digits beyond the ninth decimal place stay in the remainder, and values of 1e13 or more are stored entirely in it.
These are summed with ordinary floating-point precision, without intermediate overflow.

An unrounded result can be passed to another exact sum, which allows multi-level aggregation.
Inputs must be finite or null.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_HUGE_KWH = 1e13
# Scale factor for remainders. It is a power of two, so scaling loses no precision.
_SCALE_DOWN_FACTOR = 2.0**-64


def _round_half_away(value: Column) -> Column:
    """Round half away from zero. ``F.round`` is many times slower because it converts every double to a decimal.

    ``rint`` rounds ties to even, so the value is multiplied by 1 + machine epsilon to push ties away from zero.
    Very large values are not adjusted, as their last bit is a significant fraction. Adding zero turns -0.0 into 0.0.
    """
    return (
        F.rint(value * F.when(F.abs(value) < 2.0**50, 1 + 2.0**-52).otherwise(1.0))
        + 0.0
    )


def to_fixed_point_parts(kwh: Column | str) -> tuple[Column, Column]:
    """Split a value into integer hundredths and a scaled remainder in billionths (integral up to nine decimals)."""
    kwh = F.col(kwh) if isinstance(kwh, str) else kwh
    hundredths = F.when(F.abs(kwh) >= _HUGE_KWH, 0.0).otherwise(F.rint(kwh * 100.0))
    remainder = (kwh - hundredths / 100.0) * (1e9 * _SCALE_DOWN_FACTOR)
    rounded = F.rint(remainder / _SCALE_DOWN_FACTOR) * _SCALE_DOWN_FACTOR
    # Allow for a few ULPs of floating-point representation error, which the subtraction amplifies.
    tolerance = F.abs(kwh) * (1e-6 * _SCALE_DOWN_FACTOR) + F.least(
        F.abs(rounded), F.lit(1e-4 * _SCALE_DOWN_FACTOR)
    )
    return hundredths, F.when(
        F.abs(remainder - rounded) <= tolerance, rounded
    ).otherwise(remainder)


def from_fixed_point_parts(
    hundredths: Column,
    remainder: Column,
    places: int | None,
    divisor: Column | None = None,
) -> Column:
    """Recombine fixed-point parts in units of the last retained decimal place, where ties are exactly representable."""
    scale = 2 if places is None else places
    if not 2 <= scale <= 9:
        raise ValueError(f"places must be between 2 and 9, not {places}")
    units = hundredths * 10.0 ** (scale - 2) + remainder / (
        10.0 ** (9 - scale) * _SCALE_DOWN_FACTOR
    )
    large_value = remainder / 1e9
    if divisor is not None:
        units = F.try_divide(units, divisor)
        large_value = F.try_divide(large_value, divisor)
    regular_value = (units if places is None else _round_half_away(units)) / 10.0**scale
    return F.when(F.abs(remainder) < 1e15, regular_value).otherwise(
        large_value / _SCALE_DOWN_FACTOR
    )


def _round_to_billionths(remainder: Column) -> Column:
    return F.when(
        F.abs(remainder) < 1,
        F.rint(remainder / _SCALE_DOWN_FACTOR) * _SCALE_DOWN_FACTOR,
    ).otherwise(remainder)


def exact_sum(
    kwh: Column | str, places: int | None = None, over: WindowSpec | None = None
) -> Column:
    """Return the sum per group, or per window if ``over`` is set. Ties round away from zero. Null if no values."""
    part_sums = [F.sum(part) for part in to_fixed_point_parts(kwh)]
    return from_fixed_point_parts(
        *(part_sums if over is None else [total.over(over) for total in part_sums]),
        places,
    )


def exact_mean(kwh: Column | str, places: int | None = None) -> Column:
    """Return the mean per group, or null if there are no values. Ties round away from zero."""
    return from_fixed_point_parts(
        *(F.sum(part) for part in to_fixed_point_parts(kwh)), places, F.count(kwh)
    )


def sum_of_quotients(kwh: Column) -> Column:
    """Sum non-terminating decimals per group, rounding only the total to nine decimal places."""
    hundredths, remainder = map(F.sum, to_fixed_point_parts(kwh))
    return from_fixed_point_parts(hundredths, _round_to_billionths(remainder), None)


def deterministic_mean(value: Column | str) -> Column:
    """Return the group mean of values rounded to nine decimal places. The result is bit-identical in any row order."""
    hundredths, remainder = to_fixed_point_parts(value)
    return from_fixed_point_parts(
        F.sum(hundredths), F.sum(_round_to_billionths(remainder)), None, F.count(value)
    )


def exact_ratio(
    total: Column | str, count: Column | str, places: int | None = None
) -> Column:
    """Compute the mean from an unrounded total and its count. Return null if the count is 0."""
    return from_fixed_point_parts(
        *to_fixed_point_parts(total),
        places,
        F.col(count) if isinstance(count, str) else count,
    )


def round_kwh(kwh: Column | str, places: int = 2) -> Column:
    """Round a double using decimal semantics, with ties away from zero, e.g. 1.005 rounds to 1.01."""
    return from_fixed_point_parts(*to_fixed_point_parts(kwh), places)
