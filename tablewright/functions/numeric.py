"""Range checks, clipping and binning. All functions propagate null values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, try_divide, when

from tablewright.functions.constants import constant_array

Bound = Column | float | None

# Differences below this threshold are treated as floating-point error.
TOLERANCE = 1e-9


def clip(value: Column, low: Bound, high: Bound) -> Column:
    """Clip ``value`` to ``[low, high]``. A null bound leaves that side unbounded."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def null_when(value: Column, condition: Column) -> Column:
    """Return null where ``condition`` is true, and ``value`` where it is false or null."""
    return when(condition, None).otherwise(value)


def null_outside_range(
    value: Column, low: Bound = None, high: Bound = None, closed: str = "both"
) -> Column:
    """Set out-of-range values to null. ``closed`` selects the inclusive bounds: both, left, right or neither."""
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError(f"Unknown value for closed: {closed}")
    too_low = value < low if closed in ("both", "left") else value <= low
    too_high = value > high if closed in ("both", "right") else value >= high
    return null_when(value, too_low | too_high)


def deficit(value: Column, target: float) -> Column:
    """Return ``target - value``, floored at 0."""
    return clip(target - value, 0.0, None)


def excess(value: Column, target: float) -> Column:
    """Return ``value - target``, floored at 0."""
    return clip(value - target, 0.0, None)


def zero_below(value: Column, threshold: float = TOLERANCE) -> Column:
    """Replace ``value`` with 0 where its absolute value is below ``threshold``."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def bin_by_edges(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str] | None = None,
    right: bool = True,
) -> Column:
    """Bin ``value`` by ``edges`` and return the bin label, or null if it is out of range.

    Bins include their right edge, or their left one if ``right`` is false. Labels default to ``(5, 7]`` or ``[5, 7)``.
    """
    intervals = list(pairwise(edges))
    if labels is None:
        labels = [
            f"({low:g}, {high:g}]" if right else f"[{low:g}, {high:g})"
            for low, high in intervals
        ]
    return coalesce(
        *[
            when(
                (
                    (value > low) & (value <= high)
                    if right
                    else (value >= low) & (value < high)
                ),
                label,
            )
            for (low, high), label in zip(intervals, labels, strict=True)
        ]
    )


def bin_equal_width(
    value: Column, low: float, high: float, labels: Sequence[str]
) -> Column:
    """Assign ``value`` to an equal-width, right-closed bin between ``low`` and ``high`` and return the bin label.

    The first bin includes ``low``. If the bounds are equal, a matching value is assigned to the middle bin.
    """
    if low == high:
        return when(value == low, labels[(len(labels) - 1) // 2])
    # Multiply instead of dividing, so that rounding error cannot move an integer off a bin edge.
    scaled_offset = (value - low) * len(labels)
    bins = [
        when(scaled_offset <= (high - low) * bin_number, label)
        for bin_number, label in enumerate(labels, 1)
    ]
    return when(value >= low, coalesce(*bins))


def level_code(level: Column, levels: Sequence[str]) -> Column:
    """Ordinal-encode ``level`` as its 1-based position in ``levels``, or null if it is not listed."""
    position = array_position(constant_array(levels, "string"), level).cast("int")
    return when(position > 0, position)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers to 19 decimal places, avoiding floating-point rounding error. A zero divisor gives null."""
    return try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(18,0)")
    )
