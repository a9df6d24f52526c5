"""Compute p-values for correlation coefficients."""

from __future__ import annotations

import math
from decimal import Decimal, localcontext

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

MIN_P_VALUE = 1e-300


def two_sided_p_value(r: float, n: int) -> float:
    """Return the two-sided p-value of correlation ``r`` over ``n`` pairs, using Student's t-test.

    This is the regularized incomplete beta function at ``1 - r**2`` with parameters ``(n - 2) / 2`` and ``1 / 2``.
    """
    r_squared, half_dof = r * r, (n - 2) / 2
    if r_squared >= 1:
        return 0.0
    if r_squared == 0:
        return 1.0
    log_prefactor = (
        half_dof * math.log1p(-r_squared)
        + 0.5 * math.log(r_squared)
        - _log_beta_with_half(half_dof)
    )
    # For very large samples, 1 - r**2 is so close to 1 that a double would lose most of the precision of r**2.
    with localcontext(prec=50):
        x = Decimal(r_squared)
        a = Decimal(half_dof)
        b = Decimal("0.5")
        if r_squared > 1.5 / (half_dof + 2.5):
            p = math.exp(log_prefactor) * float(_beta_continued_fraction(1 - x, a, b))
        else:
            p = 1 - math.exp(log_prefactor) * float(_beta_continued_fraction(x, b, a))
    return p if p >= MIN_P_VALUE else 0.0


def _log_beta_with_half(a: float) -> float:
    """Compute log B(a, 1/2) with a shifted Stirling series, avoiding cancellation from subtracting log-gammas."""
    z = a + 20
    series = (
        math.log(z) / 2
        - 1 / (8 * z)
        + 1 / (192 * z**3)
        - 1 / (640 * z**5)
        + 17 / (14336 * z**7)
    )
    return (
        math.log(math.pi) / 2
        - series
        + sum(math.log1p(0.5 / (a + step)) for step in range(20))
    )


def _beta_continued_fraction(
    x: Decimal, a: Decimal, b: Decimal, depth: int = 400
) -> Decimal:
    """Evaluate the incomplete beta continued fraction (Abramowitz and Stegun 26.5.8) by backward recurrence."""
    tail = Decimal(1)
    for m in range(depth, -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        tail = 1 + odd_term / (1 + even_term / tail)
    return 1 / (a * tail)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Apply ``two_sided_p_value`` as a pandas UDF. Return null if ``r`` is missing or ``n`` is less than 3."""

    @pandas_udf("double")
    def p_values(coefficients: pd.Series, sample_sizes: pd.Series) -> pd.Series:
        pairs = zip(coefficients, sample_sizes)
        return pd.Series(
            [
                None if pd.isna(r) or n < 3 else two_sided_p_value(r, n)
                for r, n in pairs
            ],
            dtype="float64",
        )

    return p_values(r, n)
