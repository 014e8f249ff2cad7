"""Similarity thresholds as exact fractions, so rounding never drops a set at the threshold."""

from fractions import Fraction


def as_fraction(name: str, threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, got {threshold}")
    return Fraction(threshold).limit_denominator(10**6)


def ceil_product_sql(size_expr: str, factor: Fraction) -> str:
    """Return a SQL expression for ``size_expr`` times ``factor``, rounded up."""
    return f"((({size_expr}) * {factor.numerator} + {factor.denominator - 1}) DIV {factor.denominator})"
