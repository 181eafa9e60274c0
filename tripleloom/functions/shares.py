"""Thresholds on ratios of counts."""

from fractions import Fraction

from pyspark.sql import Column


def meets_min_share(count: Column, min_share: Fraction, total: Column) -> Column:
    """Check `count >= min_share * total`, using integer arithmetic to avoid rounding errors."""
    return count * min_share.denominator >= total * min_share.numerator
