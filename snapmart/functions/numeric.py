"""Numeric column expressions: lenient parsing, guarded ratios and exact rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number, optionally signed, with surrounding
# whitespace allowed. Words such as 'NaN', 'Infinity' or 'n/a' do not match.
_NUMBER_TEXT = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def lenient_double(col: Column) -> Column:
    """Text (or any scalar) to double; anything that is not a number becomes NULL.

    '', 'n/a', 'NaN', 'unknown' and NULL give NULL; ' 12.5 ' and '1e-05' give
    their value. NaN never survives, since Spark treats NaN as greater than
    every number and it would poison means.
    """
    # Testing a text takes less time than extracting from it. The cast ignores white space around a number, but for
    # the line ends beyond ASCII, one of which may close a text.
    text = col.cast("string")
    return F.when(text.rlike(_NUMBER_TEXT), F.rtrim(text, F.lit("\u0085\u2028\u2029")).try_cast("double"))


def double_to_int(col: Column) -> Column:
    """Truncate a double toward zero; out-of-range values become NULL."""
    return col.try_cast("int")


def guarded_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """numerator / denominator * scale when denominator > 0, else 0.

    A NULL or non-positive denominator gives 0; a NULL numerator under a
    positive denominator gives NULL.
    """
    ratio = numerator / denominator
    if scale != 1.0:
        ratio = ratio * F.lit(float(scale))
    return F.when(denominator > 0, ratio).otherwise(F.lit(0.0))


_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves
_EXACT_LIMIT = 4503599627370496.0  # 2**52: above it every double is an integer


def round_half_away(col: Column, scale: int) -> Column:
    """Round the exact binary value of a double half away from zero.

    Spark's ``round`` rounds the shortest decimal spelling (1.005 gives 1.01);
    this rounds the value the double really holds (1.005 is
    1.00499999999999989..., so it gives 1.0). The product x * 10**scale is
    taken with its exact rounding error (Dekker's two-product), so the
    decision on which side of the half the exact value lies is exact.
    NULL stays NULL.
    """
    k = float(10**scale)
    x = F.abs(col)
    y = x * F.lit(k)
    # Veltkamp split of x and of the constant k.
    cx = x * F.lit(_SPLIT)
    x_hi = cx - (cx - x)
    x_lo = x - x_hi
    ck = k * _SPLIT
    k_hi = ck - (ck - k)
    k_lo = k - k_hi
    err = ((x_hi * F.lit(k_hi) - y) + x_hi * F.lit(k_lo) + x_lo * F.lit(k_hi)) + x_lo * F.lit(k_lo)
    whole = F.floor(y).cast("double")
    frac = y - whole
    up = F.when((frac - F.lit(0.5)) + err >= 0, F.lit(1.0)).otherwise(F.lit(0.0))
    rounded = (whole + up) / F.lit(k)
    # A result of zero is +0.0 whatever the sign of the input.
    signed = F.when((col < 0) & (rounded > 0), -rounded).otherwise(rounded)
    return F.when(col.isNull(), F.lit(None).cast("double")).when(y >= _EXACT_LIMIT, col).otherwise(signed)


def decimal_overflow_bound(precision: int, scale: int) -> float:
    """Smallest double whose value, rounded half away from zero to ``scale``
    decimals, reaches 10**(precision - scale), i.e. no longer fits numeric(p, s).

    Rounded |x| >= 10**(p-s) exactly when |x| >= 10**(p-s) - 0.5 * 10**-s; the
    bound is that decimal number moved up to the next double, so comparing a
    double with it is exact.
    """
    from decimal import Decimal, getcontext
    import math

    getcontext().prec = 60
    threshold = Decimal(10) ** (precision - scale) - Decimal(5) * Decimal(10) ** (-scale - 1)
    bound = float(threshold)
    if Decimal(bound) < threshold:
        bound = math.nextafter(bound, math.inf)
    return bound
