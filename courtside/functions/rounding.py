"""Exact rounding of ratios of whole numbers.

Percentages are reported rounded half away from zero, as a decimal average
would be rounded: 23 wins in 40 games is 57.5 %, shown as 58. Dividing in
floating point first gives 57.49999... and rounds to 57, so every ratio here
is rounded with integer arithmetic only: multiply, add half the divisor,
floor-divide once. All expressions stay JVM-side and inside codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(num, den) -> Column:
    """Exact ``floor(num / den)`` for whole-number columns with ``den > 0``."""
    num, den = _col(num), _col(den)
    return ((num - F.pmod(num, den)) / den).cast("long")


def round_ratio(num, den) -> Column:
    """``num / den`` rounded half away from zero, exactly; NULL when ``den`` is 0.

    ``den`` must be non-negative; ``num`` may have either sign.
    """
    num = _col(num).cast("long")
    den = F.when(_col(den) != 0, _col(den).cast("long"))
    q = floor_div(2 * F.abs(num) + den, 2 * den)
    return F.when(num < 0, -q).otherwise(q)


def pct(part, whole) -> Column:
    """Whole-number percentage ``100 * part / whole``, exact; NULL when whole is 0."""
    return round_ratio(100 * _col(part).cast("long"), whole)


def pct1(part, whole) -> Column:
    """Percentage to one decimal: ``1000 * part / whole`` rounded, then / 10."""
    return (round_ratio(1000 * _col(part).cast("long"), whole) / F.lit(10.0)).cast("double")


def rounded_mean(total, n) -> Column:
    """Mean ``total / n`` rounded half away from zero to a whole number, exactly."""
    return round_ratio(total, n)


def fraction(num: Column, den: Column) -> Column:
    """A fraction of two BIGINTs for :func:`floor_of_sum`."""
    return F.struct(num.cast("long").alias("a"), den.cast("long").alias("b"))


# Bits of each digit in the long division of floor_of_sum; denominators stay below 2**42.
DIGIT_BITS = 20


def floor_of_sum(fractions: Column) -> Column:
    """Exact whole part of the sum of an array of fractions (a >= 0, 0 < b < 2**42).

    No common denominator is built, so nothing overflows. Whole parts are added
    up; the sum of the rests in floating point leaves one whole number in doubt
    at most. If the sum is that close to it, all rests are divided out digit
    by digit until they fall short of it or reach it. Two different numbers
    differ within as many digits as the product of the denominators has.
    """
    zero = F.lit(0).cast("long")
    base = F.lit(1 << DIGIT_BITS).cast("long")

    def whole(a: Column, b: Column) -> Column:
        return F.call_function("div", a, b)

    total = F.aggregate(fractions, zero, lambda s, f: s + whole(f["a"], f["b"]))
    rests = F.filter(F.transform(fractions, lambda f: fraction(f["a"] % f["b"], f["b"])), lambda f: f["a"] > 0)

    def below_or_at(rests: Column) -> Column:
        count = F.size(rests).cast("long")
        near = F.aggregate(rests, F.lit(0.0), lambda s, f: s + f["a"] / f["b"])
        nearest = F.round(near).cast("long")
        bits = F.aggregate(rests, F.log2(count + 1), lambda s, f: s + F.log2(f["b"]))
        digits = F.sequence(F.lit(0), (bits / DIGIT_BITS).cast("int") + 1)

        def divide(left: Column, _: Column) -> Column:
            """The rests must add up to ``gap`` still; carry both on by one digit."""
            digit = F.aggregate(left["rests"], zero, lambda s, f: s + whole(f["a"] * base, f["b"]))
            after = F.transform(left["rests"], lambda f: fraction(f["a"] * base % f["b"], f["b"]))
            undecided = (left["gap"] > 0) & (left["gap"] < count)
            return F.when(undecided, F.struct((left["gap"] * base - digit).alias("gap"), after.alias("rests"))).otherwise(left)

        start = F.struct(nearest.alias("gap"), rests.alias("rests"))
        reached = F.aggregate(digits, start, divide, lambda left: (left["gap"] <= 0) | (left["gap"] < count))
        return F.when(F.abs(near - nearest) > 1e-6, F.floor(near)).when(reached, nearest).otherwise(nearest - 1)

    # A one-element array names the rests, so that they are computed once.
    return total + F.transform(F.array(rests), below_or_at)[0]
