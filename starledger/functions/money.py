"""Exact money arithmetic and (optionally weighted) aggregate measures.

Cleansed money values carry at most two decimals, so as integer cents
they are exact, and their sums are exact regardless of the order in which
partitions are combined. Results are returned as doubles.

A mart over a star can replace a join that only multiplies rows (a
dimension whose attributes are not needed, but whose keys may be listed
more than once) with an integer row weight. ``Measures`` then computes
exactly what the multiplied rows would give: counts and sums are weighted,
means divide weighted sums by weighted counts, and extremes and distinct
counts are unchanged by repetition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starledger.functions.rules import ColumnOrName, col

MONEY = DecimalType(18, 2)
CENTS_SUM = DecimalType(20, 0)
COUNT = DecimalType(20, 0)


def money(c: ColumnOrName) -> Column:
    """A two-decimal value as an exact decimal; out-of-range or non-finite values become null."""
    return col(c).try_cast(MONEY)


def cents(c: ColumnOrName) -> Column:
    """A two-decimal value as integer cents (a long). Multiplying by 100 leaves a double within
    a rounding error of an integer, which ``rint`` recovers exactly."""
    return F.rint(col(c).cast("double") * F.lit(100.0)).cast("long")


def from_cents(c: Column) -> Column:
    """Integer cents (any exact numeric) back to a double amount."""
    return (c.cast(DecimalType(38, 0)) / F.lit(100)).cast("double")


def difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Exact a - b of two-decimal values, as a double."""
    return (cents(a) - cents(b)) / F.lit(100.0)


def sum_cents(c: Column) -> Column:
    """Exact sum of integer cents. Values are summed as ``decimal(20, 0)``, which Spark adds
    as longs until a total reaches 10^18 and never overflows silently."""
    return F.sum(c.cast(CENTS_SUM))


def round2(c: Column) -> Column:
    """Round half-up to two places and return a double."""
    return F.round(c, 2).cast("double")


def half_up_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half-up (away from zero) to an integer, exactly.

    Both are integers below 10^20; the quotient of ``2|n| + d`` by ``2d`` is
    taken with 17 decimal places, far more than the gap to the next integer.
    """
    n = numerator.cast(COUNT)
    d = denominator.cast(COUNT)
    magnitude = F.floor((F.abs(n) * 2 + d) / (d * 2))
    return F.when(d > 0, F.signum(n) * magnitude)


class Measures:
    """Aggregate expressions over rows that may carry an integer weight column.

    ``weight`` is the name of a positive integer column giving how many
    times each row counts, or None when every row counts once. Money sums
    are exact: values are summed as integer cents.
    """

    def __init__(self, weight: str | None = None):
        self.weight = weight

    def _w(self) -> Column:
        return F.col(self.weight)

    def rows(self, c: ColumnOrName) -> Column:
        """Rows where ``c`` is not null."""
        c = col(c)
        if self.weight is None:
            return F.count(c)
        return F.sum(F.when(c.isNotNull(), self._w()).otherwise(F.lit(0))).cast("long")

    def rows_where(self, predicate: Column) -> Column:
        """Rows where the predicate is true; 0 when none."""
        if self.weight is None:
            return F.count_if(predicate)
        return F.sum(F.when(predicate, self._w()).otherwise(F.lit(0))).cast("long")

    def distinct(self, c: ColumnOrName) -> Column:
        """Distinct non-null values."""
        return F.count_distinct(col(c))

    def distinct_few(self, c: ColumnOrName) -> Column:
        """Distinct non-null values of a column with few of them in any group, gathered as a set.

        Several ``distinct`` counts in one aggregate copy every row for each of them; these don't.
        """
        return F.size(F.collect_set(col(c))).cast("long")

    def approx_distinct(self, c: ColumnOrName, lg_config_k: int = 14) -> Column:
        """Estimate of the distinct non-null values from a mergeable HLL sketch.

        With ``lg_config_k`` 14 the relative standard error is about 0.8%;
        small sets are kept as exact hash lists, so small counts are exact.
        """
        return F.hll_sketch_estimate(F.hll_sketch_agg(col(c), lg_config_k))

    def total_cents(self, c: ColumnOrName) -> Column:
        """Exact sum in cents; null when every input is null."""
        v = cents(c)
        if self.weight is not None:
            v = v * self._w()
        return sum_cents(v)

    def total(self, c: ColumnOrName) -> Column:
        """Exact sum as a double (already exact to two places, so also the rounded sum)."""
        return from_cents(self.total_cents(c))

    def total_r2(self, c: ColumnOrName) -> Column:
        """Exact sum rounded half-up to two places."""
        return self.total(c)

    def mean(self, c: ColumnOrName) -> Column:
        """Mean of the non-null values, unrounded: the exact sum divided by the count."""
        return F.try_divide(self.total(c), self.rows(c).cast("double"))

    def mean_r2(self, c: ColumnOrName) -> Column:
        """Mean of the non-null values, rounded half-up to two places, computed exactly."""
        return from_cents(half_up_quotient(self.total_cents(c), self.rows(c)))

    def minimum(self, c: ColumnOrName) -> Column:
        return F.min(col(c))

    def maximum(self, c: ColumnOrName) -> Column:
        return F.max(col(c))
