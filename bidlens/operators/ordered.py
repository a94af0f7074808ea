"""What comes before or after a row in its group, for groups of any size.

A window function hands a whole group to one task. Here rows are range-partitioned by
group and order instead, so that a group with a third of all rows spans many slices.
Each slice is looked at alone, and what it lacks is carried over from the group's
other slices. Only groups that a slice's edge cuts need that, which are two at most for
each slice, so what is carried is small whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import shared_root
from bidlens.sinks.files import stored

# Later rows are the earlier ones in reverse order: Spark walks a frame that ends behind the row only once.
_BEFORE = (Window.unboundedPreceding, -1)


class Ordered:
    """Rows in the order of some columns within groups; group columns must not be NULL.

    Each ``with_*`` method adds a column and returns the rows anew, in the same
    slices. Rows that agree in all order columns come in any order.
    """

    def __init__(self, rows: DataFrame, group: list[str], order: list[str]):
        shared_root(rows.sparkSession)
        sliced = rows.repartitionByRange(*group, *order).withColumn("_slice", F.spark_partition_id())
        sliced = sliced.checkpoint()
        key = F.struct(*group)
        edges = sliced.groupBy("_slice").agg(F.min(key).alias("low"), F.max(key).alias("high"))
        cut = edges.select(F.explode(F.array("low", "high")).alias("edge")).distinct().select("edge.*").checkpoint()
        self._set(sliced, group, order, cut)

    def _set(self, rows: DataFrame, group: list[str], order: list[str], cut: DataFrame) -> Ordered:
        self._rows, self._group, self._order, self._cut = rows, group, order, cut
        return self

    def _with_rows(self, rows: DataFrame) -> Ordered:
        return Ordered.__new__(Ordered)._set(rows, self._group, self._order, self._cut)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop("_slice")

    def with_column(self, name: str, value: Column) -> Ordered:
        """Add a column computed from each row alone."""
        return self._with_rows(self._rows.withColumn(name, value))

    def stored(self) -> Ordered:
        """Store the columns added so far, so that those looking back or ahead for them don't each compute them again."""
        return self._with_rows(stored(self._rows, "ordered_rows"))

    def _carried(self, summary: Column, combined: Callable[[Column], Column], towards: Callable[[str], Column] = F.asc) -> DataFrame:
        """What each slice of a cut group takes over from the others; stored, so that later columns don't compute it again."""
        parts = self._rows.join(F.broadcast(self._cut), self._group, "left_semi").groupBy(*self._group, "_slice").agg(summary.alias("_part"))
        others = Window.partitionBy(*self._group).orderBy(towards("_slice")).rowsBetween(*_BEFORE)
        return parts.select(*self._group, "_slice", combined(F.col("_part")).over(others).alias("_carried")).checkpoint()

    def _with(self, name: str, own: Column, joined: Callable[[Column, Column], Column], carried: DataFrame,
              towards: Callable[[str], Column] = F.asc) -> Ordered:
        within = Window.partitionBy("_slice", *self._group).orderBy(*map(towards, self._order)).rowsBetween(*_BEFORE)
        found = self._rows.withColumn("_own", own.over(within)).join(F.broadcast(carried), [*self._group, "_slice"], "left")
        rows = found.withColumn(name, joined(F.col("_own"), F.col("_carried"))).drop("_own", "_carried")
        return self._with_rows(rows)

    def with_last_before(self, name: str, value: Column) -> Ordered:
        """Add the value that is not NULL of the nearest earlier row of the group."""
        place = F.when(value.isNotNull(), F.struct(*self._order))
        carried = self._carried(F.max_by(value, place), lambda v: F.last(v, ignorenulls=True))
        return self._with(name, F.last(value, ignorenulls=True), F.coalesce, carried)

    def with_first_after(self, name: str, value: Column) -> Ordered:
        """Add the value that is not NULL of the nearest later row of the group."""
        place = F.when(value.isNotNull(), F.struct(*self._order))
        carried = self._carried(F.min_by(value, place), lambda v: F.last(v, ignorenulls=True), F.desc)
        return self._with(name, F.last(value, ignorenulls=True), F.coalesce, carried, F.desc)

    def with_sum_before(self, name: str, value: Column) -> Ordered:
        """Add the sum of the values of all earlier rows of the group, 0 for the first."""
        carried = self._carried(F.sum(value), F.sum)
        def total(own: Column, others: Column) -> Column:
            return F.coalesce(own, F.lit(0)) + F.coalesce(others, F.lit(0))

        return self._with(name, F.sum(value), total, carried)
