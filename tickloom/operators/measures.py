"""Window functions supported by :class:`~tickloom.operators.sliced_window.SlicedWindow`.

Each measure defines four steps: ``within`` evaluates it inside one slice of a group, ``summary`` aggregates a slice,
``carry`` propagates those summaries across slices, and ``combine`` merges the slice-local and carried results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, max_by, min_by, struct, when

from tickloom.operators.slices import SLICE, is_on_boundary


class Frame(Enum):
    """A window frame relative to the current row. Rows with equal sort keys always have the same frame."""

    THROUGH = auto()
    BEFORE = auto()
    FROM = auto()
    AFTER = auto()
    WHOLE = auto()

    @property
    def looks_ahead(self) -> bool:
        return self in (Frame.FROM, Frame.AFTER)

    @property
    def skips_ties(self) -> bool:
        return self in (Frame.BEFORE, Frame.AFTER)

    @property
    def without_ties(self) -> "Frame":
        return {Frame.THROUGH: Frame.BEFORE, Frame.FROM: Frame.AFTER}.get(self, self)

    def of(self, window: WindowSpec, order: Sequence[Column]) -> WindowSpec:
        """Build the window spec for this frame.

        Forward-looking frames reverse the sort order, as Spark evaluates growing frames in linear time but not
        shrinking ones.
        """
        if self is Frame.WHOLE:
            return window
        ordered = window.orderBy(
            *(column.desc() if self.looks_ahead else column for column in order)
        )
        return ordered.rangeBetween(
            Window.unboundedPreceding, -1 if self.skips_ties else Window.currentRow
        )


@dataclass(frozen=True)
class Aggregate:
    """A sum, maximum or minimum of the non-null values in a frame; null if there are none."""

    function: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    frame: Frame

    @property
    def steps_back(self) -> bool:
        return self.frame.skips_ties

    def within(self, window: WindowSpec, order: Sequence[Column]) -> Column:
        return self.function(self.value).over(self.frame.of(window, order))

    def summary(self, order: Sequence[Column]) -> Column:
        return self.function(self.value)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        full_frame = self.function(summary).over(self.frame.of(window, [col(SLICE)]))
        other_slices = self.function(summary).over(
            self.frame.without_ties.of(window, [col(SLICE)])
        )
        return when(is_on_boundary(), full_frame).otherwise(other_slices)

    def combine(self, local: Column, carried: Column) -> Column:
        if self.frame is Frame.WHOLE:
            return coalesce(carried, local)
        return when(is_on_boundary(), carried).otherwise(self.merge(local, carried))


@dataclass(frozen=True)
class Neighbour:
    """A one-row lag or lead of a non-null ``value``; null if the group has no such row."""

    value: Column
    step: int
    steps_back = False

    def within(self, window: WindowSpec, order: Sequence[Column]) -> Column:
        return F.lead(self.value, self.step).over(window.orderBy(*order))

    def summary(self, order: Sequence[Column]) -> Column:
        agg_func = min_by if self.step > 0 else max_by
        return agg_func(self.value, struct(*order))

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        frame = Frame.AFTER if self.step > 0 else Frame.BEFORE
        return last(summary, ignorenulls=True).over(frame.of(window, [col(SLICE)]))

    def combine(self, local: Column, carried: Column) -> Column:
        return coalesce(local, carried)


Measure = Aggregate | Neighbour


def add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls. The result is null if both are null."""
    return coalesce(left + right, left, right)


def total(value: Column, frame: Frame = Frame.THROUGH) -> Aggregate:
    """Return a measure for the sum of ``value`` over ``frame``."""
    return Aggregate(F.sum, add, value, frame)


def greatest(value: Column, frame: Frame = Frame.THROUGH) -> Aggregate:
    """Return a measure for the maximum of ``value`` over ``frame``."""
    return Aggregate(F.max, F.greatest, value, frame)


def least(value: Column, frame: Frame = Frame.THROUGH) -> Aggregate:
    """Return a measure for the minimum of ``value`` over ``frame``."""
    return Aggregate(F.min, F.least, value, frame)


def lag(value: Column) -> Neighbour:
    """Return a measure for ``value`` in the previous row."""
    return Neighbour(value, -1)


def lead(value: Column) -> Neighbour:
    """Return a measure for ``value`` in the next row."""
    return Neighbour(value, 1)
