"""Window expressions over multiple time series stored in one table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sigmatide.functions.numeric import as_column
from sigmatide.operators.dedup import top_per_key

# Range frame width used when the window length is a column. Lengths up to its square root are exact.
_FRAME_WIDTH = 2**32


@dataclass(frozen=True)
class Series:
    """The partition keys and ordering column that define the time series in a table.

    Each series is processed by a single task, so its length must be bounded, as it is for calendar-based bars. Split
    unbounded series with ``operators.long_series`` first. All windows of a ``Series`` share one shuffle and one sort.
    """

    keys: tuple[str, ...]
    order: str

    @cached_property
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.order)

    @cached_property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def whole(self) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def within(self, *keys: str) -> "Series":
        """Return a new ``Series`` with ``keys`` appended to the partition keys."""
        return Series((*self.keys, *keys), self.order)

    def position(self) -> Column:
        """Return the 1-based row number within the series."""
        return F.row_number().over(self.ordered)

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        """Return the value lagged by ``offset`` rows."""
        return F.lag(value, offset).over(self.ordered)

    def forward_filled(self, value: Column | str) -> Column:
        """Forward-fill nulls with the most recent non-null value."""
        return F.last(value, ignorenulls=True).over(self.so_far)

    def filled(self, value: Column | str) -> Column:
        """Forward-fill nulls, then backfill any that remain.

        Only leading nulls remain after the forward fill, so they take the first non-null value of the series.
        This needs a single pass, whereas a frame from the current row to the end would need one pass per row.
        """
        value = as_column(value)
        return F.coalesce(
            self.forward_filled(value),
            F.first(value, ignorenulls=True).over(self.whole),
        )

    def rolling(
        self,
        agg_func: Callable[[Column], Column],
        value: Column | str,
        length: int | Column,
    ) -> Column:
        """Apply ``agg_func`` over a trailing window of ``length`` rows; null unless it has ``length`` non-null values.

        ``length`` may be a column that is constant within each series.
        """
        value = as_column(value)
        frame = self._trailing(length)
        return F.when(F.count(value).over(frame) == length, agg_func(value).over(frame))

    def streak(self, flag: Column | str) -> Column:
        """Count the consecutive rows, ending at the current row, where ``flag`` is true."""
        position = self.position()
        last_reset = F.max(F.when(as_column(flag), 0).otherwise(position)).over(
            self.so_far
        )
        return (position - last_reset).cast("long")

    def last_value(self, value: Column | str) -> Column:
        """Return an aggregate expression for the latest non-null value in the series."""
        return F.max_by(value, F.when(F.isnotnull(value), F.col(self.order)))

    def last_rows(self, df: DataFrame, count: int) -> DataFrame:
        """Return the last ``count`` rows of each series, ranked by ``recency`` (1 is the latest)."""
        return top_per_key(df, self.keys, [F.desc(self.order)], count, "recency")

    def packed(self, df: DataFrame, *columns: str) -> DataFrame:
        """Collect each series into a sorted ``rows`` array holding the order column and ``columns`` (default: all)."""
        columns = columns or [
            name for name in df.columns if name not in (*self.keys, self.order)
        ]
        sorted_rows = F.sort_array(F.collect_list(F.struct(self.order, *columns)))
        return df.groupBy(*self.keys).agg(sorted_rows.alias("rows"))

    def unpacked(
        self,
        packed_df: DataFrame,
        name: str,
        values: Column,
        keep: tuple[str, ...] = (),
    ) -> DataFrame:
        """Explode the output of ``packed``, adding column ``name`` from the ``values`` array (one element per row)."""
        zipped = F.inline(F.arrays_zip("rows", name))
        exploded = packed_df.withColumn(name, values).select(*self.keys, *keep, zipped)
        return exploded.select(*self.keys, *keep, "rows.*", name)

    def _trailing(self, length: int | Column) -> WindowSpec:
        if not isinstance(length, Column):
            return self.ordered.rowsBetween(1 - length, Window.currentRow)
        # Frame bounds must be constants, so scale the row numbers to fit exactly `length` rows in a fixed range frame.
        scale = F.floor(_FRAME_WIDTH / (length - 0.5))
        scaled_window = Window.partitionBy(*self.keys).orderBy(self.position() * scale)
        return scaled_window.rangeBetween(-_FRAME_WIDTH, Window.currentRow)


def packed_columns(names: Sequence[str]) -> Column:
    """Flatten the given columns of a packed series into a column-major array of doubles for NumPy."""
    return F.concat(*(F.col("rows")[name].cast("array<double>") for name in names))


DAILY = Series(("ticker",), "bar_date")
INTRADAY = Series(("ticker",), "bar_start")
