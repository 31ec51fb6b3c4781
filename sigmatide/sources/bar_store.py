"""Daily bar storage for analysis: deduplicated by ticker and day, bucketed by ticker and sorted within each bucket.

Ticker filters benefit from bucket pruning, and windows, aggregations and joins by ticker need no shuffle.
"""

import hashlib
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from sigmatide.operators.dedup import deduplicate_daily_bars
from sigmatide.runtime import resolve_hadoop_path, get_task_count
from sigmatide.sources.market import filter_bars
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import VersionedFolder
from sigmatide.validation import require_in_range

BARS_PER_BUCKET = 4_000_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


class BarStore(VersionedFolder):
    """A bucketed table of bars. Each version's label includes its bucket count, so readers need only the path.

    Spark reads bucketing metadata only from its catalog, so every version that a session uses is registered as an
    external table with a name derived from its location.
    """

    def replace(self, bars: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the store with the first bar per ticker and day. The default bucket count scales with the row count."""
        if buckets is None:
            buckets = min(
                max(
                    math.ceil(bars.count() / BARS_PER_BUCKET),
                    get_task_count(self.spark),
                ),
                MAX_BUCKETS,
            )
        require_in_range("The number of buckets", buckets, 1, MAX_BUCKETS)
        location = self._qualified(self.next_location(label=f"{buckets}-buckets"))
        # Align partitions with buckets so that each task writes one file.
        writer = deduplicate_daily_bars(bars).repartition(buckets, "ticker").write
        writer.bucketBy(buckets, "ticker").sortBy(*BAR_KEY).saveAsTable(
            _table_name(location), "parquet", path=location
        )
        self.mark_finished(location)

    def read(
        self,
        tickers: Sequence[str] | None = None,
        start_date: date | str | None = None,
        end_date: date | str | None = None,
    ) -> DataFrame:
        """Read bars, optionally filtered by ``tickers``, ``start_date`` (inclusive) and ``end_date`` (exclusive)."""
        version = self._current()[-1]
        location = self._qualified(self.location(version))
        buckets = int(version.label.removesuffix("-buckets"))
        if not self.spark.catalog.tableExists(name := _table_name(location)):
            schema_ddl = self.spark.read.parquet(location).schema.toDDL()
            escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet"
                f" CLUSTERED BY (ticker) SORTED BY ({', '.join(BAR_KEY)}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
            )
        return filter_bars(self.spark.table(name), tickers, start_date, end_date)

    def _qualified(self, location: str) -> str:
        """Return the fully qualified path, as the catalog resolves relative paths against its warehouse directory."""
        file_system, path = resolve_hadoop_path(self.spark, location)
        return file_system.makeQualified(path).toString()


def _table_name(location: str) -> str:
    return f"bars_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
