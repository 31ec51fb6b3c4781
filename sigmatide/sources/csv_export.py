"""CSV export with one file per ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigmatide.runtime import spread
from sigmatide.sources.tables import VersionedFolder

# Use RFC 4180 quoting, represent nulls as empty fields, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_ticker_files(
    df: DataFrame, folder: VersionedFolder, order: str = "bar_date"
) -> None:
    """Overwrite the export with one ``symbol=<ticker>`` partition per ticker, each containing a single sorted file.

    The partition value is URL-encoded and the original ticker is kept as a column, so any ticker string round-trips.
    """
    partitioned_df = spread(df, "ticker").withColumn("symbol", F.url_encode("ticker"))
    writer = partitioned_df.sortWithinPartitions("symbol", order).write.partitionBy(
        "symbol"
    )
    writer.options(**CSV_OPTIONS).csv(folder.next_location())


def read_ticker_files(folder: VersionedFolder, schema: StructType | str) -> DataFrame:
    """Read the latest export, failing on any record that does not match ``schema``."""
    reader = folder.spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    df = reader.csv(folder.last_location(), mode="FAILFAST", lineSep="\n")
    return df.fillna("", subset="ticker")
