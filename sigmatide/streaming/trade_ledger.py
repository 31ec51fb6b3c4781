"""Append-only trade history used to rebuild the bars affected by each micro-batch.

A duplicate trade can arrive at any time, so deduplication requires the full history. Parquet files store it far more
cheaply than a state store. The ledger is partitioned by bar period, and each batch reads only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.functions.numeric import is_positive
from sigmatide.operators.joins import MAX_BROADCAST_ROWS
from sigmatide.operators.trades import bar_start, to_bars
from sigmatide.runtime import run_concurrently, spill


def append_and_rebuild_bars(
    batch: DataFrame,
    ledger_path: str,
    interval: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Append a batch of trades to ``ledger_path`` and return the affected bars, rebuilt from all their stored trades.

    Trades are deduplicated when bars are built, so replaying a batch after a restart is safe. The affected bar keys are
    broadcast if there are at most ``max_broadcast_rows`` of them; the result is the same either way.
    """
    spark = batch.sparkSession
    valid_trades = batch.filter(is_positive("price")).drop("received_at")
    binned = valid_trades.withColumn("bar_start", bar_start("traded_at", interval))
    period = F.date_format("bar_start", "yyyyMMdd'T'HHmm").alias("period")
    partitioned = binned.select("*", period).hint("rebalance", "period")
    _, affected_keys = run_concurrently(
        spark,
        lambda: partitioned.write.mode("append")
        .partitionBy("period")
        .parquet(ledger_path),
        lambda: spill(binned.select("ticker", "bar_start").distinct()),
    )
    bars_per_period = dict(affected_keys.groupBy(period).count().collect())
    if not bars_per_period:
        return to_bars(valid_trades, interval)
    trades = spark.read.schema(binned.schema).parquet(
        *(f"{ledger_path}/period={name}" for name in bars_per_period)
    )
    affected_keys = (
        F.broadcast(affected_keys)
        if sum(bars_per_period.values()) <= max_broadcast_rows
        else affected_keys
    )
    return to_bars(
        trades.join(affected_keys, ["ticker", "bar_start"], "left_semi"), interval
    )
