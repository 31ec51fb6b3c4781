"""Per-ticker state for the monitoring streams: one close price per calendar day.

Missing returns are filled across gaps of any length, so a late bar can depend on or change values far from its own
date. A bounded window of recent bars is therefore not enough. The state holds the full history, at 20 bytes per day,
but each micro-batch emits only the tail that must be recomputed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sigmatide.streaming.feeds import deduplicate_within_chunks

_FIELDS = {"day": np.int32, "bar_id": np.int64, "close_price": np.float64}
_STATE_SCHEMA = "day array<int>, bar_id array<bigint>, close_price array<double>"
_OUTPUT_SCHEMA = "ticker string, day array<int>, close_price array<double>, is_affected array<boolean>"


def stream_affected_closes(bars: DataFrame, look_back: int) -> DataFrame:
    """For each ticker changed by a micro-batch of ``bars``, emit its closes from the earliest change onward.

    These rows have ``is_affected`` set. They are preceded by enough unaffected closes to reproduce the ``look_back``
    filled returns before the change. Duplicates and resent bars with a higher ``bar_id`` are ignored and emit no rows.
    """

    def update_state(
        key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        history = state.get if state.exists else ((), (), ())
        days, ids, closes = (
            np.array(values, dtype) for values, dtype in zip(history, _FIELDS.values())
        )
        previous_ids = ids
        for chunk in chunks:
            days, ids, closes = (
                np.append(values, chunk[name])
                for values, name in zip((days, ids, closes), _FIELDS)
            )
            order = np.lexsort((ids, days))
            unique_indices = order[np.unique(days[order], return_index=True)[1]]
            days, ids, closes = (
                days[unique_indices],
                ids[unique_indices],
                closes[unique_indices],
            )
        changed_indices = np.flatnonzero(~np.isin(ids, previous_ids))
        if len(changed_indices):
            state.update((days.tolist(), ids.tolist(), closes.tolist()))
            start, first_affected = _get_recompute_range(
                closes, changed_indices[0], look_back
            )
            columns = {
                "day": days,
                "close_price": closes,
                "is_affected": np.arange(len(days)) >= first_affected,
            }
            tail = {name: values[start:].tolist() for name, values in columns.items()}
            yield pd.DataFrame([{"ticker": key[0], **tail}])

    projected_bars = bars.select(
        "ticker", F.unix_date("bar_date").alias("day"), "bar_id", "close_price"
    )
    history_tails = (
        deduplicate_within_chunks(projected_bars, ["ticker", "day"], "bar_id")
        .groupBy("ticker")
        .applyInPandasWithState(
            update_state,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    closes = history_tails.select(
        "ticker", F.inline(F.arrays_zip("day", "close_price", "is_affected"))
    )
    return closes.select(
        "ticker",
        F.date_from_unix_date("day").alias("bar_date"),
        "close_price",
        "is_affected",
    )


def _get_recompute_range(
    closes: np.ndarray, first_change: int, look_back: int
) -> tuple[int, int]:
    """Return the indices of the first close needed as input and the first close whose results may change."""
    is_valid = np.isfinite(closes) & (closes > 0)
    # The earliest required return is forward-filled from the last observed return, or backfilled if there is none.
    observed_indices = np.flatnonzero(
        (is_valid[:-1] & is_valid[1:])[: max(first_change - look_back, 0)]
    )
    return (observed_indices[-1], first_change) if len(observed_indices) else (0, 0)
