"""A small market dataset of edge cases. All rows, including the corrupted text, are synthetic test data."""

import json
from math import inf, nan
from pathlib import Path

import numpy as np

from tests.support import day, timestamp_at, random_walk, write_market

# Number of bars per ticker, chosen to cover both sides of every job's minimum history length.
HISTORY_LENGTHS = {
    "AAA-USD": 700,
    "AAA-EUR": 260,
    "aaa-usd": 220,
    "BBB-USD": 159,
    "CCC-USD": 158,
    ' Ñu, "链"/=%\\-USD ': 129,
    "DDD-USD": 128,
    "EEE": 84,
    "FFF-USD": 83,
    "": 40,
    "GGG-USD": 34,
    "HHH-USD": 31,
    "III-USD": 30,
    "JJJ-USD": 29,
    "ONE-USD": 1,
}
INVALID_NUMBERS = (None, nan, inf, -inf, 0.0, -3.0)


def write_edge_case_market(folder: Path) -> str:
    rng = np.random.default_rng(7)
    sectors = ("defi", "defi", "Defi", "defi", None, "defi ", "énergie", "defi")
    tickers = [
        *list(HISTORY_LENGTHS)[1:],
        "PEG-USD",
        "PEG-EUR",
        "TWIN-USD",
        "NONE-USD",
        "UNLISTED-USD",
    ]
    assets = [
        (ticker, None, sectors[index % len(sectors)])
        for index, ticker in enumerate(tickers)
    ]
    tables = {
        "daily_bars": _bars(rng),
        "bar_downloads": _downloads(),
        "trades": _trades(rng),
        "option_quotes": _quotes(rng),
        "chain_responses": _responses(),
        "forecast_log": _forecast_log(rng),
        "alert_reviews": _alert_reviews(rng),
    }
    with_duplicates = {
        name: rows + rows[::7] + rows[:1] * (len(rows) // 2)
        for name, rows in tables.items()
    }
    return write_market(
        folder,
        assets=[*assets, ("IDLE-USD", "Idle", "dormant")],
        analysis_requests=_requests(),
        request_options=_request_options(),
        regime_models=_regime_models(),
        forecast_models=_forecast_models(rng),
        **{
            name: [rows[index] for index in rng.permutation(len(rows))]
            for name, rows in with_duplicates.items()
        },
    )


def _maybe_corrupt(rng, value, probability=0.04):
    return (
        INVALID_NUMBERS[rng.integers(len(INVALID_NUMBERS))]
        if rng.random() < probability
        else value
    )


def _bars(rng) -> list[tuple]:
    closes = {
        ticker: random_walk(
            length, seed, 0.03 * np.exp(np.sin(np.arange(length) / (11 + 3 * seed)))
        )
        for seed, (ticker, length) in enumerate(HISTORY_LENGTHS.items())
    }
    bars = []
    for ticker, prices in closes.items():
        for index, close in enumerate(prices):
            offset = index - 335 + 20 * (index > 50)
            open_price, ratio = close * rng.uniform(0.97, 1.03), rng.uniform(0.99, 1.06)
            ohlcv = [
                _maybe_corrupt(rng, value)
                for value in (
                    open_price,
                    close * ratio,
                    close / ratio,
                    close,
                    rng.lognormal(9),
                )
            ]
            is_missing = ticker == "AAA-EUR" and (index < 4 or 150 <= index < 190)
            bars.append((ticker, offset, [None] * 5 if is_missing else ohlcv))
    bars += [
        ("TWIN-USD", offset, ohlcv)
        for ticker, offset, ohlcv in bars
        if ticker == "BBB-USD"
    ]
    bars += [("PEG-USD", offset, [1.0, 1.0, 1.0, 1.0, 5.0]) for offset in range(170)]
    bars += [("PEG-EUR", offset, [0.8, 0.9, 0.9, 0.9, None]) for offset in range(45)]
    bars += [("NONE-USD", offset, [2.0, 3.0, 1.0, None, 0.0]) for offset in range(40)]
    bars += [(ticker, offset, [9.0] * 5) for ticker, offset, _ in bars[::23]]
    return [
        (
            bar_id,
            ticker,
            day(offset),
            *ohlcv,
            timestamp_at(
                rng.choice([offset + 1, 335, 350, 366, 380], p=[0.8, *[0.05] * 4])
            ),
        )
        for bar_id, (ticker, offset, ohlcv) in enumerate(bars, -5)
    ]


def _downloads() -> list[tuple]:
    symbols = (
        "AAA-USD",
        " aaa-usd  ",
        "ñu-usd",
        "PEG-USD",
        "",
        "  ",
        None,
        "\tTAB-USD",
    )
    dates = (
        "2024-02-29",
        " 2024-03-01 00:00:00+00:00",
        "2024-03-02T10",
        "2031-01-015",
        "2023-02-29",
        "2024-3-1",
    )
    dates += ("0000-01-01", "2024-13-01", '<html>\n"busy"</html>', "", None)
    numbers = (
        "1.5",
        " +2e3 ",
        "-.5",
        "7.",
        "0",
        "N/A",
        "NaN",
        "inf",
        "1e999",
        "1,204.5",
        "$5",
        "5f",
        "１２",
        "0x1p3",
    )
    numbers += ("1_000", "3\n", "\t4", ".", "1e", "", None, "1E-400", "2d")
    return [
        (
            line,
            timestamp_at(line % 3),
            symbols[line % 8],
            dates[line % 11],
            *(numbers[(line + 5 * k) % 23] for k in range(5)),
        )
        for line in range(600)
    ]


def _trades(rng) -> list[tuple]:
    rows = []
    for ticker, count in (
        ("AAA-USD", 2500),
        ("aaa-usd", 700),
        ("BBB-USD", 31),
        ("CCC-USD", 2),
        ("ONE-USD", 1),
    ):
        # The range spans the start of daylight saving time, and a third of the trades share one timestamp.
        times = np.sort(
            np.where(
                rng.random(count) < 1 / 3,
                68.5,
                67 + rng.integers(0, 6 * 96, count) / 96,
            )
        )
        for index, (time, price) in enumerate(
            zip(times, random_walk(count, count, 0.003))
        ):
            is_missing = index < 3 < count or 900 <= index < 1500
            rows.append(
                (
                    ticker,
                    time,
                    None if is_missing else _maybe_corrupt(rng, round(price, 1)),
                    _maybe_corrupt(rng, rng.lognormal()),
                )
            )
    rows += [("PEG-USD", 67 + index / 24, 1.0, None) for index in range(80)] + [
        ("NONE-USD", 67, nan, 2.0)
    ] * 35
    return [
        (trade_id, ticker, timestamp_at(time), *rest, timestamp_at(80))
        for trade_id, (ticker, time, *rest) in enumerate(rows, -9)
    ]


OPTION_NAMES = (
    *(
        f"AAA-{expiry}-{strike}-{side}"
        for expiry in ("1MAR24", "3JAN25")
        for strike in (90, 110.5)
        for side in "CP"
    ),
    "AAA-03jan25-100-c-extra",
    "AAA-31DEC99-100-",
    "AAA-5JAN24-0-C",
    "aaa-3JAN25-100-C",
    "PEG-15MAR24-1.00-P",
    "EEE-29FEB24-7-C",
    "-3JAN25-5-C",
)
INVALID_OPTION_NAMES = (
    "",
    "AAA",
    "AAA-3JAN25",
    "AAA-3JAN25-100",
    "AAA-30FEB25-100-C",
    "AAA-3JAN25-2d5-C",
    "AAA-3JAN25-1.-C",
)
INVALID_OPTION_NAMES += (
    "AAA-3JAN2025-100-C",
    "AAA-3XYZ25-100-C",
    "AAA-3JAN25-1e3-C",
    "AAA-PERPETUAL-X",
    "aaa-perpetual",
)


def _quotes(rng) -> list[tuple]:
    names = [*OPTION_NAMES, *INVALID_OPTION_NAMES, *["AAA-PERPETUAL"] * 2, "-PERPETUAL"]
    rows = []
    for quote_id in range(900):
        name = names[rng.integers(len(names))]
        price = (
            rng.uniform(95, 105) if "PERP" in name.upper() else rng.lognormal(2, 1.5)
        )
        quoted_at = timestamp_at(rng.integers(0, 40) / 4)
        rows.append(
            (
                quote_id,
                quoted_at,
                name,
                _maybe_corrupt(rng, price, 0.15),
                _maybe_corrupt(rng, rng.uniform(0.3, 1), 0.3),
            )
        )
    return rows


def _responses() -> list[tuple]:
    option = OPTION_NAMES[0]
    entries = [
        {"instrument_name": name, "last_price": 2.5, "mark_iv": 1}
        for name in (*OPTION_NAMES, *INVALID_OPTION_NAMES)
    ]
    entries += [
        5,
        "text",
        None,
        [entries[0]],
        {},
        {"instrument_name": 7, "last_price": 1},
    ]
    entries += [json.dumps(entries[0]), {**entries[1], "note": 'said "so"\\'}]
    for value in ("1.5", "NaN", "", None, True, [1], {"value": 1}, 0, -1e-7):
        entries += [
            {"last_price": value, "instrument_name": option},
            {"mark_iv": value, "last_price": 3, "instrument_name": option},
        ]
    spot = json.dumps({"id": 1, "result": {"last_price": 100}})
    chain = json.dumps({"result": entries, "id": 1})
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        '{"error": {"code": 1}}',
        '{"result": null}',
        '{"result": "busy"}',
        "{'result': 1}",
    ]
    bodies = [
        (spot, chain),
        (f" {spot}\n", chain),
        (spot, '{"result": []}'),
        (chain, chain),
        (spot, spot),
    ]
    bodies += [
        (body, chain)
        for body in (*invalid_bodies, spot[:-1], spot + "}", spot + spot, f"[{spot}]")
    ]
    bodies += [
        ('{"result": {"last_price": "100"}}', chain),
        ('{"result": {"last_price": 100}, "id": \'x\'}', chain),
    ]
    bodies += [
        (spot, body)
        for body in (
            *invalid_bodies,
            chain[:-1],
            chain[:400],
            chain + " tail",
            f"[{chain}]",
        )
    ]
    return [
        (index, "AAA", timestamp_at(59 + index / 2), *pair)
        for index, pair in enumerate(bodies)
    ]


def _requests() -> list[tuple]:
    all_tickers = [*HISTORY_LENGTHS, "PEG-USD", "PEG-EUR", "TWIN-USD", "NONE-USD"]
    requests = [
        (all_tickers, -400, 400, 30, 2.0, 3),
        (all_tickers, -300, -200, 5, 1.0, 10),
        (all_tickers[:6], -330, -100, 60, 1.5, 2),
        (
            ["AAA-USD", None, "AAA-USD", "AAA-USD ", "GHOST-USD", "UNLISTED-USD"],
            0,
            90,
            7,
            1.9,
            2,
        ),
        (["AAA-USD"], 50, 10, 30, 2.0, 3),
        (["AAA-USD"], 10, 10, 30, 2.0, 3),
        ([], 0, 50, 30, 2.0, 3),
        ([], 50, 0, 30, 2.0, 3),
        ([None], 0, 50, 30, 2.0, 3),
        (["GHOST-USD"], 0, 50, 30, 4.0, 3),
        *((["AAA-USD"], -window, 150, window, 1.7, 2) for window in range(5, 61)),
    ]
    return [
        (index, timestamp_at(index % 11), tickers, day(start), day(end), *settings)
        for index, (tickers, start, end, *settings) in enumerate(requests)
    ]


def _request_options() -> list[tuple]:
    options = [
        (0, None, None, None, None),
        (1, "rnn", 30, "kmeans", True),
        (2, "gru", 1, "agglomerative", False),
    ]
    return options + [
        (request_id, None, 2, "kmeans", True) for request_id in (*range(3, 40), 999)
    ]


def _regime_models() -> list[tuple]:
    transitions = [[0.9, 0.1, 0.0], [0.05, 0.9, 0.05], [0.0, 0.2, 0.8]]
    hmm_params = {
        "AAA-USD": ([1.5, -1, 0], [0.5, 0.1, 0.2], [0.0, 0.5, 0.5], transitions),
        "AAA-EUR": (
            [2, 1, 0, -1, -2],
            [0.3] * 5,
            [0.2] * 5,
            (np.eye(5) * 0.75 + 0.05).tolist(),
        ),
        "aaa-usd": ([0, 0], [1, 1], [0.5, 0.5], [[0.5, 0.5], [0.5, 0.5]]),
        "BBB-USD": ([1, -1], [1, 1], [1.0, 0.0], [[0.0, 1.0], [1.0, 0.0]]),
        "CCC-USD": (
            [0, 1, -1],
            [1, 1, 1],
            [0.5, 0.5, 0.0],
            [[0.5, 0.125, 0.375], [0, 1, 0], [0, 0, 1]],
        ),
        "PEG-USD": (
            [50, 40],
            [1e-4, 1e-4],
            [0.5, 0.5],
            [[1 - 1e-12, 1e-12], [3e-12, 1 - 3e-12]],
        ),
        "III-USD": ([1.5, -1, 0], [0.5, 0.1, 0.2], [0.2, 0.3, 0.5], transitions),
        "JJJ-USD": ([1, -1], [1, 1], [0.25, 0.75], [[1, 0], [0, 1]]),
        "UNLISTED-USD": ([1.5, -1, 0], [0.5, 0.1, 0.2], [1, 0, 0], transitions),
    }
    return [
        (ticker, timestamp_at(0), 0.7, 0.4, list(zip(*params)))
        for ticker, params in hmm_params.items()
    ]


def _forecast_models(rng) -> list[tuple]:
    def make_layer(n_in, n_out, n_hidden=0):
        kernel, recurrent, bias = (
            rng.normal(0, 0.4, rows * n_out).tolist() for rows in (n_in, n_hidden, 1)
        )
        return kernel, recurrent or None, bias

    def make_layers(model_type):
        if model_type == "mlp":
            return (
                [make_layer(5, 4), make_layer(4, 3), make_layer(3, 1)]
                if rng.random() < 0.7
                else [make_layer(5, 1)]
            )
        return [
            make_layer(1, 3 * {"rnn": 1, "lstm": 4, "gru": 3}[model_type], 3),
            make_layer(3, 1),
        ]

    specs = [
        ("AAA-USD", kind, 300, weight)
        for kind in ("mlp", "rnn", "lstm", "gru")
        for weight in (2.0, None)
    ]
    specs += [
        ("AAA-USD", "gru", 354.9, 0.0),
        ("AAA-USD", "rnn", 353.9, 0.5),
        ("EEE", "mlp", -400, 0.0),
    ]
    specs += [
        (ticker, "mlp", -400, None)
        for ticker in ("FFF-USD", "GGG-USD", "HHH-USD", "PEG-USD", "UNLISTED-USD")
    ]
    rows = [
        (
            index,
            ticker,
            kind,
            timestamp_at(created),
            weight,
            rng.uniform(0, 1, 5),
            rng.uniform(0.3, 1, 5),
            make_layers(kind),
        )
        for index, (ticker, kind, created, weight) in enumerate(specs)
    ]
    return [*rows, (99, *rows[10][1:])]


def _forecast_log(rng) -> list[tuple]:
    def make_values(mean):
        return [
            _maybe_corrupt(rng, mean + rng.normal(0, 0.1), 0.15)
            for _ in range(rng.integers(0, 7))
        ]

    def make_interval():
        return [
            None,
            (make_values(0.3), make_values(1.0)),
            (None, make_values(1.0)),
            ([0.0] * 6, [0.0] * 6),
        ][rng.integers(4)]

    return [
        (
            index,
            int(rng.integers(20)),
            day(rng.integers(-300, 200)),
            make_values(0.7),
            make_interval(),
        )
        for index in range(500)
    ]


def _alert_reviews(rng) -> list[tuple]:
    labels = {
        "AAA-USD": (True, False, False, None),
        "aaa-usd": (True, False),
        "YES": (True,),
        "NO": (False,),
        "?": (None,),
    }
    reviews = [
        (ticker, choices[index % len(choices)])
        for ticker, choices in labels.items()
        for index in range(60)
    ]
    return [
        (
            index,
            ticker,
            day(index % 9),
            _maybe_corrupt(rng, round(rng.random() * 0.8 + 0.2 * bool(label), 1)),
            label,
        )
        for index, (ticker, label) in enumerate(reviews)
    ]
