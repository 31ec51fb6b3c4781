"""Test implied volatility against a per-quote reference solver, and check the option jobs' outputs."""

import math
from datetime import datetime

from sigmatide.plans import options
from tests import brute_force
from tests.awkward_market import OPTION_NAMES
from tests.support import assert_same_rows, read_input_rows, read_output_table


def usable(number) -> bool:
    return number is not None and 0 < number < math.inf


def test_implied_volatility_uses_spot_price_as_of_quote_time(run, awkward_market):
    quotes = {
        quote["quote_id"]: quote
        for quote in read_input_rows(awkward_market, "option_quotes")
    }.values()
    sorted_quotes = sorted(
        quotes, key=lambda quote: (quote["quoted_at"], quote["quote_id"])
    )
    expected = []
    for quote in (
        quote for quote in quotes if quote["instrument_name"] in OPTION_NAMES
    ):
        currency, expiry, strike, option_type = quote["instrument_name"].split("-")[:4]
        spot_quotes = [
            row
            for row in sorted_quotes
            if row["instrument_name"] == f"{currency}-PERPETUAL"
        ]
        spot_history = [
            row["last_price"]
            for row in spot_quotes
            if row["quoted_at"] <= quote["quoted_at"]
        ]
        spot = [math.nan, *filter(usable, spot_history)][-1]
        tte_years = (
            datetime.strptime(f"{expiry[:-2]}20{expiry[-2:]}", "%d%b%Y")
            - quote["quoted_at"]
        ).days / 365
        inputs = (quote["last_price"], spot, float(strike), tte_years)
        iv = (
            brute_force.implied_volatility(*inputs, option_type == "C")
            if all(map(usable, inputs))
            else math.nan
        )
        expected.append(
            (
                quote["quote_id"],
                quote["instrument_name"],
                float(strike),
                spot,
                tte_years,
                iv,
            )
        )

    result = run(options.implied_volatility_solve, awkward_market)

    assert 100 < result["iv"].count() < len(result) - 100
    assert_same_rows(result, expected, "quote_id")


def test_implied_volatilities_reproduce_quoted_prices(run, sample_market):
    prices = {
        quote["quote_id"]: quote["last_price"]
        for quote in read_input_rows(sample_market, "option_quotes")
    }
    solved_quotes = run(options.implied_volatility_solve, sample_market).dropna()
    assert len(solved_quotes) > 1000
    for row in solved_quotes.itertuples():
        is_call = row.instrument_name.split("-")[3] == "C"
        price = brute_force.black_scholes(
            row.iv, row.spot_price, row.strike, row.tte, is_call
        )
        assert math.isclose(price, prices[row.quote_id], rel_tol=1e-8)


def test_rejected_responses_and_entries_are_written_idempotently(
    spark, awkward_market, tmp_path
):
    for _ in range(2):
        chains_df = options.ingest_option_chains(spark, awkward_market, tmp_path)
    rejected = read_output_table(spark, tmp_path, "rejected_entries")
    is_response_level = rejected["entry_index"].isna()
    assert set(rejected[is_response_level]["reason"]) == {
        "invalid_spot_json",
        "invalid_chain_json",
        "no_spot_price",
        "no_chain",
    }
    assert set(rejected[~is_response_level]["reason"]) == {"not_an_option", "no_price"}
    assert not rejected.duplicated(["response_id", "entry_index"]).any()
    assert len(read_output_table(spark, tmp_path, "option_chains")) == chains_df.count()


def test_currencies_without_options_are_reported(spark, awkward_market, tmp_path):
    options.combined_volatility_data(spark, awkward_market, tmp_path)
    reported_currencies = set(
        read_output_table(spark, tmp_path, "currencies_without_options")["currency"]
    )
    assert {"BBB", "NONE"} <= reported_currencies
    assert "AAA" not in reported_currencies
