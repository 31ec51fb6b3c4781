"""Parse the exchange's raw JSON responses into option chains.

Chains are parsed in two steps, first into an array of raw entries and then entry by entry, so that a malformed entry
does not invalidate the rest of the chain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.functions.instruments import option_terms, years_to_expiry
from sigmatide.functions.numeric import holds
from sigmatide.functions.parsing import STRICT_JSON_OPTIONS, is_single_json_value

SPOT_SCHEMA = "result struct<last_price: double>"
CHAIN_SCHEMA = "result array<string>"
ENTRY_SCHEMA = "instrument_name string, last_price double, mark_iv double"

OPTION_COLUMNS = (
    "response_id",
    "entry_index",
    "currency",
    "instrument_name",
    "expiry",
    "strike",
    "option_type",
    "price",
    "spot_price",
    "iv",
    "tte",
)


def parse_chains(responses: DataFrame) -> DataFrame:
    """Return one row per chain entry and one per invalid response. ``reason`` is null for valid, priced options."""
    parsed_df = responses.distinct().withColumns(
        {
            "spot_price": F.from_json("spot_body", SPOT_SCHEMA, STRICT_JSON_OPTIONS)[
                "result"
            ]["last_price"],
            "entries": _parse_entries(F.col("chain_body")),
            "unquoted": _non_object_entry_flags(),
        }
    )
    validated_df = parsed_df.withColumn("reason", _response_rejection_reason())
    valid_response_entries = F.when(F.isnull("reason"), F.col("entries"))
    is_non_object = holds(F.get("unquoted", "entry_index"))
    entries = (
        validated_df.select(
            "*",
            F.posexplode_outer(valid_response_entries).alias(
                "entry_index", "entry_text"
            ),
        )
        .dropna(how="all", subset=["entry_index", "reason"])
        .withColumn(
            "entry",
            F.from_json(
                F.when(~is_non_object, F.col("entry_text")),
                ENTRY_SCHEMA,
                STRICT_JSON_OPTIONS,
            ),
        )
        .withColumns(
            {
                "instrument_name": F.col("entry.instrument_name"),
                "price": F.col("entry.last_price"),
                "iv": F.col("entry.mark_iv"),
                **option_terms("entry.instrument_name"),
            }
        )
        .withColumns(
            {
                "tte": years_to_expiry("fetched_at", "expiry"),
                "reason": _entry_rejection_reason(),
            }
        )
    )
    rejected_text = F.when(F.isnotnull("reason"), F.col("entry_text"))
    return entries.select(*OPTION_COLUMNS, "reason", rejected_text.alias("entry_text"))


def select_priced_options(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, priced options that make up the option chain table."""
    return parsed_df.filter(F.isnull("reason")).select(*OPTION_COLUMNS)


def rejected_entries(parsed_df: DataFrame) -> DataFrame:
    """Return rejected entries with their ``reason``. A null ``entry_index`` means the whole response was rejected."""
    return parsed_df.dropna(subset="reason").select(
        "response_id", "entry_index", "currency", "reason", "entry_text"
    )


def _parse_entries(body: Column) -> Column:
    return F.from_json(body, CHAIN_SCHEMA, STRICT_JSON_OPTIONS)["result"]


def _non_object_entry_flags() -> Column:
    """Flag entries that cannot be non-empty JSON objects. Returns null if the body has no escape sequences.

    As raw text, a string containing a serialised object is indistinguishable from the object itself. However, all of
    its quotes were escaped, so none remain once the body's escape sequences are masked.
    """
    body = F.col("chain_body")
    masked_body = F.when(body.contains("\\"), F.regexp_replace(body, r"\\.", "_"))
    return F.transform(_parse_entries(masked_body), lambda entry: ~entry.contains('"'))


def _response_rejection_reason() -> Column:
    return (
        F.when(~is_single_json_value("spot_body"), "invalid_spot_json")
        .when(~is_single_json_value("chain_body"), "invalid_chain_json")
        .when(F.isnull("spot_price"), "no_spot_price")
        .when(F.isnull("entries"), "no_chain")
    )


def _entry_rejection_reason() -> Column:
    return F.coalesce(
        "reason",
        F.when(F.isnull("expiry"), "not_an_option").when(F.isnull("price"), "no_price"),
    )
