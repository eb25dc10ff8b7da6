"""Parse and validate spot quotes from a second venue and replies from the quote relay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, posexplode, split, try_variant_get, when

from tickloom.functions.expressions import first_matching_label
from tickloom.functions.json_values import (
    is_empty_json,
    is_json,
    json_type_of,
    parse_object,
    variant_string,
    with_parsed_column,
)
from tickloom.functions.numbers import is_positive, parse_decimal, positive_or_null
from tickloom.operators.responses import filter_ok_responses
from tickloom.schemas import STRING, VARIANT, record

# Error payload that relay clients expect for an unusable quote, regardless of currency pair.
SPOT_ERROR = '{"error":"Failed to fetch Bitcoin price."}'


def spot_or_error(responses: DataFrame) -> DataFrame:
    """Return each body unchanged, or `SPOT_ERROR` if it is missing, malformed or an empty value.

    The HTTP status is ignored, so the venue's own error objects pass through.
    """
    body = col("body")
    validated = responses.withColumn("failed", ~is_json(body) | is_empty_json(body))
    payload = when(col("failed"), SPOT_ERROR).otherwise(body)
    return validated.select("response_id", "failed", payload.alias("payload"))


def extract_usd_quotes(responses: DataFrame) -> DataFrame:
    """Extract `symbol` and `spot_price` from responses that quote a positive USD price."""
    schema = record(data=record(amount=STRING, base=VARIANT, currency=STRING))
    parsed = with_parsed_column(
        responses, "quote", parse_object(col("body"), schema)["data"]
    )
    quotes = parsed.filter(col("quote.currency") == "USD").select(
        "response_id",
        "fetched_ms",
        variant_string(col("quote.base")).alias("symbol"),
        parse_decimal(col("quote.amount")).alias("spot_price"),
    )
    return quotes.filter(col("symbol").isNotNull() & is_positive("spot_price"))


def parse_reply_lines(replies: DataFrame) -> DataFrame:
    """Split successful replies into non-empty lines and add each line's JSON type as `kind`."""
    lines = filter_ok_responses(replies).select(
        "reply_id",
        posexplode(split("body", r"\r\n|\n|\r")).alias("position", "line_text"),
    )
    return lines.filter(col("line_text") != "").select(
        "reply_id",
        (col("position") + 1).alias("line_no"),
        "line_text",
        json_type_of(col("line_text")).alias("kind"),
    )


def validate_quote_lines(lines: DataFrame) -> DataFrame:
    """Add `base`, `currency`, `amount` and `reason` to lines that have a `line_text` and a `kind`.

    A valid quote is an object whose `data` has string `base` and `currency` fields and a finite
    positive decimal `amount`, optionally quoted. Other JSON is `no_quote`; non-JSON is `invalid`.
    """
    object_json = when(col("kind") == "object", col("line_text"))
    parsed = with_parsed_column(
        lines, "data", parse_object(object_json, record(data=VARIANT))["data"]
    )
    quote_cols = {
        "base": variant_string(try_variant_get("data", "$.base", "variant")),
        "currency": variant_string(try_variant_get("data", "$.currency", "variant")),
        "amount": positive_or_null(
            parse_decimal(try_variant_get("data", "$.amount", "string"))
        ),
    }
    errors = {
        "invalid": col("kind") == "invalid",
        "no_quote": isnull("base") | isnull("currency") | isnull("amount"),
    }
    return (
        parsed.withColumns(quote_cols)
        .withColumn("reason", first_matching_label(errors))
        .drop("data")
    )
