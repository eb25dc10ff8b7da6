"""Repair tick ids, timestamp units and invalid prices using only data in the archive."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    nullif,
    translate,
    trim,
    when,
)

from tickloom.functions.numbers import is_positive, positive_or_null
from tickloom.functions.times import EARLIEST_PLAUSIBLE_MS, SECOND, Span
from tickloom.operators.joins import LookupTable
from tickloom.scratch import materialize

_ID_LOOKUP_KEYS = ("symbol", "name")
_EPOCH_SECONDS_RANGE = Span(EARLIEST_PLAUSIBLE_MS // SECOND, EARLIEST_PLAUSIBLE_MS - 1)


def with_resolved_id(ticks: DataFrame) -> DataFrame:
    """Add `true_id`: the id with surrounding spaces trimmed and ASCII letters lowercased.

    A null or blank id is backfilled by an exact match on symbol and name, and resolves to null
    unless exactly one asset matches. Only those rows are joined; the others are not shuffled.
    """
    normalised_id = translate(trim("id"), ascii_uppercase, ascii_lowercase)
    normalised = ticks.withColumn("true_id", nullif(normalised_id, lit("")))
    has_id = col("id").isNotNull() & (trim("id") != "")
    id_lookup = LookupTable(_unambiguous_id_lookup(normalised), _ID_LOOKUP_KEYS)
    backfilled = materialize(id_lookup.join(ticks.filter(~has_id), "timestamp", "left"))
    return normalised.filter(has_id).unionByName(backfilled)


def is_repairable() -> Column:
    """Check whether a row from `with_resolved_id` has both a resolved id and a timestamp."""
    return col("true_id").isNotNull() & col("timestamp").isNotNull()


def repair_ticks(resolved: DataFrame) -> DataFrame:
    """Repair the repairable rows from `with_resolved_id` and flag each changed value.

    Timestamps of 10 to 12 digits are converted from seconds to milliseconds. A price that is not
    finite and positive is imputed as market cap divided by supply, provided both inputs and the
    result are finite and positive. Duplicate and conflicting rows are retained, and the repair
    is idempotent on tick values.
    """
    implied_price = positive_or_null("marketCapUsd") / positive_or_null("supply")
    is_price_invalid = positive_or_null("priceUsd").isNull()
    flags = {
        "id_repaired": ~col("true_id").eqNullSafe(col("id")),
        "time_repaired": _EPOCH_SECONDS_RANGE.holds("timestamp"),
        "price_repaired": is_price_invalid
        & is_positive(implied_price).eqNullSafe(True),
    }
    repairs = {
        "id": col("true_id"),
        "timestamp": col("timestamp") * when(col("time_repaired"), SECOND).otherwise(1),
        "priceUsd": when(col("price_repaired"), implied_price).otherwise(
            col("priceUsd")
        ),
    }
    return (
        resolved.filter(is_repairable())
        .withColumns(flags)
        .withColumns(repairs)
        .drop("true_id")
    )


def _unambiguous_id_lookup(ticks: DataFrame) -> DataFrame:
    """Map each (symbol, name) that also occurs without an id to its `true_id`, if unique."""
    candidates = (
        ticks.select(*_ID_LOOKUP_KEYS, "true_id")
        .dropna(subset=_ID_LOOKUP_KEYS)
        .distinct()
    )
    should_backfill = (count("true_id") == 1) & bool_or(col("true_id").isNull())
    id_lookup = candidates.groupBy(*_ID_LOOKUP_KEYS).agg(
        F.max("true_id").alias("true_id"), should_backfill.alias("is_wanted")
    )
    return id_lookup.filter("is_wanted").drop("is_wanted")
