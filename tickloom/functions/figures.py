"""Metrics shared by all reports: average price, maximum price and total volume.

The average is unweighted. `volumeUsd24Hr` is a rolling 24-hour metric, so its sum grows with the
polling rate. It is only comparable between assets polled at the same rate and is not the
actual traded volume.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tickloom.schemas import DOUBLE, LONG, record

# Partial aggregates store sums and counts instead of an average so they can be merged.
TOTALS_SCHEMA = record(
    tick_count=LONG,
    price_sum=DOUBLE,
    price_count=LONG,
    max_price=DOUBLE,
    total_volume=DOUBLE,
)


def tick_totals_aggs() -> list[Column]:
    """Return expressions that aggregate ticks into the `TOTALS_SCHEMA` columns."""
    return [
        count("*").alias("tick_count"),
        F.sum("priceUsd").alias("price_sum"),
        count("priceUsd").alias("price_count"),
        F.max("priceUsd").alias("max_price"),
        F.sum("volumeUsd24Hr").alias("total_volume"),
    ]


def merge_totals_aggs() -> list[Column]:
    """Return aggregate expressions that merge `TOTALS_SCHEMA` rows."""
    return [
        (F.max if name == "max_price" else F.sum)(name).alias(name)
        for name in TOTALS_SCHEMA.names
    ]


def metrics_from_totals() -> list[Column]:
    """Derive the three report metrics from the `TOTALS_SCHEMA` columns."""
    average_price = try_divide("price_sum", "price_count").alias("average_price")
    return [average_price, col("max_price"), col("total_volume")]
