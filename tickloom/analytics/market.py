"""Market-wide analytics: top movers, dominance, a market index, cross rates and venue spreads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    ln,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from tickloom.functions.expressions import first_matching_label, reversed_order
from tickloom.functions.numbers import is_positive
from tickloom.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    WINDOW,
    Span,
    floor_to,
    in_any_span,
)
from tickloom.operators.joins import LookupTable, asof_join, asof_lookup
from tickloom.operators.sequences import with_balanced_slices, with_running_sum
from tickloom.operators.series import (
    contiguous_lag,
    has_tick_key,
    largest_asset,
    last_per_period,
    price_points,
    filter_priced_ticks,
)
from tickloom.operators.spot import extract_usd_quotes
from tickloom.operators.upkeep import covering_time_spans, first_per_key
from tickloom.scratch import materialize


def rank_top_movers(
    ticks: DataFrame, places: int = 10, size_ms: int = QUARTER_HOUR
) -> DataFrame:
    """Rank each window's top gainers and losers by the ratio of closing to opening price."""
    open_price = F.max(struct(reversed_order("timestamp"), "priceUsd"))["priceUsd"]
    close_price = F.max(struct("timestamp", "priceUsd"))["priceUsd"]
    price_changes = (
        filter_priced_ticks(ticks)
        .groupBy("id", floor_to("timestamp", size_ms).alias("start_ms"))
        .agg(open_price.alias("open_price"), close_price.alias("close_price"))
        .withColumn("ratio", col("close_price") / col("open_price"))
    )
    ratio = col("ratio")
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    rank_window = Window.partitionBy("start_ms", "side").orderBy(sort_key, "id")
    return (
        price_changes.filter(ratio != 1)
        .withColumn(
            "side", first_matching_label({"gainer": ratio > 1, "loser": ratio < 1})
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("start_ms", "side", "place", "id", "open_price", "close_price", "ratio")
    )


def compute_market_dominance(ticks: DataFrame) -> DataFrame:
    """Rank all assets by market cap for each hour, with individual and cumulative market shares."""
    valid_ticks = ticks.filter(has_tick_key() & is_positive("marketCapUsd"))
    hourly_caps = last_per_period(
        valid_ticks, floor_to("timestamp", HOUR).alias("hour_ms"), "marketCapUsd"
    )
    cap = col("marketCapUsd")
    sort_keys = [cap.desc(), "id"]
    sliced = materialize(with_balanced_slices(hourly_caps, ["hour_ms"], sort_keys))
    ranked = with_running_sum(
        sliced,
        ["hour_ms"],
        col("slice_no"),
        sort_keys,
        {"place": lit(1), "cap_so_far": cap},
    )
    totals = LookupTable(
        sliced.groupBy("hour_ms").agg(F.sum(cap).alias("total")), ["hour_ms"]
    )
    return totals.join(ranked, spread_by="id").select(
        "hour_ms",
        "id",
        cap.alias("market_cap"),
        col("place").cast("int"),
        (cap / col("total")).alias("share"),
        (col("cap_so_far") / col("total")).alias("cumulative_share"),
    )


def compute_market_index(ticks: DataFrame, base_level: float = 1000.0) -> DataFrame:
    """Compute a chain-linked, market-cap-weighted index.

    Each step compares only assets with a close in both windows, weighted by the earlier supply,
    so listings, outages and newly issued coins do not affect the index level.
    """
    valid_ticks = filter_priced_ticks(ticks).filter(is_positive("supply"))
    closes = last_per_period(
        valid_ticks,
        floor_to("timestamp", WINDOW).alias("start_ms"),
        "priceUsd",
        "supply",
    )
    current_value = F.sum(col("priceUsd") * col("earlier.supply"))
    previous_value = F.sum(col("earlier.priceUsd") * col("earlier.supply"))
    steps = materialize(
        closes.withColumn("earlier", contiguous_lag(struct("priceUsd", "supply")))
        .filter(col("earlier").isNotNull())
        .groupBy("start_ms")
        .agg(
            count("*").alias("member_count"),
            (current_value / previous_value).alias("growth"),
        )
    )
    # Per-day running sums run in parallel; only the daily totals go through a single task.
    chained = with_running_sum(
        steps, [], floor_to("start_ms", DAY), ["start_ms"], {"log_level": ln("growth")}
    )
    return chained.select(
        *steps.columns, (base_level * exp("log_level")).alias("index_level")
    )


def compute_cross_rates(
    ticks: DataFrame, max_age_ms: int = WINDOW, num_buckets: int = 32
) -> DataFrame:
    """Divide the prices of all other assets by the largest asset's last known price.

    The join is salted: assets are hashed into `num_buckets`, and the quotes are replicated to each.
    """
    quote_id = largest_asset(ticks)
    quotes = price_points(ticks.filter(col("id") == quote_id)).drop("id")
    replicated_quotes = quotes.withColumn(
        "part", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    base_points = price_points(ticks.filter(col("id") != quote_id))
    salted_points = base_points.withColumn("part", pmod(F.hash("id"), num_buckets))
    return asof_join(
        salted_points, replicated_quotes, ["part"], col("timestamp"), max_age_ms
    ).select(
        "id",
        "timestamp",
        quote_id.alias("quote_id"),
        col("found.timestamp").alias("quote_ms"),
        (col("price") / col("found.price")).alias("rate"),
    )


def compute_venue_spread(
    spot_responses: DataFrame, ticks: DataFrame, max_age_ms: int = WINDOW
) -> DataFrame:
    """Compare the second venue's USD quotes with the archive's last known price.

    Symbols are not unique, so each maps to the largest asset by market cap that ever used it.
    """
    market_caps = (
        filter_priced_ticks(ticks)
        .filter(col("symbol").isNotNull())
        .groupBy("symbol", "id")
        .agg(F.max("marketCapUsd").alias("cap"))
    )
    symbol_lookup = LookupTable(
        first_per_key(market_caps, ["symbol"], [desc("cap"), "id"]).drop("cap"),
        ["symbol"],
    )
    quotes = materialize(
        symbol_lookup.join(extract_usd_quotes(spot_responses), "response_id", "left")
    )

    quote_spans = covering_time_spans(quotes, "fetched_ms")
    lookup_spans = [
        Span(span.first_ms - max_age_ms, span.last_ms) for span in quote_spans
    ]
    candidate_ticks = ticks.filter(in_any_span("timestamp", lookup_spans))
    return asof_lookup(
        quotes, price_points(candidate_ticks), ["id"], "fetched_ms", max_age_ms
    ).select(
        "response_id",
        "symbol",
        "spot_price",
        "id",
        col("found.timestamp").alias("feed_ms"),
        col("found.price").alias("feed_price"),
        (col("spot_price") / col("found.price")).alias("price_ratio"),
    )
