"""Backtest of the moving-average crossover strategy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, last, lead, product, struct

from tickloom.analytics.indicators import filter_crossover_closes
from tickloom.operators.sequences import through_current_row
from tickloom.operators.series import asset_window_spec, window_closes

# Combined cost of buying and selling, as a fraction of the position.
ROUND_TRIP_FEE = 0.002


def backtest_crossovers(
    ticks: DataFrame, short: int = 5, long: int = 20, fee: float = ROUND_TRIP_FEE
) -> DataFrame:
    """Return one row per trade, buying on each upward crossover and selling on each downward one.

    A signal is known only after its window closes, so the order is filled at the asset's next
    close, however late, and is dropped if there is none. A position that stays open has a null
    `exit_ms` and is valued at the last close. `growth` is the trade's growth factor net of the fee,
    and `equity` is its cumulative product per asset. Closes are shuffled and sorted once.
    """
    asset_window = asset_window_spec()
    unbounded_window = asset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    closes = window_closes(ticks).withColumns(
        {
            "fill": lead(struct("start_ms", "close_price")).over(asset_window),
            "last_price": last("close_price").over(unbounded_window),
        }
    )
    orders = filter_crossover_closes(closes, short, long).filter(
        col("fill").isNotNull()
    )
    trades = (
        orders.withColumn("sale", lead("fill").over(asset_window))
        .filter(col("direction") == "up")
        .withColumn("exit_price", coalesce("sale.close_price", "last_price"))
        .withColumn("growth", col("exit_price") / col("fill.close_price") * (1 - fee))
    )
    return trades.select(
        "id",
        col("fill.start_ms").alias("entry_ms"),
        col("fill.close_price").alias("entry_price"),
        col("sale.start_ms").alias("exit_ms"),
        "exit_price",
        "growth",
        product("growth").over(through_current_row(asset_window)).alias("equity"),
    )
