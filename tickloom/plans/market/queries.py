"""Cross-asset market analytics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import comovement, history, market, risk
from tickloom.plans.dataset import archived_ticks
from tickloom.sources.captures import read_table


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per 15-minute window."""
    return market.rank_top_movers(archived_ticks(spark, data_dir))


def market_cap_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all assets by market cap each hour and compute their share of the total."""
    return market.compute_market_dominance(archived_ticks(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-cap-weighted index of all assets at 2-minute intervals."""
    return market.compute_market_index(archived_ticks(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every price to units of the largest asset."""
    return market.compute_cross_rates(archived_ticks(spark, data_dir))


def asset_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's beta, using the largest asset as the benchmark."""
    return risk.compute_market_beta(archived_ticks(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's top five peers by return correlation."""
    return comovement.closest_peers(archived_ticks(spark, data_dir))


def co_movement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of assets linked by strongly correlated returns."""
    return comovement.correlated_groups(archived_ticks(spark, data_dir))


def list_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets whose feed rank changed between two list responses."""
    return history.detect_rank_changes(read_table(spark, data_dir, "list_responses"))


def spot_feed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between the second venue's quotes and the last known archived price."""
    responses = read_table(spark, data_dir, "spot_responses")
    return market.compute_venue_spread(responses, archived_ticks(spark, data_dir))
