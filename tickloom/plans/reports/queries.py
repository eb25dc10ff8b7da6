"""Summary reports over the archive."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import sketches
from tickloom.jobs import reports
from tickloom.operators.summaries import summary_rollup
from tickloom.plans.dataset import AS_OF_MS, Workspace, archive_source, archived_ticks


def trailing_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset's mean price, maximum price and total volume over the last 15 minutes."""
    archive = archive_source(spark, data_dir)
    return reports.write_trailing_report(archive, Workspace(spark).store, AS_OF_MS)


def trailing_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build historical snapshots of the trailing report at 5-minute intervals."""
    return reports.write_report_history(
        archive_source(spark, data_dir), Workspace(spark).store
    )


def backfill_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill price statistics per asset and 2-minute window from the full archive."""
    return reports.backfill_windows(
        archive_source(spark, data_dir), Workspace(spark).store
    )


def asset_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each asset's summary statistics per hour, per day and overall."""
    return summary_rollup(archived_ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's daily 5th, 50th and 95th price percentiles."""
    return sketches.estimate_daily_price_quantiles(archived_ticks(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct asset and tick counts per hour, per day and overall."""
    return sketches.estimate_distinct_counts(archived_ticks(spark, data_dir))
