"""Split validated rows on their rejection `reason`, which is null for valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col("reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, the complement of `accepted`."""
    return validated.filter(col("reason").isNotNull())
