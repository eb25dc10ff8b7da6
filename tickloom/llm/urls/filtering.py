"""Classify URLs by rule, falling back to calibrated language models when no rule matches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, pmod, when, xxhash64

from tickloom.llm.texts import sanitised_text
from tickloom.llm.urls.calibration import Calibration, calibrate
from tickloom.llm.urls.language_model import (
    UrlModels,
    count_ngrams,
    select_frequent_ngrams,
    url_key,
)
from tickloom.llm.urls.rules import UrlRule, with_matching_rule
from tickloom.operators.joins import salted_join
from tickloom.scratch import materialize, scratch_scope

_FOLDS = 5
_NEUTRAL_CALIBRATION = Calibration(slope=0.0, intercept=0.0)


class UrlFilter(NamedTuple):
    """The language models and calibration fitted by `train_url_filter`."""

    models: UrlModels
    calibration: Calibration


def label_urls_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `url` and `is_rejected` for pages that match a rule.

    Training on these labels generalises the rules to unmatched URLs.
    """
    matched = with_matching_rule(pages.select("url"), rules).filter(
        col("rule").isNotNull()
    )
    return matched.select("url", (col("verdict") == "block").alias("is_rejected"))


def train_url_filter(
    labelled: DataFrame, order: int = 4, max_grams: int = 200_000
) -> UrlFilter:
    """Train a URL filter on all distinct (`url`, `is_rejected`) rows, ignoring rows with nulls.

    Contexts have up to `order` characters. The models are broadcast, and `max_grams` bounds their
    size. The calibration is fitted on a 20% holdout, scored by models trained on the remaining
    URLs. The final models use every URL. If either class is missing, every probability is 0.5.
    """
    with_holdout_flag = labelled.select("url", "is_rejected").withColumn(
        "is_held_out", pmod(xxhash64("url"), _FOLDS) == 0
    )
    with scratch_scope() as save:
        labelled = materialize(with_holdout_flag.dropna().distinct())
        counts = materialize(count_ngrams(labelled, order, by=["is_held_out"]))
        models = UrlModels(save(select_frequent_ngrams(counts, max_grams)), order)
        if labelled.select("is_rejected").distinct().count() < 2:
            return UrlFilter(models, _NEUTRAL_CALIBRATION)
        train_ngrams = materialize(
            select_frequent_ngrams(counts.filter(~col("is_held_out")), max_grams)
        )
        holdout_scores = UrlModels(train_ngrams, order).score(
            labelled.filter("is_held_out")
        )
        return UrlFilter(models, calibrate(holdout_scores))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_filter: UrlFilter,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns one row per page: `page_id`, `host`, `path`, `rule`, `verdict`, `score` and `p_block`.

    A page with no matching rule is blocked if `p_block` is strictly greater than `threshold`.
    Pages that match a rule have a null score. Each distinct unmatched URL is scored once, in
    full, and the scores are attached with a salted join.

    Null URLs are treated as empty strings. Without `://`, host and path are empty. Null ids and
    duplicate rows are preserved, empty input returns no rows, and other columns are not read.
    """
    with_rules = with_matching_rule(
        pages.select("page_id", sanitised_text("url").alias("url")), rules
    )
    scores = url_filter.models.score(
        with_rules.filter(col("rule").isNull()).select("url").distinct()
    )
    p_block = url_filter.calibration.probability(col("score"))
    prediction = when(p_block > threshold, "block").otherwise("allow")
    keyed = with_rules.withColumn("url_key", url_key())
    return salted_join(keyed, scores, ["url_key"], "page_id").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", prediction).alias("verdict"),
        "score",
        p_block.alias("p_block"),
    )
