"""Variable-order character models of accepted and rejected URLs, with Witten-Bell smoothing.

A character's probability is its discounted frequency given the longest context, plus that
context's backoff weight times its probability given the next shorter context. Infrequent n-grams
are pruned and their mass goes to the backoff weight, so the order adapts to the data and the
model size is bounded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    regexp_extract_all,
    right,
    sha2,
    try_divide,
    unhex,
    zeroifnull,
)

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class UrlModels:
    """Language models for accepted and rejected URLs, stored as one row per n-gram.

    `seen_<class>` is the n-gram count, and `mass_<class>` is its context's Witten-Bell denominator.
    """

    grams: DataFrame
    order: int

    def score(self, urls: DataFrame) -> DataFrame:
        """Score each distinct row's `url` by its log-likelihood ratio, in nats per character.

        A positive `score` favours rejection. The result has `url_key` in place of `url`, which is
        too long to repeat for each character. The end marker counts as a character, so an empty
        URL also gets a score.
        """
        keys = ["url_key", *(name for name in urls.columns if name != "url")]
        distinct_urls = urls.withColumn("url_key", url_key()).dropDuplicates(keys)
        ngram_probs = self.grams.select(
            "gram",
            *(
                try_divide(f"seen_{c}", f"mass_{c}").alias(f"share_{c}")
                for c in _CLASSES
            ),
        )
        retained_mass = self.grams.groupBy("context").agg(
            *(
                try_divide(F.sum(f"seen_{c}"), F.max(f"mass_{c}")).alias(f"spent_{c}")
                for c in _CLASSES
            )
        )
        char_probs = distinct_urls.withColumn(
            "window", _explode_char_windows(self.order)
        ).withColumns(dict.fromkeys(_CLASSES, lit(_UNSEEN_CHAR_PROBABILITY)))
        interpolated = [
            (zeroifnull(f"share_{c}") + (1 - zeroifnull(f"spent_{c}")) * col(c)).alias(
                c
            )
            for c in _CLASSES
        ]
        for length in range(1, self.order + 2):
            ngram = right("window", lit(length))
            char_probs = (
                char_probs.join(broadcast(ngram_probs), col("gram") == ngram, "left")
                .join(
                    broadcast(retained_mass), col("context") == _context(ngram), "left"
                )
                .select(*keys, "window", *interpolated)
            )
        log_ratio = log("rejected") - log("accepted")
        return char_probs.groupBy(keys).agg(avg(log_ratio).alias("score"))


def url_key() -> Column:
    """Return the binary SHA-256 hash of `url` for use as a compact join key."""
    return unhex(sha2("url", 256))


def count_ngrams(labelled: DataFrame, order: int, by: Sequence[str] = ()) -> DataFrame:
    """Count n-grams of up to `order` + 1 characters per class, grouped by `by` and `gram`."""
    suffixes = array([right("window", lit(length)) for length in range(1, order + 2)])
    return (
        labelled.withColumn("window", _explode_char_windows(order))
        .withColumn("gram", explode(suffixes))
        .groupBy(*by, "gram")
        .agg(
            count_if(~col("is_rejected")).alias("seen_accepted"),
            count_if("is_rejected").alias("seen_rejected"),
        )
    )


def select_frequent_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Build the `UrlModels` table of the `max_grams` most frequent n-grams seen more than once."""
    count_cols = [f"seen_{c}" for c in _CLASSES]
    ngrams = counts.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    ngrams = ngrams.withColumn("context", _context(col("gram")))
    denominators = ngrams.groupBy("context").agg(
        *(
            (F.sum(f"seen_{c}") + count_if(col(f"seen_{c}") > 0)).alias(f"mass_{c}")
            for c in _CLASSES
        )
    )
    frequency = sum(map(col, count_cols))
    top_ngrams = (
        ngrams.filter(frequency > 1).orderBy(frequency.desc(), "gram").limit(max_grams)
    )
    return denominators.join(broadcast(top_ngrams), "context")


def _explode_char_windows(order: int) -> Column:
    """Emit a row per character of `url` and its end marker, with `order` preceding characters."""
    padded = concat(lit(_START * order), "url", lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}})).")))


def _context(ngram: Column) -> Column:
    return left(ngram, F.length(ngram) - 1)
