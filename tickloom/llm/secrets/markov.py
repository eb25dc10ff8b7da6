"""Likelihood-ratio scoring with character Markov chains for random strings and identifiers."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from math import log
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    explode,
    instr,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    try_divide,
)

from tickloom.functions.expressions import let

_CHAR_CLASSES = (ascii_uppercase, ascii_lowercase, digits, "+/_-")
ALPHABET = "".join(_CHAR_CLASSES)
KEY_CHARACTER = "[A-Za-z0-9+/_-]"

# Interpolation weight of the character-class estimate in each transition probability.
_CLASS_WEIGHT = 0.2


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. non-random) for every `ALPHABET` transition, in nats."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition; a positive score means random.

        `token` must contain only `ALPHABET` characters.
        """
        # One string, which the optimizer folds into an array, is far cheaper than 4,356 literals.
        ratios_csv = ",".join(f"{ratio:.3f}" for ratio in self.log_ratios)
        lookup_table = split(lit(ratios_csv), ",").cast("array<double>")

        def compute_mean_ratio(ratios: Column, codes: Column) -> Column:
            scores = transform(
                F.slice(codes, 2, size(codes)),
                lambda code, prev_index: ratios[
                    codes[prev_index] * len(ALPHABET) + code
                ],
            )
            return try_divide(
                aggregate(scores, lit(0.0), lambda acc, x: acc + x), size(scores)
            )

        char_codes = transform(
            split(token, ""), lambda char: instr(lit(ALPHABET), char) - 1
        )
        return let(
            lookup_table,
            lambda ratios: let(
                char_codes, lambda codes: compute_mean_ratio(ratios, codes)
            ),
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to all `samples`, using the `text` and `is_random` columns.

    Spark counts the transitions, and only the counts, two per character bigram, are collected. Rows
    with a null are ignored. A label without samples falls back to the smoothing prior.
    """
    bigrams = regexp_extract_all("text", lit(f"(?=({KEY_CHARACTER}{{2}}))."))
    transitions_df = samples.select("is_random", explode(bigrams).alias("pair"))
    rows = transitions_df.groupBy("is_random", "pair").count().collect()
    random_log_probs, non_random_log_probs = (
        _log_probabilities(
            {pair: count for label, pair, count in rows if label is target_label}
        )
        for target_label in (True, False)
    )
    return RandomnessModel(
        tuple(
            a - b for a, b in zip(random_log_probs, non_random_log_probs, strict=True)
        )
    )


def _log_probabilities(counts: Mapping[str, int]) -> list[float]:
    """Estimate transition log-probabilities from bigram counts.

    Relative frequencies are interpolated with an add-one smoothed chain over character classes.
    """
    char_to_class = {
        char: char_class for char_class in _CHAR_CLASSES for char in char_class
    }
    outgoing_counts = Counter()
    class_counts = Counter(product(_CHAR_CLASSES, _CHAR_CLASSES))
    for (first, second), count in counts.items():
        outgoing_counts[first] += count
        class_counts[char_to_class[first], char_to_class[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        from_class = char_to_class[first]
        to_class = char_to_class[second]
        class_prob = class_counts[from_class, to_class] / sum(
            class_counts[from_class, other] for other in _CHAR_CLASSES
        )
        class_prob /= len(to_class)
        bigram_prob = (counts.get(first + second, 0) + class_prob) / (
            outgoing_counts[first] + 1
        )
        return (1 - _CLASS_WEIGHT) * bigram_prob + _CLASS_WEIGHT * class_prob

    return [
        log(estimate_probability(first, second))
        for first, second in product(ALPHABET, ALPHABET)
    ]
