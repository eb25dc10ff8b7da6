"""Detect credentials in documents using known patterns and a randomness score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from tickloom.functions.expressions import let
from tickloom.llm.secrets.markov import KEY_CHARACTER, RandomnessModel
from tickloom.llm.spans import find_matches, prefix_scan
from tickloom.llm.texts import sanitised_text

SECRET_KINDS = ("assign", "access", "hex")
_KINDS = (*SECRET_KINDS, "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_KEY = "[0-9a-f]{24,}"


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_score: float = 0.25,
) -> DataFrame:
    """Find the spans of likely secrets in each document, without a shuffle.

    Returns one row per document with `doc_id` and `spans`, an array of (`kind`, `start`, `end`).
    Spans are sorted by start offset, then by kind in this order:

    - `assign`: a full assignment of a value of six or more characters to a name such as `token`.
    - `access`: an access key id.
    - `hex`: 24 or more hexadecimal digits.
    - `random`: a run of at least `min_length` key characters that `model` scores above
      `min_score`, unless it is covered by a span of one of the first three kinds.

    Texts are scanned in full, and null or empty texts have no spans. Null ids and duplicate rows
    are preserved, empty input returns no rows, and other columns are ignored.
    """
    text = col("text")
    assignments = F.filter(
        find_matches(text, _ASSIGNMENT),
        lambda match: length(regexp_extract(match.text, _ASSIGNMENT, 2))
        >= _MIN_VALUE_LENGTH,
    )
    random_matches = F.filter(
        find_matches(text, f"{KEY_CHARACTER}{{{min_length},}}"),
        lambda match: model.score(match.text) > min_score,
    )
    key_matches = [find_matches(text, pattern) for pattern in (_ACCESS_KEY, _HEX_KEY)]
    ranked_spans = [
        _to_ranked_spans(matches, rank)
        for rank, matches in enumerate([assignments, *key_matches, random_matches])
    ]
    spans = transform(
        let(sort_array(concat(*ranked_spans)), _drop_covered_random_spans),
        lambda span: struct(
            lit(list(_KINDS))[span["rank"]].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    texts = documents.select("doc_id", sanitised_text().alias("text"))
    return texts.select("doc_id", spans.alias("spans"))


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    return transform(
        matches,
        lambda match: struct(
            match.start.alias("start"), lit(rank).alias("rank"), match.end.alias("end")
        ),
    )


def _drop_covered_random_spans(spans: Column) -> Column:
    def filter_spans(running_max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["rank"] < len(SECRET_KINDS))
            | (span.end > zeroifnull(get(running_max_ends, i - 1))),
        )

    return let(
        prefix_scan(transform(spans, lambda span: span.end), greatest), filter_spans
    )
