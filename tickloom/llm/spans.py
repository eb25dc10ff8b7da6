"""Column expressions for text spans. Offsets are in code points, and the end is exclusive."""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tickloom.functions.expressions import let


def find_matches(text: Column, pattern: str) -> Column:
    """Return `start`, `end` and `text` for the leftmost non-overlapping matches of `pattern`.

    Spark returns the matches and the gaps between them, so offsets are computed as running sums
    of their lengths.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches,
            when(size(matches) > 0, prefix_scan(lengths, add)).otherwise(array()),
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `values` using `combine`.

    The stride doubles on each pass over the array (Hillis-Steele). Appending one element at a
    time would take quadratic time on a text with many matches.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(levels, items, scan_step)

    return let(values, scan)


def span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build summary columns for an array of spans.

    `n_<kind>` counts the spans of each base kind, `base_sha256` hashes the serialized spans of
    those kinds, and `spans` holds all spans serialized as a string.
    """

    def serialize(selected: Column) -> Column:
        return array_join(
            transform(
                selected, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
