"""Entity model training and PII detection in documents."""

from functools import cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, struct, transform

from tickloom.llm.pii.crf import SkipChainCrf, fit_crf
from tickloom.llm.pii.examples import generated_example
from tickloom.llm.pii.patterns import Span, pattern_spans
from tickloom.llm.texts import make_batch_udf, bounded_sample, sanitised_text

TRAINING_ROWS = 2000
TRAINING_STEPS = 60

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_CHUNK_BYTES = 2**18


def train_entity_model(
    labelled_df: DataFrame, max_rows: int = TRAINING_ROWS, steps: int = TRAINING_STEPS
) -> SkipChainCrf:
    """Fit a model to a sample of at most `max_rows` rows of `text` and `spans`.

    `spans` uses the schema returned by `find_personal_data`, with any kinds. Null means no spans.
    """
    spans = transform(
        array_compact("spans"),
        lambda span: struct([span[name] for name in Span._fields]),
    )
    sample_df = bounded_sample(
        labelled_df.select(sanitised_text(), spans).toDF("text", "spans"), max_rows
    )
    rows = sample_df.collect()
    spans_per_doc = [[Span(*span) for span in row.spans or []] for row in rows]
    return fit_crf([row.text for row in rows], spans_per_doc, steps)


@cache
def default_entity_model(examples: int = TRAINING_ROWS) -> SkipChainCrf:
    """Return a cached model for `person`, `address`, `local_phone`, `account` and `birth_date`.

    It is trained on `examples` synthetic texts, and detects a name only if the document introduces
    it somewhere, as in "Dr. ..." or "my name is ...".
    """
    texts, spans = zip(*map(generated_example, range(examples)), strict=True)
    return fit_crf(texts, spans, TRAINING_STEPS)


def find_personal_data(documents: DataFrame, model: SkipChainCrf) -> DataFrame:
    """Return `doc_id` and PII `spans` (`kind`, `start`, `end`) per document, without a shuffle.

    Valid `email`, `ip`, `card` and `phone` matches are always reported. Model entities are added
    unless they overlap a match. Spans are sorted by start, with ties in the order listed here.

    Null and empty texts have no spans. Each text is a single graph, regardless of length. Null ids
    and duplicate rows pass through, empty input returns no rows, and other columns are ignored.
    """

    def scan_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        return pa.array(
            list(map(_merge_pattern_matches, texts, model.find(texts))), _SPANS_TYPE
        )

    spans = make_batch_udf(scan_batch, _SPANS_TYPE, _CHUNK_BYTES)(sanitised_text())
    return documents.select("doc_id", spans.alias("spans"))


def _merge_pattern_matches(text: str, entities: list[Span]) -> list[Span]:
    matches = pattern_spans(text)
    is_matched = np.zeros(len(text), bool)
    for _, start, end in matches:
        is_matched[start:end] = True
    non_overlapping = [
        span for span in entities if not is_matched[span.start : span.end].any()
    ]
    return sorted(matches + non_overlapping, key=attrgetter("start"))
