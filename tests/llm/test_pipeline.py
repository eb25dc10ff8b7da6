"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import row_multiset, documents, prose, with_conflicting_columns
from tickloom.llm.dataset import get_tokenizer_model_path
from tickloom.scratch import materialize

LONG_TEXT = prose(1, 50_000)
CLEAN_DOCS = [(n, prose(n), f"source{n % 2}", "en") for n in range(10, 50)]
CLEAN_DOCS += [(1, LONG_TEXT, None, None), (None, prose(2), "source0", "en")]
NEAR_DUPLICATES = [
    (2, f"{LONG_TEXT} more", None, None),
    (50, prose(10).title(), "source1", "en"),
]
EXACT_DUPLICATES = [CLEAN_DOCS[1], (3, prose(12).replace(" ", "", 1), "source0", "en")]
LOW_QUALITY_DOCS = [
    (4, None, None, None),
    (5, "", "source0", "en"),
    (6, "buy now " * 100, "source1", "en"),
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(
            spark, CLEAN_DOCS + NEAR_DUPLICATES + EXACT_DUPLICATES + LOW_QUALITY_DOCS
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
        assert outputs[-1].dtypes == docs.dtypes
    _, filtered, exact_deduped, near_deduped, mixed = (
        row_multiset(df, *docs.columns[:4]) for df in outputs
    )
    assert filtered == Counter(CLEAN_DOCS + NEAR_DUPLICATES + EXACT_DUPLICATES)
    assert exact_deduped == Counter(CLEAN_DOCS + NEAR_DUPLICATES)
    assert near_deduped == Counter(CLEAN_DOCS)
    # Both small sources reach the epoch limit. The long text is sampled once for the remaining
    # 1.47 epochs.
    assert mixed == {row: 1 if row[2] is None else 2 for row in CLEAN_DOCS}

    tokenizer = SentencePieceProcessor(model_file=str(get_tokenizer_model_path()))
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = Counter((row.doc_id, tokenizer.decode(row.ids)) for row in encoded)
    assert decoded == Counter(row[:2] for row in mixed.elements())
    assert all(row.round_trip for row in encoded)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality_rules", 2),
        ("exact_dedup", 3),
        ("simhash_near_dedup", 3),
        ("source_mixing", 4),
        ("sentencepiece", 5),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input_in_isolation(spark, name, rows):
    edge_cases_df = documents(
        spark, [(None,), (1, ""), (2, prose(2), "a"), (2, prose(2), "a")]
    )
    # Deliberately invalid UTF-8.
    malformed_df = documents(spark, [(3, "", "b")]).withColumn(
        "text", lit(b"\xff").cast("string")
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(
            stage(
                spark, with_conflicting_columns(edge_cases_df.union(malformed_df)), ""
            )
            .drop("text")
            .collect()
        )
        == rows
    )
    assert stage(spark, documents(spark, []), "").isEmpty()
