"""Tests for secret scanning. All keys, tokens and passwords are fake test data."""

import hashlib
import re
import string
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.llm.support import (
    row_multiset,
    documents,
    executed_plan,
    prose,
    sql_row_multiset,
    with_conflicting_columns,
)
from tests.support import dataset_path
from tickloom.llm.queries import secret_report
from tickloom.llm.secrets.markov import train_randomness_model
from tickloom.llm.secrets.samples import build_labelled_samples
from tickloom.llm.secrets.scan import find_secrets

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FAKE_SECRET = "q7ZxV2mK9pLw4RtB8nYc3HdF"


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(build_labelled_samples(documents(spark, [])))


def collect_spans(spark, model, texts):
    rows = find_secrets(documents(spark, enumerate(texts)), model).collect()
    return [list(map(tuple, spans)) for _, spans in sorted(rows)]


def test_secret_report_matches_regex_reference_without_false_positives(spark):
    texts = dict(sql_row_multiset("SELECT doc_id, text FROM documents").keys())
    report_df = secret_report(spark, dataset_path("sf0.01"))
    assert not re.search("Python|Arrow|Exchange", executed_plan(report_df))
    rows = report_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(serialized_spans.count(kind) for kind, *_ in PATTERNS)
        assert row.spans == serialized_spans


def test_patterns_match_regex_reference_on_fuzzed_input(spark, model):
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "abcde",
        "AKIA",
        "\n",
    ]
    fragments += ["0123456789ab", "ABCD1234", "secret='"]
    texts = ["".join(Random(seed).choices(fragments, k=60)) for seed in range(400)]
    actual = [
        [s for s in spans if s[0] != "random"]
        for spans in collect_spans(spark, model, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_flags_standalone_keys_but_skips_identifiers_and_regex_matches(
    spark, model
):
    texts = [
        f"😀 {FAKE_SECRET}.",
        f"token={FAKE_SECRET}",
        "getElementsByClassName " + "-" * 30 + " " + "x" * 30,
    ]
    assert collect_spans(spark, model, texts) == [
        [("random", 2, 26)],
        [("assign", 0, 30)],
        [],
    ]


def test_held_out_accuracy(spark, model):
    rng = Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(alphabets[n % 2], k=20 + n % 20)) for n in range(400)]
    identifiers = {
        name for obj in (F, spark, spark.range(0), pytest) for name in dir(obj)
    }
    identifiers = [name for name in identifiers if len(name) >= 16]
    assert sum(map(bool, collect_spans(spark, model, keys))) >= 0.98 * len(keys)
    assert sum(map(bool, collect_spans(spark, model, identifiers))) <= 0.02 * len(
        identifiers
    )


def test_model_scores_reflect_training_labels(spark):
    rows = [("abababab", True), ("aaaabbbb", False), (None, True), ("bbbbbbbb", None)]
    custom_model = train_randomness_model(
        spark.createDataFrame(rows, "text string, is_random boolean")
    )
    scores = [custom_model.score(lit(token)) for token in ("bab", "bbb")]
    alternating_score, repeated_score = spark.range(1).select(scores).first()
    assert alternating_score > 0 > repeated_score


def test_scans_long_document_with_many_secrets(spark, model):
    text = f"{prose(0, 3)} token=abcdef " * 30_000 + "f" * 200_000
    assert collect_spans(spark, model, [text]) == [reference_spans(text)]


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (1, FAKE_SECRET),
                (1, FAKE_SECRET),
                (None, FAKE_SECRET),
                (2, None),
                (3, ""),
            ],
        )
    )
    span_counts_df = find_secrets(docs_df, model).select("doc_id", size("spans"))
    assert row_multiset(span_counts_df) == Counter(
        [(1, 1), (1, 1), (None, 1), (2, 0), (3, 0)]
    )
    assert build_labelled_samples(docs_df, generated=0).isEmpty()
    assert find_secrets(documents(spark, []), model).isEmpty()
