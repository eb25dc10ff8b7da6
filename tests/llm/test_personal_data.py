"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array_join, get

from tests.llm.support import (
    row_multiset,
    documents,
    prose,
    sql_row_multiset,
    with_conflicting_columns,
)
from tests.support import dataset_path
from tickloom.llm.pii.crf import propagate_beliefs
from tickloom.llm.pii.examples import generated_example
from tickloom.llm.pii.patterns import pattern_spans
from tickloom.llm.pii.scan import (
    default_entity_model,
    find_personal_data,
    train_entity_model,
)
from tickloom.llm.pii.token_graph import LinkType, build_chain_graph
from tickloom.llm.queries import personal_data_report


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    weighted = [
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_entities(text, model=None):
    (spans,) = (model or default_entity_model()).find([text])
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_query_matches_reference_regexes_with_few_false_positives(spark):
    texts = dict(sql_row_multiset("SELECT doc_id, text FROM documents").keys())
    rows = personal_data_report(spark, dataset_path("sf0.01")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = sorted(plain_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    clean_rows = [row for row in rows if not re.search("[0-9]", texts[row.doc_id])]
    assert sum(bool(row.spans) for row in clean_rows) <= 0.005 * len(clean_rows)


def test_patterns_match_reference_regexes_on_random_input():
    fragments = [
        *"@.+-_ (a1😀",
        "a@b.c",
        "0255",
        "256",
        "1.2.",
        "4242 4242",
        "+1 ",
        "٣",
    ]
    texts = ["".join(Random(seed).choices(fragments, k=50)) for seed in range(3000)]
    actual = list(map(pattern_spans, texts))
    assert actual == list(map(plain_spans, texts))
    assert {span.kind for spans in actual for span in spans} == set(PATTERNS)


def test_pattern_matching_runs_in_linear_time():
    text = "a" * 10**6 + " @ " + "1" * 10**6 + " " + "9" * 5000 + ".1.1.1"
    assert pattern_spans(text) == []


def test_belief_propagation_is_exact_on_a_tree():
    graph = build_chain_graph(["Aaa Bbb-Ccc and Aaa, Ddd"]).with_skip_links(
        doubt=np.arange(5)
    )
    assert list(graph.links) == [
        LinkType.BLANK,
        LinkType.MARK,
        LinkType.MARK_AND_BLANK,
        LinkType.SAME_TOKEN,
    ]
    rng = np.random.default_rng(0)
    unary_scores = rng.normal(size=(3, 5))
    potentials = rng.normal(size=(len(LinkType), 3, 3))
    marginals = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_scores = potentials[graph.links, *labels[graph.ends]]
        marginals[labels, range(5)] += np.exp(
            unary_scores[labels, range(5)].sum() + pairwise_scores.sum()
        )
    assert propagate_beliefs(unary_scores, graph, potentials)[0] == pytest.approx(
        marginals / marginals.sum(axis=0)
    )


def test_person_label_propagates_to_all_mentions_only_within_document():
    mention = "then Okafor left the room. "
    assert find_entities(mention * 50) == []
    text = (
        mention * 25 + prose(0, 50_000) + ". We met Dr. Okafor there. " + mention * 25
    )
    assert find_entities(text) == [("person", "Okafor")] * 51
    single_result = default_entity_model().find([text])
    batch_result = default_entity_model().find([mention, "Dr.", "", text, mention])
    assert batch_result == [[], [], [], *single_result, []]


def test_detects_free_form_entities():
    text = (
        "My name is Alba Quint and I live at 12 Heron Street. Later on, Quint went to London.\n"
        "Call 555-010-4567 or see the Public License, version 3. She was born on 1980-03-14."
    )
    assert find_entities(text) == [
        ("person", "Alba Quint"),
        ("address", "12 Heron Street"),
        ("person", "Quint"),
        ("local_phone", "555-010-4567"),
        ("birth_date", "1980-03-14"),
    ]


def test_held_out_precision_and_recall():
    texts, ground_truth = zip(
        *map(generated_example, range(10**6, 10**6 + 500)), strict=True
    )
    expected, predicted = (
        {
            (doc_idx, *span)
            for doc_idx, spans in enumerate(spans_by_doc)
            for span in spans
        }
        for spans_by_doc in (ground_truth, default_entity_model().find(texts))
    )
    assert len(expected & predicted) >= 0.95 * len(predicted)
    assert len(expected & predicted) >= 0.8 * len(expected)


def test_model_learns_entity_types_from_labels(spark):
    rows = [
        (f"The ship {prose(n, 1).title()} sails", [("vessel", 9, 15)])
        for n in range(300)
    ]
    schema = "text string, spans array<struct<kind:string, start:int, end:int>>"
    train_df = spark.createDataFrame([*rows, (None, None), ("", [None])], schema)
    model = train_entity_model(train_df, max_rows=302)
    assert find_entities("The ship Nautilus sails", model) == [("vessel", "Nautilus")]
    assert (
        find_entities("The ship Nautilus sails", train_entity_model(train_df.limit(0)))
        == []
    )


def test_handles_edge_case_rows(spark):
    email = "1.2.3.4@example.org"
    rows = [
        (1, email),
        (1, email),
        (None, f"😀 {prose(1, 200_000)} {email}"),
        (2, None),
        (3, ""),
    ]
    pii_df = find_personal_data(
        with_conflicting_columns(documents(spark, rows)), default_entity_model()
    )
    assert row_multiset(
        pii_df, "doc_id", array_join("spans.kind", ","), get("spans.start", 0)
    ) == (
        Counter([(1, "email,ip", 0)] * 2 + [(None, "email,ip", 1_400_002)])
        + Counter([(2, "", None), (3, "", None)])
    )
    assert find_personal_data(documents(spark, []), default_entity_model()).isEmpty()
