"""Tests for URL rules, language models and calibration. All URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, randn

from tests.llm.support import (
    row_multiset,
    executed_plan,
    pages,
    sql_row_multiset,
    with_conflicting_columns,
)
from tests.support import dataset_path
from tickloom.llm.dataset import URL_RULES
from tickloom.llm.queries import url_verdicts
from tickloom.llm.sql import MATCHING_URL_RULES
from tickloom.llm.urls.calibration import Calibration, calibrate
from tickloom.llm.urls.filtering import (
    classify_urls,
    label_urls_by_rules,
    train_url_filter,
)
from tickloom.llm.urls.language_model import (
    UrlModels,
    count_ngrams,
    select_frequent_ngrams,
    url_key,
)
from tickloom.scratch import materialize

LABELLED_URL_SCHEMA = "url string, is_rejected boolean"
WORDS_BY_LABEL = {
    True: "casino pills bonus win xxx free".split(),
    False: "news docs wiki city lab".split(),
}


def generate_labelled_urls(seed, count):
    rng = Random(seed)
    return [
        (
            "http://{}-{}{}.test/{}".format(
                *rng.choices(WORDS_BY_LABEL[label], k=3), i
            ),
            label,
        )
        for i, label in enumerate(rng.choices([True, False], k=count))
    ]


def reference_log_probability(url, training_urls, order):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1
    log_likelihood = 0.0
    for context, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_url_verdicts_match_reference_sql_rules(spark):
    verdicts_df = url_verdicts(spark, dataset_path("sf0.01"))
    assert not re.search("Python|Arrow|ExistingRDD", executed_plan(verdicts_df))
    rows = verdicts_df.collect()
    assert Counter(row[:4] for row in rows) == sql_row_multiset(MATCHING_URL_RULES)
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in rows:
        assert row.verdict == (
            verdict_by_rule.get(row.rule) or ("block" if row.p_block > 0.5 else "allow")
        )


def test_scores_match_reference_witten_bell_models(spark):
    # Every row occurs twice, so no n-gram is pruned as rare.
    rows = generate_labelled_urls(1, 40) * 2
    counts_df = count_ngrams(spark.createDataFrame(rows, LABELLED_URL_SCHEMA), order=3)
    urls = [url for url, _ in generate_labelled_urls(2, 10)] + ["", "ü😀\n"]
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    rejected, accepted = (
        [url for url, label in rows if label is target] for target in (True, False)
    )
    models = UrlModels(materialize(select_frequent_ngrams(counts_df, 10**6)), order=3)
    scores_df = urls_df.withColumn("url_key", url_key()).join(
        models.score(urls_df), "url_key"
    )
    assert dict(scores_df.drop("url_key").collect()) == pytest.approx(
        {
            url: reference_log_probability(url, rejected, 3)
            - reference_log_probability(url, accepted, 3)
            for url in urls
        }
    )


def test_held_out_accuracy_of_pruned_model(spark):
    labelled_df = spark.createDataFrame(
        generate_labelled_urls(1, 500), LABELLED_URL_SCHEMA
    )
    url_filter = train_url_filter(labelled_df, max_grams=300)
    assert url_filter.models.grams.count() == 300
    held_out = generate_labelled_urls(2, 200)
    predictions = classify_urls(
        pages(spark, enumerate(url for url, _ in held_out)), [], url_filter
    ).collect()
    assert (
        sum((row.verdict == "block") == held_out[row.page_id][1] for row in predictions)
        >= 196
    )


def test_calibration_recovers_known_coefficients(spark):
    # Unit-variance normal distributions with means 2 and 0 give log-odds of 2 * score - 2.
    label = col("id") % 4 == 0
    scored_df = spark.range(200_000).select(randn(1) + 2 * label.cast("int"), label)
    scored_df = scored_df.toDF("score", "is_rejected")
    assert calibrate(scored_df) == pytest.approx((2, -2), abs=0.06)
    assert calibrate(scored_df.filter("is_rejected")) == Calibration()


def test_handles_edge_case_rows_with_untrained_filter(spark):
    long_path = "/" + "p" * 500_000
    cases = {
        None: ("", "", None, "allow"),
        "a.net/en/": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/y": ("a.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://NET/#a": ("net", "/", "net/", "block"),
        "x://É.Example.net/en/?u=y://z": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        f"http://a.com{long_path}": ("a.com", long_path, None, "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    untrained_filter = train_url_filter(
        label_urls_by_rules(pages(spark, []), URL_RULES)
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, rows)), URL_RULES, untrained_filter
    )
    assert row_multiset(classified_df.drop("score", "p_block")) == Counter(
        (page_id, *cases[url]) for page_id, url in rows
    )
    assert classify_urls(pages(spark, []), URL_RULES, untrained_filter).isEmpty()
