"""Predefined queries, each applying one corpus operator to a full table in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, length, sha2

from tickloom.llm.dataset import (
    MIX_CONFIG,
    URL_RULES,
    get_tokenizer_model_path,
    read_documents,
    read_pages,
)
from tickloom.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from tickloom.llm.html.extraction import extract_main_text
from tickloom.llm.mixing import plan_mix
from tickloom.llm.pieces.codec import encode_documents
from tickloom.llm.pieces.vocabulary import load_vocabulary
from tickloom.llm.pii.patterns import PII_KINDS
from tickloom.llm.pii.scan import default_entity_model, find_personal_data
from tickloom.llm.quality import evaluate_quality, plan_cascade
from tickloom.llm.secrets.markov import train_randomness_model
from tickloom.llm.secrets.samples import build_labelled_samples
from tickloom.llm.secrets.scan import SECRET_KINDS, find_secrets
from tickloom.llm.simhash import find_near_duplicates
from tickloom.llm.spans import span_summary
from tickloom.llm.texts import sanitised_text
from tickloom.llm.urls.filtering import (
    classify_urls,
    label_urls_by_rules,
    train_url_filter,
)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and offsets of credentials and random-looking keys for each document."""
    documents = read_documents(spark, data_dir)
    secrets_df = find_secrets(
        documents, train_randomness_model(build_labelled_samples(documents))
    )
    return secrets_df.select("doc_id", *span_summary(col("spans"), SECRET_KINDS))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    pages = read_pages(spark, data_dir)
    return classify_urls(
        pages, URL_RULES, train_url_filter(label_urls_by_rules(pages, URL_RULES))
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    vocabulary = load_vocabulary(get_tokenizer_model_path())
    return encode_documents(read_documents(spark, data_dir), vocabulary, verify=True)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the prose quality rules."""
    documents = read_documents(spark, data_dir)
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = evaluate_quality(
        documents, plan_cascade(documents), report=[*metric_names, "n_base_faults"]
    )
    base_failed = col("n_base_faults") > 0
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII counts and offsets for each document."""
    pii_df = find_personal_data(read_documents(spark, data_dir), default_entity_model())
    return pii_df.select("doc_id", *span_summary(col("spans"), PII_KINDS))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document the weighted mix uses, and in which shards."""
    return plan_mix(read_documents(spark, data_dir), **MIX_CONFIG).usage()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its character count."""
    texts = extract_main_text(read_pages(spark, data_dir))
    return texts.withColumn("n_chars", length("text").cast("long"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    digest = sha2(remove_whitespace(sanitised_text()), 256)
    return find_exact_duplicates(read_documents(spark, data_dir), note=digest).select(
        "doc_id", "keep_id", "group_size", "kept", col("note").alias("text_sha256")
    )
