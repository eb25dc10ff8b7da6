"""Corpus preprocessing: quality filtering, deduplication, source mixing and tokenization.

Each stage consumes the previous stage's output, processes texts without truncation, and returns no
rows for empty input. All stages except the last preserve the input columns, regardless of name.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.dataset import MIX_CONFIG, get_tokenizer_model_path, read_documents
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.keepers import filter_survivors
from tickloom.llm.mixing import plan_mix
from tickloom.llm.pieces.codec import encode_documents
from tickloom.llm.pieces.vocabulary import load_vocabulary
from tickloom.llm.quality import filter_by_quality, plan_cascade
from tickloom.llm.simhash import find_near_duplicates
from tickloom.scratch import IterationCheckpointer, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Texts exactly at a threshold pass. Duplicates get the same result; other nulls are ignored.
    """
    return filter_by_quality(docs, plan_cascade(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace, and keep the longest text in each group.

    Ties are broken by smallest id, nulls last. Null text is treated as empty, and identical rows
    count as duplicates.
    """
    return filter_survivors(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the row with the smallest id in each group.

    Null ids sort last. Null and blank texts form one group, and identical rows count as duplicates.
    """
    return filter_survivors(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target share, then shuffle them.

    A document sampled twice appears in two rows with the same id. Null is treated as its own
    source, null and empty texts have size zero, and duplicate rows are sampled equally often.
    """
    return plan_mix(docs, **MIX_CONFIG).rows()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids`, with a `round_trip` decoding check.

    Null and empty texts produce no tokens. Null document ids and duplicate rows are preserved.
    """
    return encode_documents(
        docs, load_vocabulary(get_tokenizer_model_path()), verify=True
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a dataset directory. Empty input returns no rows.

    Intermediate results are checkpointed as Parquet in the shared directory, so executor loss only
    recomputes the current stage. Each checkpoint is deleted once the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    *intermediate_stages, (_, last_stage) = STAGES
    for _, stage in intermediate_stages:
        with scratch_scope():
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
