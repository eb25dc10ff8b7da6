"""Token totals by source, language and tokenizer version, updated incrementally from deltas."""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from tickloom.functions.expressions import create_empty_df
from tickloom.llm.pieces.codec import piece_count
from tickloom.llm.pieces.vocabulary import load_vocabulary
from tickloom.llm.texts import sanitised_text, word_count
from tickloom.schemas import LONG, STRING, record
from tickloom.sources.paths import SharedPath

_GROUP_SCHEMA = record(source=STRING, lang=STRING, tokenizer_version=STRING)
_COUNT_SCHEMA = record(_GROUP_SCHEMA, doc_id=LONG, n_tokens=LONG)
_ENTRY_SCHEMA = record(_COUNT_SCHEMA, sign=LONG)
_TOTAL_SCHEMA = record(_GROUP_SCHEMA, n_docs=LONG, n_tokens=LONG)
_COMMIT_PREFIX = "batch_"


class Tokenizer(NamedTuple):
    """A versioned token-counting function. Counts are only aggregated within a `version`."""

    version: str
    count: Callable[[Column], Column]


WORD_TOKENIZER = Tokenizer("words", word_count)


def load_sentencepiece_tokenizer(model_file: str | Path) -> Tokenizer:
    """Load a SentencePiece tokenizer, versioned by the model file's name and content hash."""
    path = Path(model_file)
    vocabulary = load_vocabulary(model_file)
    version = f"{path.stem}@{hashlib.sha256(path.read_bytes()).hexdigest()[:8]}"
    return Tokenizer(version, lambda text: piece_count(text, vocabulary))


def count_tokens(documents: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count tokens per document and tokenizer.

    Returns `doc_id`, `source`, `lang`, `tokenizer_version` and `n_tokens`.

    Texts are counted in full in a single scan, and null or empty texts have zero tokens. Other
    nulls and duplicate rows are preserved, empty input returns no rows, and other columns are
    ignored.
    """
    counts = [
        struct(
            lit(version).alias("tokenizer_version"),
            count(sanitised_text()).alias("n_tokens"),
        )
        for version, count in tokenizers
    ]
    return documents.select("doc_id", "source", "lang", inline(array(counts)))


class TokenLedger:
    """A changelog of signed per-document token counts, with running totals, on shared storage.

    Each batch writes its entries and the new totals to a unique attempt directory, and takes
    effect once an empty commit marker is created. Output from interrupted batches is never read
    and commits are idempotent, so `commit` is safe to use in `foreachBatch`. Only one job may
    commit at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = SharedPath(spark, folder)

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` per `source`, `lang` and `tokenizer_version`.

        Groups with no documents are omitted. A null source or language forms its own group.
        """
        return self._read("totals", _TOTAL_SCHEMA, list(self._commits().values())[-1:])

    def commit(
        self,
        batch_id: int,
        inserted: DataFrame | None = None,
        upserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if it was already committed.

        `inserted` and `upserted` contain `count_tokens` rows, and `deleted` has a `doc_id` column.
        Inserts are not deduplicated. An upsert replaces any counts from previous batches for its
        id and tokenizer version. A delete retracts any counts from previous batches for its id.
        Upserts and deletes do not need the original text and never match a null id.

        Totals are updated incrementally by adding the batch's signed entries, without recounting.
        An insert-only batch does not even list the files of previous entries.
        """
        commits = self._commits()
        if batch_id in commits:
            return False
        if batch_id < max(commits, default=batch_id):
            raise ValueError(f"Batch {batch_id} cannot follow batch {max(commits)}.")

        prior_attempt_ids = (
            [] if upserted is None and deleted is None else list(commits.values())
        )
        empty_df = create_empty_df(self._spark, _COUNT_SCHEMA)
        inserted, upserted, deleted = (
            empty_df if df is None else df for df in (inserted, upserted, deleted)
        )
        added = (
            inserted.to(_COUNT_SCHEMA)
            .union(upserted.to(_COUNT_SCHEMA))
            .withColumn("sign", lit(1))
        )
        prior_entries = self._read("entries", _ENTRY_SCHEMA, prior_attempt_ids)
        attempt_id = uuid.uuid4().hex
        entries = added.unionByName(
            _build_retractions(prior_entries, upserted, deleted)
        )
        entries.write.parquet(str(self._folder / attempt_id / "entries"))

        deltas = self._read("entries", _ENTRY_SCHEMA, [attempt_id]).select(
            *_GROUP_SCHEMA.names, "sign", col("sign") * col("n_tokens")
        )
        totals = (
            self.totals()
            .union(deltas)
            .groupBy(_GROUP_SCHEMA.names)
            .sum()
            .toDF(*_TOTAL_SCHEMA.names)
        )
        totals.filter(col("n_docs") != 0).write.parquet(
            str(self._folder / attempt_id / "totals")
        )
        (self._folder / "commits" / f"{_COMMIT_PREFIX}{batch_id}_{attempt_id}").touch()
        return True

    def _commits(self) -> dict[int, str]:
        """Map each committed batch id to its attempt id, oldest batch first."""
        markers = (
            name.split("_")
            for name in (self._folder / "commits").names_after(_COMMIT_PREFIX)
        )
        return dict(
            sorted((int(batch_id), attempt_id) for batch_id, attempt_id in markers)
        )

    def _read(
        self, dataset: str, schema: StructType, attempt_ids: Sequence[str]
    ) -> DataFrame:
        if not attempt_ids:
            return create_empty_df(self._spark, schema)
        paths = [str(self._folder / attempt_id / dataset) for attempt_id in attempt_ids]
        return self._spark.read.schema(schema).parquet(*paths)


def _build_retractions(
    entries: DataFrame, upserted: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Build entries that cancel the current net counts of upserted and deleted documents."""
    delete_keys = deleted.select("doc_id", lit(None))
    target_keys = (
        upserted.select("doc_id", "tokenizer_version").union(delete_keys).distinct()
    )
    join_condition = (col("doc_id") == col("id")) & (
        col("version").isNull() | (col("version") == col("tokenizer_version"))
    )
    matched = entries.join(
        target_keys.toDF("id", "version"), join_condition, "left_semi"
    )
    return (
        matched.groupBy(_COUNT_SCHEMA.names)
        .agg((-F.sum("sign")).alias("sign"))
        .filter("sign != 0")
    )
