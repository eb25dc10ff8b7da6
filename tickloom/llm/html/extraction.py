"""Extract the main text of web pages, processing them in cohorts of pages from the same host."""

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.llm.html.dom import Page, parse_page
from tickloom.llm.html.wrapper import extract_site_texts
from tickloom.llm.texts import make_batch_udf, sanitised_text
from tickloom.llm.urls.rules import url_host
from tickloom.operators.joins import LookupTable
from tickloom.operators.scans import Batches, map_batches
from tickloom.schemas import LONG, STRING, record

COHORT_PAGES = 64


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return one row per page: `page_id`, `url` and `text` (article blocks joined by spaces).

    Pages are parsed map-side, so only their compressed trees are shuffled. Each host's pages are
    hash-bucketed into cohorts of about `cohort_pages`. Each cohort induces a wrapper from all its
    pages, so every page contributes and large hosts are spread across the cluster. The result
    does not depend on the partitioning.

    Null or empty HTML yields empty text, and long pages are not truncated. A page that is the only
    one on its host, or has a null URL or no host, is extracted using only its own markup and text
    lengths. Duplicate pages do not count as evidence of a template. Branches tied on text weight
    are all kept. Null ids and duplicate rows are preserved, empty input returns no rows, and other
    columns are ignored.
    """
    pages_with_host = pages.select(
        "page_id", "url", "html", url_host(sanitised_text("url")).alias("host")
    )
    cohort_counts = pages_with_host.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("cohorts")
    )
    large_hosts = LookupTable(cohort_counts.where(col("cohorts") > 1), ["host"])

    parsed = pages_with_host.select(
        "host",
        "page_id",
        make_valid_utf8("url").alias("url"),
        xxhash64("page_id", "url", "html").alias("lot"),
        make_batch_udf(_parse_and_compress, pa.binary())(sanitised_text("html")).alias(
            "tree"
        ),
    )
    bucket = zeroifnull(pmod("lot", "cohorts"))
    cohort = when(col("host") == "", col("lot")).otherwise(bucket)
    cohorts = (
        large_hosts.join(parsed, "lot", "left")
        .select("host", cohort.alias("cohort"), "lot", "page_id", "url", "tree")
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "lot")
    )
    schema = record(pages.select("page_id", "url").schema, text=STRING, copies=LONG)
    arrow_schema = to_arrow_schema(schema)
    extracted = map_batches(
        cohorts, lambda batches: _extract_batches(batches, arrow_schema), schema
    )
    copy_index = explode(sequence(lit(1), "copies"))
    return extracted.withColumn("copy", copy_index).select("page_id", "url", "text")


def _parse_and_compress(htmls: pa.Array) -> pa.Array:
    trees = (
        json.dumps(parse_page(html), ensure_ascii=False) for html in htmls.to_pylist()
    )
    return pa.array(
        [zlib.compress(tree.encode(), level=1) for tree in trees], pa.binary()
    )


def _extract_batches(batches: Batches, schema: pa.Schema) -> Batches:
    for _, rows in groupby(_iter_rows(batches), itemgetter("host", "cohort")):
        # Duplicate rows always hash to the same cohort, so store each once with a count.
        row_counts = Counter(map(itemgetter("page_id", "url", "tree"), rows))
        ids, urls, trees = zip(*row_counts, strict=True)
        texts = extract_site_texts(
            [Page(*json.loads(zlib.decompress(tree))) for tree in trees]
        )
        yield pa.record_batch([ids, urls, texts, list(row_counts.values())], schema)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
