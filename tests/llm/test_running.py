"""Tests for the CLI and for recovery from executor loss."""

from tests.llm.support import row_multiset, documents, prose
from tests.support import dataset_path, lose_executor_data
from tickloom.llm.__main__ import main
from tickloom.llm.dataset import read_pages
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.keepers import filter_survivors
from tickloom.llm.mixing import plan_mix


def test_cli_runs_query(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickloom.llm.__main__.build_session", lambda name: spark)
    input_dir = dataset_path("sf0.001")
    output_dir = str(tmp_path / "texts")
    main(["page_texts", "--data", input_dir, "--output", output_dir])
    assert (
        spark.read.parquet(output_dir).count() == read_pages(spark, input_dir).count()
    )


def test_recomputation_after_shuffle_loss_preserves_rows_and_order(spark):
    df = documents(
        spark, [(n % 50, prose(n % 40), f"source{n % 2}") for n in range(400)]
    )
    deduped_df = filter_survivors(df, find_exact_duplicates(df))
    mixed_df = plan_mix(deduped_df, (3, 1), shard_words=800).rows()
    expected = mixed_df.collect()
    lose_executor_data(spark)
    assert mixed_df.collect() == expected
    assert len(row_multiset(deduped_df, "text")) == deduped_df.count() == 40
