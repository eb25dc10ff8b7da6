"""Tests for folder tables, database tables and topics."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    raise_error,
    spark_partition_id,
)

from tests.support import (
    T0,
    assert_same_rows,
    crash_in,
    message,
    physical_plan,
    table,
    tick,
    ticks,
)
from tickloom.functions.times import DAY, HOUR, Span
from tickloom.jobs.archive import export_by_day, merge_from_topics
from tickloom.jobs.reports import write_trailing_report
from tickloom.schemas import LONG, MESSAGE_SCHEMA, STRING, record
from tickloom.scratch import get_shared_dir
from tickloom.sources import catalog
from tickloom.sources.layout import BY_HOUR, TableSpec
from tickloom.sources.stores import open_store
from tickloom.sources.topics import convert_kafka_records, open_topics
from tickloom.streaming.archiving import start_archive

COUNTS_SPEC = TableSpec(
    "counts",
    record(key=STRING, at=LONG, total=LONG),
    ("key", "at"),
    time="at",
    period=BY_HOUR,
)
EDGE_CASE_TICKS = [
    tick("a", 0, name='é"\n'),
    tick("a", 0, name='é"\n'),
    tick("A ", DAY, None),
    tick("", -T0 - 1),
    tick("seconds", T0 // 1000 - T0),
    tick("far", 2**62),
    {},
]


def counts(spark, *rows):
    return table(
        spark,
        COUNTS_SPEC.schema,
        [{"key": k, "at": ts, "total": n} for k, ts, n in rows],
    )


def added_up(rows):
    return rows.groupBy("key", "at").agg(F.sum("total").alias("total"))


@pytest.fixture
def database(spark, tmp_path):
    """Return a Derby store embedded in the Spark JVM, so no server or port is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return open_store(spark, f"jdbc:derby:memory:{tmp_path.name};create=true")


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


def test_rows_round_trip_unchanged(spark, any_store):
    archive = any_store.log(catalog.ARCHIVE)
    archive.append(ticks(spark, EDGE_CASE_TICKS[:2]).withColumn("id", lit("a")))
    archive.append(ticks(spark, EDGE_CASE_TICKS[2:]))
    assert_same_rows(archive.read(), ticks(spark, EDGE_CASE_TICKS))
    spans = [Span(-1, -1), Span(T0 + 1, 2**63 - 1)]
    assert_same_rows(archive.read_spans(spans).select("id"), [("",), ("A ",), ("far",)])
    assert archive.read_spans([]).isEmpty()


def test_archive_report_merge_and_export_on_either_store(
    spark, any_store, store, topics, run
):
    messages = [
        message(1, tick("a", 0, 2.0)),
        message(2, b"\x00"),
        message(3, tick("a", 1, 4.0)),
    ]
    topics.publish(table(spark, MESSAGE_SCHEMA, messages[:2]))
    start_archive(topics.subscribe(), any_store, run).awaitTermination()
    topics.publish(table(spark, MESSAGE_SCHEMA, messages[2:]))
    assert [merge_from_topics(topics.read(), any_store).count() for _ in range(2)] == [
        1,
        0,
    ]

    archive = any_store.log(catalog.ARCHIVE)
    assert write_trailing_report(archive, any_store, T0 + 1).collect() == [
        ("a", 3.0, 4.0, None)
    ]
    assert write_trailing_report(archive, any_store, T0 - 1).collect() == []
    assert_same_rows(export_by_day(archive, store).select("row_count"), [(1,), (2,)])


def test_jdbc_reads_are_parallel_and_push_down_filters(spark, database):
    archive = database.log(catalog.ARCHIVE)
    wrong_unit_rows = [{"timestamp": T0 // 1000}, {"timestamp": T0 * 1000}]
    archive.append(
        ticks(spark, [tick("a", offset) for offset in range(800)] + wrong_unit_rows)
    )
    partition_counts_df = archive.read().groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(count("*"), F.max("count") < 120).first() == (
        8,
        True,
    )
    plan = physical_plan(archive.read_spans([Span(T0, T0 + 99)]))
    assert f"*GreaterThanOrEqual(timestamp,{T0})" in plan
    assert f"*LessThanOrEqual(timestamp,{T0 + 99})" in plan


def test_folder_store_prunes_day_partitions(spark, store):
    archive = store.log(catalog.ARCHIVE)
    with pytest.raises(FileNotFoundError):
        archive.read()
    archive.create()
    assert archive.read().isEmpty()
    archive.append(ticks(spark, EDGE_CASE_TICKS[:3]))
    files = archive.read_spans([Span(T0, T0 + HOUR)]).inputFiles()
    assert files and all("utc_day=2024-01-01" in file for file in files)


def test_append_with_load_id_is_idempotent_after_crash(spark, store):
    archive = store.log(catalog.ARCHIVE)
    df = ticks(spark, EDGE_CASE_TICKS)
    with crash_in("tickloom.sources.paths.SharedPath.touch"):
        archive.append(df, "load-1")
    archive.append(df, "load-1")
    files = archive.read().inputFiles()
    archive.append(df, "load-1")
    assert_same_rows(archive.read(), df)
    assert archive.read().inputFiles() == files


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, store):
    target = store.table(COUNTS_SPEC)
    target.merge(
        counts(spark, ("a", 0, 1), ("a", HOUR, 1), ("b", HOUR, 1)), "first", added_up
    )
    unaffected_files = target.read_spans([Span(0, 0)]).inputFiles()
    for _ in range(2):
        target.merge(counts(spark, ("a", HOUR, 10)), "second", added_up)
    assert_same_rows(target.read(), [("a", 0, 1), ("a", HOUR, 11), ("b", HOUR, 1)])
    assert target.read_spans([Span(0, 0)]).inputFiles() == unaffected_files


@pytest.mark.parametrize("next_load, total", [("second", 11), ("third", 21)])
def test_interrupted_merge_is_recovered_before_next_merge(
    spark, store, next_load, total
):
    target = store.table(COUNTS_SPEC)
    target.merge(counts(spark, ("a", 0, 1), ("b", 0, 1)), "first", added_up)
    with crash_in("tickloom.sources.folders.FolderTable.replace_periods"):
        target.merge(counts(spark, ("a", 0, 10)), "second", added_up)
    # Simulate the worst case: the old files were deleted but the new ones were never written.
    target.replace(counts(spark))
    target.merge(counts(spark, ("a", 0, 10)), next_load, added_up)
    assert_same_rows(target.read(), [("a", 0, total), ("b", 0, 1)])


def test_topic_names_are_matched_exactly(spark, topics):
    names = ["a", "A", "a ", "", "a/b=c%"]
    topics.publish(
        table(spark, MESSAGE_SCHEMA, [message(1, {}, name) for name in names])
    )
    assert_same_rows(
        topics.read(["a", "", "a/b=c%"]).select("topic"), [("a",), ("",), ("a/b=c%",)]
    )


def test_reading_missing_topics_raises(topics):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        topics.read()


def test_kafka_options_and_message_schema(spark):
    options = {"failOnDataLoss": "false"}
    kafka = open_topics(spark, "kafka://one.example:9092", kafka_options=options)
    assert kafka.source_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "one.example:9092",
        "subscribe": "a,b",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    records_df = spark.range(4).selectExpr(
        "id DIV 2 AS offset",
        "int(id % 2) AS partition",
        "'a' AS topic",
        f"timestamp_millis({T0}) AS timestamp",
        "binary('{}') AS value",
    )
    messages_df = convert_kafka_records(records_df)
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert messages_df.agg(
        count_distinct("message_id"), F.max("arrived_ms")
    ).first() == (4, T0)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_scratch_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=context
    )
    assert get_shared_dir(session) == "hdfs:///x"


def test_jdbc_connection_limit_preserves_upstream_parallelism(spark, database):
    df = spark.range(32, numPartitions=32).select(spark_partition_id().alias("total"))
    counts_df = df.select(lit("k").alias("key"), lit(T0).alias("at"), "total")
    spark.sparkContext.setJobGroup("insert", "")
    database.log(COUNTS_SPEC).append(counts_df)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("insert"))
    assert {
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    } >= {32, 8}


def test_failed_computation_preserves_existing_database_rows(spark, database):
    df = counts(spark, ("k", 0, 1))
    target = database.table(COUNTS_SPEC)
    target.replace(df)
    with pytest.raises(Exception, match="simulated"):
        target.replace(
            df.repartition(2).withColumn("total", raise_error("simulated") + 1)
        )
    assert_same_rows(target.read(), df)
