"""Tests for loading relay logs. All lines are synthetic, and some are deliberately malformed."""

import os
from unittest.mock import patch

import pytest

from tests.support import assert_same_rows
from tickloom.session import session_settings
from tickloom.sources import catalog
from tickloom.sources.captures import stream_lines
from tickloom.sources.folders import FolderLog
from tickloom.streaming.quote_files import read_loaded_lines, start_quote_load


def quote(amount, base='"ALP"', more=""):
    return f'{{"data":{{"base":{base},"currency":"USD","amount":{amount}}}{more}}}'


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    return tmp_path / "logs"


@pytest.fixture
def load(spark, store, run, logs):
    def load_new_files():
        start_quote_load(stream_lines(spark, str(logs)), store, run).awaitTermination()
        return read_loaded_lines(store)

    return load_new_files


def test_each_line_is_validated_independently(logs, load):
    quotes = [
        quote("2.50"),
        quote('" 25e-1 "'),
        f" {quote(2.5)}\t",
        quote('0,"amount":2.5'),
    ]
    non_quotes = [
        quote(0),
        quote('"NaN"'),
        quote("1e999"),
        quote("true"),
        quote(1, base=7),
        "null",
    ]
    non_quotes += [
        quote(1, more=',"data":5'),
        quote(1).replace("data", "Data"),
        f"[{quote(1)}]",
    ]
    malformed = [" ", quote(1)[:-1], quote(1) + " x", "<html>"]
    (logs / "a.jsonl").write_text("\n".join(quotes + non_quotes + malformed))
    assert_same_rows(
        load().drop("file", "line_no"),
        [(line, "quote", "ALP", "USD", 2.5) for line in quotes]
        + [(line, "no_quote", None, None, None) for line in non_quotes]
        + [(line, "invalid", None, None, None) for line in malformed],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, logs, load):
    line_endings = ["\n\n", "\r\n\r\n", "\r\r"]
    text = "".join(
        quote(line_no) + line_endings[line_no % 3] for line_no in range(1, 200, 2)
    )
    (logs / "a.jsonl").write_bytes(text.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = load()
    assert_same_rows(
        lines_df.select("line_no", "amount"), [(n, float(n)) for n in range(1, 200, 2)]
    )


def test_files_are_loaded_exactly_once_despite_crash_and_old_mtime(logs, load):
    original_append = FolderLog.append

    def fail_on_quarantine_append(table, *args):
        if table.spec == catalog.QUOTE_QUARANTINE:
            raise RuntimeError("simulated crash")
        original_append(table, *args)

    (logs / "a.jsonl").write_text(f"{quote(1)}\n<html>")
    with patch.object(FolderLog, "append", fail_on_quarantine_append):
        with pytest.raises(Exception, match="simulated crash"):
            load()
    assert load().count() == 2

    (logs / "b.jsonl").write_text(quote(2))
    os.utime(logs / "b.jsonl", (1, 1))
    actual = [
        (os.path.basename(row.file), row.line_no, row.outcome)
        for row in load().collect()
    ]
    expected = [
        ("a.jsonl", 1, "quote"),
        ("a.jsonl", 2, "invalid"),
        ("b.jsonl", 1, "quote"),
    ]
    assert sorted(actual) == expected
