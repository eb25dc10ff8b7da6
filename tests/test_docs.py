"""Tests that the documentation stays in sync with the code."""

from pathlib import Path

from tickloom.cli.commands import COMMANDS
from tickloom.plans.index import discover_queries

ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    text = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    for name, query in discover_queries().items():
        assert f"**{name}**: {query.__doc__}" in text


def test_every_command_is_in_the_readme():
    text = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in COMMANDS if f"`{name}`" not in text] == []
