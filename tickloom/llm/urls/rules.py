"""Parse URL hosts and paths, and match them against allow and block rules."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for `host` and its subdomains, matching paths prefixed by `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host is the text between the first `://` and the next `/`, `?` or `#`.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`, or an empty string if there is none."""
    return _extract_url_part(url, 2)


def with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of `url`, and the matching `rule` and `verdict` (null if none).

    The longest matching rule takes precedence, with ties broken by order in `rules`.
    """
    no_rule = lit(None).cast("struct<rule:string, verdict:string>")
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = coalesce(*map(_match_rule, longest_first), no_rule)
    parsed = urls.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def _match_rule(rule: UrlRule) -> Column:
    in_domain = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    name = lit(rule.host + rule.path)
    verdict = lit(rule.verdict)
    result = struct(name.alias("rule"), verdict.alias("verdict"))
    return when(in_domain & col("path").startswith(rule.path), result)
