"""Text metrics and the quality rules based on them."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq
from typing import Any

import numpy as np

_SYMBOLS = b"#*$%&|<>"
_BULLETS = (b"- ", b"* ", "•".encode())
_ELLIPSES = (b"...", "…".encode())
# Matches a space followed by a word with no ASCII letters and no non-ASCII characters.
_WORD_WITHOUT_LETTERS = re.compile(rb" [^ A-Za-z\x80-\xff]++(?![^ ])")


class TextMetrics(dict):
    """Metrics for one UTF-8 text, keyed by name. Each is computed lazily and cached."""

    def __init__(self, text: bytes):
        super().__init__(text=text, words=text.split())

    def __missing__(self, name: str) -> Any:
        return self.setdefault(name, _METRICS[name](self))


@dataclass(frozen=True)
class Rule:
    """A named predicate that decides whether to reject a text."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def max_ratio_rule(
    name: str, metric: str, max_percent: int, whole: str = "n_words"
) -> Rule:
    """Build a rule that rejects texts where `metric` exceeds `max_percent` percent of `whole`."""
    return Rule(
        name, lambda metrics: 100 * metrics[metric] > max_percent * metrics[whole]
    )


def _count_repeated_trigram_words(text: TextMetrics) -> int:
    words = text["words"]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, trigrams), np.int32, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _count_words_without_letters(text: TextMetrics) -> int:
    return len(_WORD_WITHOUT_LETTERS.findall(b" " + b" ".join(text["words"])))


_METRICS: dict[str, Callable[[TextMetrics], Any]] = {
    "lines": lambda text: [line for line in text["text"].split(b"\n") if line.strip()],
    "n_lines": lambda text: len(text["lines"]),
    "n_dup_lines": lambda text: len(text["lines"]) - len(set(text["lines"])),
    "n_bullet_lines": lambda text: sum(
        line.lstrip().startswith(_BULLETS) for line in text["lines"]
    ),
    "n_cut_lines": lambda text: sum(
        line.rstrip().endswith(_ELLIPSES) for line in text["lines"]
    ),
    "n_words": lambda text: len(text["words"]),
    "word_chars": lambda text: len(b"".join(text["words"]).decode()),
    "n_symbols": lambda text: len(text["text"])
    - len(text["text"].translate(None, _SYMBOLS)),
    "n_repeat_words": _count_repeated_trigram_words,
    "n_doubled_words": lambda text: sum(map(eq, text["words"], text["words"][1:])),
    "n_capital_words": lambda text: sum(map(bytes.isupper, text["words"])),
    "n_letterless_words": _count_words_without_letters,
    "n_base_faults": lambda text: sum(rule.rejects(text) for rule in BASE_RULES),
}

# Minimum requirements for any training text.
BASE_RULES = (
    Rule("too_short", lambda text: text["n_words"] < 50),
    max_ratio_rule("repeated_phrases", "n_repeat_words", 50),
)

# Rules for prose in whitespace-delimited languages, based on Rae et al. (2021).
PROSE_RULES = (
    *BASE_RULES,
    Rule("short_words", lambda text: text["word_chars"] < 2 * text["n_words"]),
    Rule("long_words", lambda text: text["word_chars"] > 12 * text["n_words"]),
    max_ratio_rule("symbols", "n_symbols", 10),
    max_ratio_rule("repeated_lines", "n_dup_lines", 50, whole="n_lines"),
    max_ratio_rule("bullet_list", "n_bullet_lines", 90, whole="n_lines"),
    max_ratio_rule("teasers", "n_cut_lines", 50, whole="n_lines"),
    max_ratio_rule("stutter", "n_doubled_words", 20),
    max_ratio_rule("shouting", "n_capital_words", 50),
    max_ratio_rule("few_letters", "n_letterless_words", 20),
)
