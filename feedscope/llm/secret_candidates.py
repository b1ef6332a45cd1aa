"""Find candidate credentials and extract the features a classifier uses to filter out false positives.

The search deliberately prioritizes recall: checksums, IDs, placeholders and identifiers are all candidates.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

# Number of context characters on each side of a candidate used for feature extraction.
CONTEXT_CHARS = 48

# Credential prefixes of widely used services.
PROVIDER_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_live_",
    "xoxb-",
)
# Keywords that indicate a credential, a harmless random string and a placeholder value, respectively.
SECRET_WORDS = (
    "apikey",
    "auth",
    "bearer",
    "credential",
    "key",
    "pass",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
HARMLESS_WORDS = (
    "build",
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "md",
    "revision",
    "sha",
    "uuid",
    "version",
)
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "here",
    "placeholder",
    "redacted",
    "sample",
    "todo",
    "xxxx",
    "your",
)
# Path keywords that indicate example, generated and configuration files.
PATH_WORDS = {
    "example_path": (
        "doc",
        "docs",
        "example",
        "examples",
        "fixtures",
        "readme",
        "sample",
        "test",
        "tests",
    ),
    "generated_path": ("changelog", "dist", "lock", "min", "sum", "vendor"),
    "config_path": (
        "conf",
        "config",
        "credentials",
        "deploy",
        "env",
        "ini",
        "properties",
        "settings",
        "yaml",
        "yml",
    ),
}

_CANDIDATE = re.compile(
    r"""
      ( -----BEGIN[A-Z ]{1,24}PRIVATE\ KEY----- [A-Za-z0-9+/=\s\\]+ -----END[A-Z ]{1,24}PRIVATE\ KEY----- )
    | :// [^\s/:@]{0,256} : ( [^\s/@]{1,1024} ) @                      # the password in a URL
    | [:=] [ \t]{0,16} ["'] ( [^\s"']{6,} ) ["']                       # a quoted value
    | [:=] [ \t]{0,16} (?!//) ( [^\s"',;:=]{8,} =? =? ) (?![^\s"',;])  # a bare value
    | (?<![\w+/-]) ( [\w+/-]{16,} (?:\.[\w+/-]{16,})* =? =? )          # a long run, or the parts of a web token
    """,
    re.ASCII | re.VERBOSE,
)
_PLAIN_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_RUN = 5
_SHORTEST_WORD, _LONGEST_WORD = 3, 16


def find_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the non-overlapping (start, end) spans of candidate secrets, in order."""
    for match in _CANDIDATE.finditer(text):
        is_word = match.lastindex == _LONG_RUN and _PLAIN_WORD.fullmatch(match[0])
        if not is_word or match[0].startswith(PROVIDER_PREFIXES):
            yield match.span(match.lastindex)


class CandidateFeatureExtractor:
    """Extracts numeric features from a candidate, using a corpus dictionary to measure how word-like it is."""

    def __init__(self, dictionary: Iterable[str]) -> None:
        self.dictionary = frozenset(
            [*dictionary, *SECRET_WORDS, *HARMLESS_WORDS, *PLACEHOLDER_WORDS]
        )
        self.letter_pairs = frozenset(
            bigram for word in self.dictionary for bigram in pairwise(word)
        )

    def features(
        self, value: str, before: str, after: str, path: str
    ) -> dict[str, float]:
        path_words = _split_identifiers(path)
        return {
            **self._of_value(value),
            **{
                name: any(word in keywords for word in path_words)
                for name, keywords in PATH_WORDS.items()
            },
            **_extract_context_features(before, after),
        }

    def _of_value(self, value: str) -> dict[str, float]:
        lowercased = value.lower()
        length = max(len(value), 1)
        char_classes = list(map(_classify_character, value))
        return {
            "length": len(value),
            "entropy": -sum(
                n / length * math.log2(n / length) for n in Counter(value).values()
            ),
            **{
                f"{name}_share": char_classes.count(name) / length
                for name in ("digit", "lower", "upper", "other")
            },
            "kind_transitions": sum(a != b for a, b in pairwise(char_classes)) / length,
            "wordlike_transitions": sum(
                bigram in self.letter_pairs for bigram in pairwise(lowercased)
            )
            / length,
            "counting_transitions": sum(
                0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(lowercased)
            )
            / length,
            "dictionary_coverage": self._covered(lowercased) / length,
            "placeholder_words": sum(word in lowercased for word in PLACEHOLDER_WORDS),
            "known_format": value.startswith((*PROVIDER_PREFIXES, "eyJ", "-----BEGIN")),
        }

    def _covered(self, value: str) -> int:
        """Count the characters covered by dictionary words, using greedy longest-match from left to right."""
        offset = n_covered = 0
        while offset < len(value):
            lengths = range(
                min(_LONGEST_WORD, len(value) - offset), _SHORTEST_WORD - 1, -1
            )
            length = next(
                (
                    length
                    for length in lengths
                    if value[offset : offset + length] in self.dictionary
                ),
                0,
            )
            offset, n_covered = offset + max(length, 1), n_covered + length
        return n_covered


def _extract_context_features(before: str, after: str) -> dict[str, float]:
    words_by_side = {
        "before": _split_identifiers(before)[::-1],
        "after": _split_identifiers(after),
    }
    keywords_by_category = {
        "secret": SECRET_WORDS,
        "harmless": HARMLESS_WORDS,
        "placeholder": PLACEHOLDER_WORDS,
    }
    proximity_features = {
        f"{category}_word_{side}": next(
            (
                1 / distance
                for distance, word in enumerate(words, 1)
                if word in keywords
            ),
            0.0,
        )
        for side, words in words_by_side.items()
        for category, keywords in keywords_by_category.items()
    }
    return proximity_features | {
        "assigned": before.rstrip(" \t\"'").endswith(("=", ":")),
        "quoted": before.endswith(('"', "'")),
        "in_url_login": before.endswith(":") and after.startswith("@"),
    }


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "other"


def _split_identifiers(text: str) -> list[str]:
    """Split text into lowercase words, breaking up snake_case and camelCase identifiers."""
    return [part.lower() for part in _NAME_PART.findall(text)]
