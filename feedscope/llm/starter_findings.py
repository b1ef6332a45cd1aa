"""Synthetic labelled findings for bootstrapping a secret classifier until reviewed findings are available.

Real credentials cannot be shipped as training data, so this module generates random strings in common credential
formats and typical false positives, surrounded by words from the target corpus. None of them is a valid credential.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedscope.llm.secret_candidates import (
    HARMLESS_WORDS,
    PATH_WORDS,
    PLACEHOLDER_WORDS,
    PROVIDER_PREFIXES,
    SECRET_WORDS,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
# Assignment syntaxes, as (separator between name and value, suffix after the value).
_ASSIGNMENTS = (
    (' = "', '"'),
    ("='", "'"),
    ("=", ""),
    (": ", ""),
    ('": "', '",'),
    (" = ", ""),
    (" ", ""),
)


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows matching `FINDINGS_SCHEMA`. The output is deterministic for the same words and seed."""
    words = list(words) or ["lorem", "ipsum", "dolor", "amet"]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _FindingGenerator(f"{seed}/{row_id}", words).finding()
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return spark.range(count, numPartitions=4).mapInArrow(
        generate_batches, FINDINGS_SCHEMA
    )


class _FindingGenerator:
    def __init__(self, seed: str, words: Sequence[str]) -> None:
        self.rng, self.words = Random(seed), words

    def finding(self) -> dict:
        rng = self.rng
        is_secret = rng.random() < 0.4
        before, value, after = self._secret() if is_secret else self._look_alike()
        before = self._prose() + rng.choice([" ", "\n", ". "]) + before
        after += rng.choice([" ", "\n", ". "]) + self._prose()
        if rng.random() < 0.08:
            before = before.upper()
            value = value.upper()
            after = after.upper()
        # Secrets are more likely in config files, and false positives in examples and generated files.
        (dir_names,) = rng.choices(
            [self.words, *PATH_WORDS.values()],
            (12, 1, 1, 6) if is_secret else (12, 3, 3, 2),
        )
        path = f"{rng.choice(dir_names)}/{rng.choice(self.words)}"
        return {
            "value": value,
            "before": before,
            "after": after,
            "path": path,
            "is_secret": is_secret,
        }

    def _secret(self) -> tuple[str, str, str]:
        rng = self.rng
        api_key = rng.choice(PROVIDER_PREFIXES) + self._random(
            rng.choice([_BASE62, _BASE62[26:]]), 16, 48
        )
        jwt = "eyJ" + ".".join(self._random(_BASE62 + "-_", 20, 80) for _ in range(3))
        key_body = self._random(_BASE62 + "+/", 64, 800)
        private_key = f"\n{key_body}\n".join(
            f"-----{marker} PRIVATE KEY-----" for marker in ("BEGIN", "END")
        )
        password = self._random(_BASE62 + "!#%*", 8, 20)
        weak_password = (
            rng.choice(self.words).title()
            + self._random(string.digits, 2, 4)
            + rng.choice("!#%*")
        )
        return rng.choice(
            [
                *[self._named(SECRET_WORDS, self._opaque()) for _ in range(4)],
                self._named(SECRET_WORDS, rng.choice([api_key, jwt])),
                self._named(SECRET_WORDS, password),
                self._named(SECRET_WORDS, weak_password),
                self._named(self.words, api_key),
                ("", api_key, ""),
                ("", rng.choice([jwt, private_key]), ""),
                self._login(password),
            ]
        )

    def _look_alike(self) -> tuple[str, str, str]:
        rng = self.rng
        parts = rng.choices(
            [*rng.choices(self.words, k=5), *rng.choices(SECRET_WORDS, k=2)],
            k=rng.randint(2, 4),
        )
        name = rng.choice(
            [
                *[separator.join(parts) for separator in "_-/."],
                "".join(map(str.title, parts)),
            ]
        )
        placeholder = rng.choice("_-").join(
            [rng.choice(PLACEHOLDER_WORDS), *parts[: rng.randint(0, 2)]]
        )
        filler = rng.choice(["x", "0", "*", "1234567890", "abcdef123456"]) * 40
        variable = rng.choice(
            ["${%s}", "<%s>", "{{%s}}", "$%s", "%s()", "[%s]"]
        ) % rng.choice([name, name.upper()])
        non_secret = rng.choice(
            [name, placeholder, filler[: rng.randint(8, 40)], variable]
        )
        number = rng.choice(["", "-", "."]).join(
            self._random(string.digits, 2, 6) for _ in range(4)
        )
        return rng.choice(
            [
                *[self._named(HARMLESS_WORDS, self._opaque()) for _ in range(2)],
                *[self._named(SECRET_WORDS, non_secret) for _ in range(3)],
                self._named(
                    rng.choice([HARMLESS_WORDS, self.words]),
                    str(uuid.UUID(int=rng.getrandbits(128))),
                ),
                self._named(self.words, rng.choice([name, number, "".join(parts)])),
                self._named(
                    SECRET_WORDS, rng.choice([rng.choice(self.words), "".join(parts)])
                ),
                ("", self._opaque(), ""),
                ("", rng.choice([name, name + self._random(string.digits, 1, 4)]), ""),
                ("", number, ""),
                self._login(non_secret),
            ]
        )

    def _named(self, names: Sequence[str], value: str) -> tuple[str, str, str]:
        prefix = self.rng.choice(self.words)
        name = self.rng.choice(names)
        name = self.rng.choice(
            [
                name,
                name,
                f"{prefix}_{name}",
                f"{prefix}_{name}".upper(),
                prefix + name.title(),
            ]
        )
        separator, suffix = self.rng.choice(_ASSIGNMENTS)
        return name + separator, value, suffix

    def _login(self, password: str) -> tuple[str, str, str]:
        return (
            f"https://{self.rng.choice(self.words)}:",
            password,
            f"@{self.rng.choice(self.words)}.invalid/",
        )

    def _opaque(self) -> str:
        length = self.rng.choice([16, 20, 24, 32, 32, 40, 40, 44, 64])
        return self._random(
            self.rng.choice([_HEX, _HEX, _BASE62, _BASE62 + "+/"]), length, length
        )

    def _random(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.rng.choices(alphabet, k=self.rng.randint(min_length, max_length))
        )

    def _prose(self) -> str:
        """Generate a few context words, occasionally including a keyword unrelated to the value as noise."""
        keywords = SECRET_WORDS + HARMLESS_WORDS + PLACEHOLDER_WORDS
        words = self.rng.choices(self.words, k=self.rng.randint(0, 8))
        if len(words) > 2 and self.rng.random() < 0.25:
            words[self.rng.randrange(1, len(words) - 1)] = self.rng.choice(keywords)
        return " ".join(words)
