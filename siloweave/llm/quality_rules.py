"""Heuristic quality rules, with failures stored as a bitmask per document.

Scanning the text is the only expensive step, so it runs once. The results table stores each
document's text statistics and one bit per failed rule. Applying policies, comparing them and
running ablations then need only bitwise operations on that table.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)

from siloweave.llm.documents import text_bytes
from siloweave.llm.tasks import make_scalar_udf
from siloweave.storage import materialize

WINDOW_WORDS = 5

# Failure condition for each rule. Append only: a rule's position is its bit in stored results.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "mostly_capitals": "2 * n_capitals > n_letters",
    "few_letters": "2 * n_letters < word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "small_vocabulary": "10 * n_distinct_words < least(n_words, 2000)",
    "many_exclamations": "100 * n_exclamations > 20 * n_words",
}


class TextStats(NamedTuple):
    """Word, line and character counts for a text. Words are delimited by ASCII whitespace."""

    n_words: int
    n_distinct_words: int
    n_repeat_words: int  # words covered by a 5-gram that occurs more than once
    n_lines: int  # non-blank lines
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    word_chars: int  # code points in words
    n_letters: int  # ASCII letters and all non-ASCII code points
    n_capitals: int
    n_symbols: int
    n_exclamations: int


# Byte classes for the last five TextStats fields. A non-ASCII code point is counted by its UTF-8
# lead byte.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_BYTE_CLASSES = (
    bytes(range(0x80)).translate(None, string.whitespace.encode()) + _UTF8_LEAD_BYTES,
    string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    string.ascii_uppercase.encode(),
    b"#*$%&|<>",
    b"!",
)
_BYTE_CLASS_MASKS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.int64,
)


@dataclass(frozen=True)
class Policy:
    """Rejects documents with any ``fatal`` failure or more ``minor`` ones than ``tolerated``."""

    version: int
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerated: int = 1

    def accepts(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        minor_failures = bit_count(failures.bitwiseAND(rule_mask(self.minor)))
        fatal_failures = failures.bitwiseAND(rule_mask(self.fatal))
        return (fatal_failures == 0) & (minor_failures <= self.tolerated)

    def without(self, rule: str) -> "Policy":
        """Return a copy of this policy with ``rule`` disabled."""
        fatal, minor = (
            [r for r in rules if r != rule] for rules in (self.fatal, self.minor)
        )
        return replace(self, fatal=fatal, minor=minor)


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "mostly_capitals", "few_letters"),
    minor=(
        "repeated_lines",
        "odd_word_length",
        "small_vocabulary",
        "many_exclamations",
    ),
)


def rule_mask(rules: Sequence[str]) -> int:
    """Return the bitmask for the named rules. An unknown name raises ``ValueError``."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def write_rule_results(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return ``doc_id``, the ``TextStats`` fields and ``failures`` for each input row.

    Results go to the new directory ``path``, or to a scratch table if it is omitted. Null or empty
    texts have all-zero counts and fail only ``too_few_words``. Long texts are not truncated, and a
    ratio exactly at its threshold passes. Duplicate rows and rows with null ids each produce their
    own output row.
    """
    schema = ", ".join(f"{name} long" for name in TextStats._fields)
    stats = docs.select(
        "doc_id", make_scalar_udf(measure, schema)(text_bytes()).alias("counts")
    )
    failures = sum(
        expr(condition).cast("long") * rule_mask([rule])
        for rule, condition in RULES.items()
    )
    rule_results = stats.select("doc_id", "counts.*").withColumn("failures", failures)
    if path is None:
        return materialize(rule_results, "ledger")
    rule_results.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    policy_cols = {
        "kept": policy.accepts(col("failures")),
        "policy_version": lit(policy.version),
    }
    return rule_results.withColumns(policy_cols)


def compute_rule_ablations(
    rule_results: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failing documents and the documents and words recovered by disabling it."""
    failures = col("failures")
    effects = [
        struct(
            lit(rule).alias("rule"),
            (failures.bitwiseAND(rule_mask([rule])) != 0).alias("fails"),
            (policy.without(rule).accepts(failures) & ~policy.accepts(failures)).alias(
                "decides"
            ),
        )
        for rule in RULES
    ]
    return (
        _count_failure_patterns(rule_results)
        .select("documents", "words", inline(array(*effects)))
        .groupBy("rule")
        .agg(
            expr("sum(if(fails, documents, 0)) AS failing_documents"),
            expr("sum(if(decides, documents, 0)) AS regained_documents"),
            expr("sum(if(decides, words, 0)) AS regained_words"),
        )
    )


def compare_policies(rule_results: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words for each combination of ``kept_before`` and ``kept_after``."""
    failures = col("failures")
    keep_flags = old.accepts(failures).alias("kept_before"), new.accepts(
        failures
    ).alias("kept_after")
    totals = F.sum("documents").alias("documents"), F.sum("words").alias("words")
    return _count_failure_patterns(rule_results).groupBy(*keep_flags).agg(*totals)


def measure(text: bytes) -> TextStats:
    """Compute the text statistics used by the quality rules."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return TextStats(
        len(words),
        len(set(words)),
        _count_repeated_ngram_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *(_BYTE_CLASS_MASKS @ byte_counts).tolist(),
    )


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    def iter_ngrams() -> Iterator[tuple[bytes, ...]]:
        return zip(*(words[offset:] for offset in range(WINDOW_WORDS)))

    # Fast path for most texts: distinct hashes imply distinct n-grams, so none need to be stored.
    if len(set(map(hash, iter_ngrams()))) > len(words) - WINDOW_WORDS:
        return 0
    ngram_counts = Counter(iter_ngrams())
    is_repeated = [ngram_counts[ngram] > 1 for ngram in iter_ngrams()]
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(WINDOW_WORDS))))


def _count_failure_patterns(rule_results: DataFrame) -> DataFrame:
    return rule_results.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
