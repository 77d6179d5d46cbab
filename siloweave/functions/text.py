"""Normalization and comparison helpers for user-entered names."""

import unicodedata
from collections import defaultdict
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, lower, trim


def normalize_name(name: str) -> Column:
    """Trim and lowercase a name column, preserving accents and inner spaces."""
    return lower(trim(name))


def equals_ignore_case_and_accents(name: str, text: str) -> Column:
    """Compare a column with ``text``, ignoring only case and accents, like ``fold_case_and_accents``.

    A regex matches every accented variant of each character, so evaluation stays in the JVM.
    """
    variants = (
        [ord(c), *_build_accent_map().get(c, ())] for c in _strip_accents(text.lower())
    )
    char_classes = ["".join(f"\\x{{{code:x}}}" for code in codes) for codes in variants]
    return lower(name).rlike(
        r"\A\p{M}*" + "".join(rf"[{c}]\p{{M}}*" for c in char_classes) + r"\z"
    )


def fold_case_and_accents(name: str) -> Column:
    """Lowercase a text column, apply NFD normalization and strip combining marks.

    Spark supports collation-aware comparison but not Unicode decomposition, so this uses Arrow.
    """

    @arrow_udf("string")
    def strip_combining_marks(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        decomposed = pc.utf8_normalize(encoded.dictionary, "NFD")
        return pc.replace_substring_regex(decomposed, r"\p{M}", "").take(
            encoded.indices
        )

    return strip_combining_marks(lower(name))


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _strip_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


@cache
def _build_accent_map() -> dict[str, list[int]]:
    """Map each base character to its accented code points in the Basic Multilingual Plane."""
    variants = defaultdict(list)
    for code in range(0x10000):
        if unicodedata.decomposition(chr(code)):
            variants[_strip_accents(chr(code))].append(code)
    return variants
