"""Detect license notices using exact phrase matching and an exact set-containment join.

A *block* is a sliding window over a text's words. It matches a template if it contains at least a
given fraction of the template's distinct words, in any order, so rewrapped and lightly edited
notices are detected. Each template is compared with blocks two to four times its length, with 50%
overlap. Any passage as long as the template is therefore fully contained in at least one block.

The join follows PPJoin (Xiao, Wang, Lin and Yu, 2008). Words are ordered by ascending document
frequency, and the length, prefix and positional filters prune only pairs that cannot match.
"""

import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    broadcast,
    coalesce,
    collect_set,
    explode_outer,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)
from pyspark.sql.types import StructType

from siloweave.llm.documents import text_bytes
from siloweave.llm.tasks import make_scalar_udf
from siloweave.session import create_local_df
from siloweave.storage import materialize

MIN_CONTAINMENT = 0.9

# Phrases that identify a license when their words appear consecutively, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices for common licenses, as (label, text) pairs.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("reserved", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class _Posting(NamedTuple):
    """An inverted index entry for one of a template's prefix (rarest) tokens.

    A matching block must contain at least one prefix token.
    """

    width: int
    token: int
    template_place: int
    template: list[int]
    needed: int
    label: str


_POSTINGS_SCHEMA = "width int, token int, template_place int, template array<int>, needed int, label string"
_FINDINGS_SCHEMA = (
    "n_words long, phrases array<struct<start: long, label: string>>,"
    " blocks array<struct<start: long, width: int, tokens: array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and matched ``phrases`` and ``notices``.

    A phrase has a ``start`` and ``label``. A notice is a matching block with ``start``, ``width``,
    ``label`` and ``containment``. Both are ordered by ``start``, a zero-based word offset.

    Null or empty text has no words and no matches. Long texts are not truncated, and the threshold
    is inclusive. Duplicate rows and rows with null ids are preserved.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    tokenized_templates = [
        (label, tokenize_words(text.encode())) for label, text in templates
    ]
    token_ids = _rank_by_document_frequency(
        docs, {word for _, words in tokenized_templates for word in words}
    )
    postings = [
        posting
        for label, words in tokenized_templates
        for posting in _build_prefix_postings(
            label, [token_ids[word] for word in words], min_containment
        )
    ]
    findings = make_scalar_udf(
        _make_scanner(phrases, token_ids, postings), _FINDINGS_SCHEMA
    )(text_bytes()).alias("found")
    scanned = docs.select("doc_id", findings).select("doc_id", "found.*")
    scanned = materialize(
        scanned.withColumn("row", monotonically_increasing_id()), "licenses"
    )

    index = create_local_df(
        docs.sparkSession, postings, StructType.fromDDL(_POSTINGS_SCHEMA)
    )
    matches = _containment_join(scanned.select("row", inline("blocks")), index)
    notice = struct("start", "width", "label", "containment")
    notices_by_row = matches.groupBy("row").agg(
        array_sort(collect_set(notice)).alias("notices")
    )
    return scanned.join(notices_by_row, "row", "left").select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


def tokenize_words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters, preserving non-ASCII bytes."""
    return text.translate(_NORMALIZATION_TABLE).split()


def block_width(template_length: int) -> int:
    """Return the block width: the smallest power of two at least twice the template's word count."""
    return 2 << (template_length - 1).bit_length()


def _rank_by_document_frequency(
    docs: DataFrame, vocabulary: set[bytes]
) -> dict[bytes, int]:
    """Rank template words by ascending document frequency. Other words cannot affect the overlap."""
    extract_words = make_scalar_udf(
        lambda text: list(vocabulary.intersection(tokenize_words(text))),
        "array<binary>",
    )
    doc_words = docs.select(explode_outer(extract_words(text_bytes())).alias("word"))
    counts = doc_words.groupBy("word").count()
    doc_frequencies = {bytes(word): count for word, count in counts.collect() if word}
    ranked_words = sorted(
        vocabulary, key=lambda word: (doc_frequencies.get(word, 0), word)
    )
    return {word: token for token, word in enumerate(ranked_words)}


def _build_prefix_postings(
    label: str, tokens: list[int], min_containment: float
) -> list[_Posting]:
    template = sorted(set(tokens))
    min_overlap = math.ceil(round(min_containment * len(template), 9))
    return [
        _Posting(
            block_width(len(tokens)), token, position, template, min_overlap, label
        )
        for position, token in enumerate(template[: len(template) - min_overlap + 1])
    ]


def _make_scanner(
    phrases: Mapping[str, str], token_ids: Mapping[bytes, int], postings: list[_Posting]
):
    """Build a function that finds a text's phrase matches and blocks containing a prefix token."""
    widths_by_token = defaultdict(set)
    phrases_by_first_word = defaultdict(list)
    for posting in postings:
        widths_by_token[posting.token].add(posting.width)
    for text, label in phrases.items():
        phrase = tokenize_words(text.encode())
        phrases_by_first_word[phrase[0]].append((phrase, label))
    keywords = {
        *phrases_by_first_word,
        *(word for word, token in token_ids.items() if token in widths_by_token),
    }

    def scan(text: bytes) -> tuple:
        words = tokenize_words(text)
        if keywords.isdisjoint(words):
            return len(words), [], []
        keyword_hits = [
            (position, word) for position, word in enumerate(words) if word in keywords
        ]
        phrase_matches = [
            (position, label)
            for position, word in keyword_hits
            for phrase, label in phrases_by_first_word.get(word, ())
            if words[position : position + len(phrase)] == phrase
        ]
        windows = {
            (max(2 * position // width - lookback, 0) * width // 2, width)
            for position, word in keyword_hits
            for width in widths_by_token.get(token_ids.get(word), ())
            for lookback in (0, 1)
        }
        blocks = [
            (
                start,
                width,
                sorted(
                    map(token_ids.get, token_ids.keys() & words[start : start + width])
                ),
            )
            for start, width in windows
        ]
        return len(words), phrase_matches, blocks

    return scan


def _containment_join(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Return block-template pairs sharing at least ``needed`` tokens, with their containment."""
    length_filter = "size(tokens) >= needed"
    # From their rarest shared token on, both sets must have enough tokens to reach the minimum overlap.
    positional_filter = (
        "least(size(tokens) - place, size(template) - template_place) >= needed"
    )
    return (
        blocks.select("*", posexplode("tokens").alias("place", "token"))
        .join(
            broadcast(index), ["width", "token"]
        )  # Index size depends only on the templates
        .filter(f"{length_filter} AND {positional_filter}")
        .withColumn("shared", array_intersect("tokens", "template"))
        .filter("size(shared) >= needed AND array_min(shared) = token")
        .withColumn("containment", size("shared") / size("template"))
    )
