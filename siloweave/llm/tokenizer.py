"""Fast, exact encoding with a byte-level BPE tokenizer from the ``tokenizers`` library.

These tokenizers first split text into pre-tokens and never merge across them. Some pre-token
boundaries can be detected from the two adjacent characters alone. Splitting there yields *pieces*
whose token IDs concatenate to those of the full text. Pieces repeat heavily in a corpus, so each
worker caches their IDs. Uncached words are tokenized in batches.
"""

import codecs
import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models

from siloweave.llm.tasks import slice_by_cost

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
# These limits bound the memory a worker retains between tasks. They do not affect token IDs.
MAX_BYTES_PER_BATCH = 1 << 19
CACHED_PARTS = 1 << 18
MAX_CACHED_PART_BYTES = 32
WORDS_PER_CALL = 64

# Non-ASCII code points with the Unicode White_Space property.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_PUNCTUATION = ",.;:!?"
# UTF-8 Latin or Cyrillic letters with an optional leading space. A match is a single pre-token.
_WORD_PATTERN = (
    r"^ ?([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC9\xD0\xD1][\x80-\xBF])+$"
)
# A byte that never occurs in valid UTF-8.
_SEPARATOR_BYTE = b"\xff"
# Byte-to-Unicode mapping: visible Latin-1 characters map to themselves, the rest to U+0100 onward.
_placeholder_chars = map(chr, count(0x100))
_BYTE_LEVEL_ALPHABET = "".join(
    (
        character
        if character.isprintable() and character != " "
        else next(_placeholder_chars)
    )
    for character in map(chr, range(256))
)


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SPACE = _byte_mask(string.whitespace)
_IS_STOP = _byte_mask(_PUNCTUATION)
_IS_ALPHANUMERIC = _byte_mask(string.ascii_letters + string.digits)
_MAY_END_SPACE = np.tile(
    _IS_SPACE, (256, 1)
)  # Indexed by the last two bytes of a character.
for _space in _UNICODE_SPACES:
    _MAY_END_SPACE[tuple(chr(_space).encode()[-2:])] = True


def find_pretoken_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where a pre-token starts, regardless of the rest of the text.

    A boundary occurs at ASCII whitespace following non-whitespace, and at a ``_PUNCTUATION``
    character following an ASCII letter or digit.
    """
    offsets = np.flatnonzero((_IS_SPACE | _IS_STOP)[data[1:]]) + 1
    prev_bytes = data[offsets - 1]
    follows_non_space = ~_MAY_END_SPACE[data[offsets - 2], prev_bytes]
    return offsets[
        np.where(
            _IS_SPACE[data[offsets]], follows_non_space, _IS_ALPHANUMERIC[prev_bytes]
        )
    ]


class Encoder:
    """Encodes texts piece by piece, with a bounded cache of each piece's token IDs."""

    def __init__(self, definition: str):
        self._known: dict[bytes, bytes] = {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._divider_id = _divider_id(self._tokenizer)

    def __len__(self) -> int:
        """Return the number of cached pieces."""
        return len(self._known)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        data = b"".join(texts)
        if not data:
            return np.empty(0, TOKEN_ID_DTYPE), np.zeros(len(texts), np.int64)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            find_pretoken_boundaries(np.frombuffer(data, np.uint8))
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        _, offset_buffer, id_buffer = (
            self._part_ids(pieces.dictionary).take(pieces.indices).buffers()
        )
        id_offsets = np.frombuffer(offset_buffer, np.int64, len(boundaries))[
            np.searchsorted(boundaries, text_offsets)
        ]
        id_offsets //= TOKEN_ID_DTYPE.itemsize
        return np.frombuffer(id_buffer, TOKEN_ID_DTYPE, id_offsets[-1]), np.diff(
            id_offsets
        )

    def _part_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token IDs, packed as ``TOKEN_ID_DTYPE`` bytes."""
        keys = pieces.to_numpy(False)
        ids = np.fromiter(map(self._known.get, keys), object, len(keys))
        cache_misses = np.flatnonzero(~ids.astype(bool))
        uncached_pieces = pieces.take(cache_misses)
        is_word = pc.match_substring_regex(uncached_pieces, _WORD_PATTERN).to_numpy(
            False
        )
        is_word = is_word & (self._divider_id is not None)
        ids[cache_misses[is_word]] = self._word_ids(
            keys[cache_misses[is_word]].tolist()
        ).to_numpy(False)
        for index in cache_misses[~is_word]:
            text = keys[index].decode(errors="replace")
            ids[index] = np.array(
                _encode_without_special_tokens(self._tokenizer, text), TOKEN_ID_DTYPE
            ).tobytes()

        cacheable = cache_misses[
            pc.binary_length(uncached_pieces).to_numpy() <= MAX_CACHED_PART_BYTES
        ]
        self._remember(keys[cacheable], ids[cacheable])
        return pa.array(ids, pa.large_binary())

    def _remember(self, pieces: np.ndarray, ids: np.ndarray) -> None:
        if len(self) + len(pieces) > CACHED_PARTS:
            # Frequent pieces tend to be cached early, so evict the newer half of the cache.
            for _ in range(len(self) - CACHED_PARTS // 2):
                self._known.popitem()
        self._known.update(islice(zip(pieces, ids), CACHED_PARTS - len(self)))

    def _word_ids(self, words: list[bytes]) -> pa.Array:
        """Encode words in batches, with a separator after each word that no BPE merge can cross."""
        encoded_ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            joined = (
                _SEPARATOR_BYTE.join(words[start : start + WORDS_PER_CALL])
                + _SEPARATOR_BYTE
            )
            encoded_ids += _encode_without_special_tokens(
                self._merges_only, _bytes_to_unicode(joined)
            )
        ids = np.array(encoded_ids, TOKEN_ID_DTYPE)
        separator_indices = np.flatnonzero(ids == self._divider_id)
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        return binary_array(
            np.delete(ids, separator_indices), offsets * TOKEN_ID_DTYPE.itemsize
        )


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer definition, read from ``TOKENIZER_DIR`` unless ``path`` is given.

    Raises ``ValueError`` if the tokenizer's pre-tokens could span a boundary reported by
    ``find_pretoken_boundaries``.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(map(_is_boundary_safe_token, config.get("added_tokens", [])))
    )
    if not is_supported:
        raise ValueError(f"{file.name} is not a plain byte-level tokenizer")
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's cached encoder, which is reused across tasks."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each worker has a single core.
    return Encoder(definition)


def iter_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` that are small enough to encode in one batch."""
    return slice_by_cost(pc.binary_length(texts).to_numpy(), MAX_BYTES_PER_BATCH)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _encode_without_special_tokens(tokenizer: Tokenizer, text: str) -> list[int]:
    # Unlike ``encode``, this skips computing token offsets.
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _bytes_to_unicode(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_LEVEL_ALPHABET)[0]


def _divider_id(tokenizer: Tokenizer) -> int | None:
    """Return the separator's token ID, or None if batching words could change their token IDs."""
    model = tokenizer.model
    separator = _bytes_to_unicode(_SEPARATOR_BYTE)
    is_safe = (
        isinstance(model, models.BPE)
        and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and [token for token in tokenizer.get_vocab() if separator in token]
        == [separator]
    )
    return model.token_to_id(separator) if is_safe else None


def _is_boundary_safe_token(added_token: dict) -> bool:
    """Check that an added token can neither span a pre-token boundary nor be part of a word."""
    content = added_token["content"]
    strips_whitespace = added_token["lstrip"] or added_token["rstrip"]
    return not (
        strips_whitespace
        or content.isalpha()
        or set(content) & {*string.whitespace, *_PUNCTUATION}
    )
