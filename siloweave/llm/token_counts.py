"""Exact token counts, updated incrementally after edits without retokenizing whole documents.

Each document has a segment tree. Its leaves are short spans of whole pre-tokens, and each node
stores the byte and token totals of its subtree. An edit looks up the leaves it overlaps, extending
its range by one character on each side so that their outer pre-token boundaries remain valid. Only
those leaves are re-encoded, and only their ancestors' totals change.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from siloweave.llm.documents import text_bytes, text_or_empty
from siloweave.llm.tasks import make_batch_udf
from siloweave.llm.tokenizer import (
    Encoder,
    encoder_for,
    find_pretoken_boundaries,
    broadcast_tokenizer,
    iter_text_batches,
)

LEAF_BYTES = 256

# Node 1 is the root, and node n has children 2n and 2n + 1.
_TREE_TYPE = "struct<sizes: array<int>, tokens: array<int>>"
_EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
_EDIT_RESULT_SCHEMA = f"text binary, tree {_TREE_TYPE}, reencoded_bytes long"


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``text``, the segment ``tree`` and ``n_tokens`` for each row.

    Store the result to apply edits later. Null text is treated as empty and has no tokens, and long
    texts are not truncated. Duplicate rows and null IDs are preserved.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def build_trees(texts: pa.Array) -> Iterator[tuple]:
        encoder = encoder_for(definition.value)
        for chunk in iter_text_batches(texts):
            for sizes, token_counts in _encode_leaves(
                encoder, texts[chunk].to_pylist()
            ):
                yield _build_segment_tree(sizes), _build_segment_tree(token_counts)

    tree = make_batch_udf(build_trees, _TREE_TYPE)(text_bytes()).alias("tree")
    return docs.select("doc_id", text_or_empty().alias("text"), tree).withColumn(
        "n_tokens", _root()
    )


def apply_edits(
    counted_docs: DataFrame, edits: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply ``edits`` to the output of ``count_tokens`` and update the token counts.

    Returns the same columns plus ``previous_tokens`` and ``reencoded_bytes``.

    ``edits`` is an array of (``start``, ``length``, ``replacement``), with zero-based code point
    offsets. Edits are applied sequentially, so they may overlap or share a start, and each is
    clamped to the current text. A null array, edit or start is a no-op; a null length is treated as
    0 and a null replacement as empty.
    """
    definition = broadcast_tokenizer(counted_docs.sparkSession, tokenizer_path)

    def edit_batch(
        texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
    ) -> Iterator[tuple]:
        encoder = encoder_for(definition.value)
        for chunk in iter_text_batches(texts):
            documents = list(
                map(
                    _EditableDocument,
                    *(c[chunk].to_pylist() for c in (texts, trees, edit_lists)),
                )
            )
            # Apply one edit per document per round, so the edited regions are encoded in one batch.
            pending = documents
            while pending := [document for document in pending if document.edits]:
                regions = [document.splice_next_edit() for document in pending]
                for document, leaves in zip(pending, _encode_leaves(encoder, regions)):
                    document.replace_stale_leaves(*leaves)
            yield from (
                (d.text, (d.sizes, d.tokens), d.reencoded_bytes) for d in documents
            )

    edit_result = make_batch_udf(edit_batch, _EDIT_RESULT_SCHEMA)(
        text_bytes(), "tree", edits.cast(_EDITS_TYPE)
    ).alias("edited")
    return counted_docs.select(
        "doc_id", col("n_tokens").alias("previous_tokens"), edit_result
    ).select(
        "doc_id",
        col("edited.text").cast("string").alias("text"),
        "edited.tree",
        _root("edited.tree").alias("n_tokens"),
        "previous_tokens",
        "edited.reencoded_bytes",
    )


class _EditableDocument:
    """A document's text and segment tree, kept in sync as edits are applied."""

    def __init__(self, text: bytes, tree: dict, edits: list[dict | None] | None):
        self.text = text
        self.sizes = tree["sizes"]
        self.tokens = tree["tokens"]
        if self.sizes[1] != len(text):
            raise ValueError(
                "A text was changed without its tree; count its tokens anew"
            )
        self.edits = [
            edit for edit in reversed(edits or []) if edit and edit["start"] is not None
        ]
        self.reencoded_bytes = 0
        self._stale = range(0)

    def splice_next_edit(self) -> bytes:
        """Apply the next edit to the text and return the region whose leaves are now stale."""
        edit = self.edits.pop()
        decoded_text = self.text.decode(errors="surrogateescape")
        start, end = (
            len(decoded_text[: max(char_offset, 0)].encode(errors="surrogateescape"))
            for char_offset in (
                edit["start"],
                edit["start"] + max(edit["length"] or 0, 0),
            )
        )
        (first_leaf, region_start), (last_leaf, last_leaf_start) = self._leaf_at(
            start - 1
        ), self._leaf_at(end)
        region_end = last_leaf_start + self.sizes[last_leaf]
        replacement = (edit["replacement"] or "").encode()
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self._stale = range(first_leaf, last_leaf + 1)
        self.reencoded_bytes += len(region)
        return region

    def replace_stale_leaves(self, sizes: list[int], token_counts: list[int]) -> None:
        """Replace the stale leaves and recompute their ancestors' totals."""
        start, stop = self._stale.start, self._stale.stop
        for tree, leaves in ((self.sizes, sizes), (self.tokens, token_counts)):
            if len(leaves) > len(self._stale):
                # Rebuild the tree, reusing the other leaves' counts and dropping empty leaves.
                nonempty_leaves = filter(
                    None, [*tree[len(tree) // 2 : start], *leaves, *tree[stop:]]
                )
                tree[:] = _build_segment_tree(list(nonempty_leaves))
                continue
            tree[start:stop] = leaves + [0] * (len(self._stale) - len(leaves))
            for level in range(1, start.bit_length()):
                for node in range(start >> level, ((stop - 1) >> level) + 1):
                    tree[node] = tree[2 * node] + tree[2 * node + 1]

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at, or nearest to, byte ``offset``."""
        offset = min(max(offset, 0), self.sizes[1] - 1)
        node, node_start = 1, 0
        while 2 * node < len(self.sizes):
            node *= 2
            if offset >= node_start + self.sizes[node]:
                node, node_start = node + 1, node_start + self.sizes[node]
        return node, node_start


def _root(tree_col: str = "tree") -> Column:
    return col(f"{tree_col}.tokens")[1].cast("bigint")


def _encode_leaves(
    encoder: Encoder, texts: Iterable[bytes]
) -> Iterator[tuple[list, list]]:
    """Split each text into leaves and return their byte sizes and token counts."""
    leaves_per_text = [_split_into_leaves(text) for text in texts]
    token_counts = iter(
        encoder.encode([leaf for leaves in leaves_per_text for leaf in leaves])[
            1
        ].tolist()
    )
    return (
        (list(map(len, leaves)), list(islice(token_counts, len(leaves))))
        for leaves in leaves_per_text
    )


def _split_into_leaves(text: bytes) -> list[bytes]:
    if len(text) <= 2 * LEAF_BYTES:
        return [text]
    boundaries = find_pretoken_boundaries(np.frombuffer(text, np.uint8))
    split_offsets = boundaries[
        np.diff(boundaries // LEAF_BYTES, prepend=0) > 0
    ].tolist()
    return [text[start:end] for start, end in pairwise([0, *split_offsets, len(text)])]


def _build_segment_tree(leaves: Sequence[int]) -> list[int]:
    """Build an array-backed segment tree of sums, zero-padding the leaves to a power of two."""
    width = 1 << (len(leaves) - 1).bit_length()
    tree = [*[0] * width, *leaves, *[0] * (width - len(leaves))]
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree
