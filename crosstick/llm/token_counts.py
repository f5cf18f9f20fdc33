"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document has a segment tree. A leaf is a short run of pre-tokens that can be encoded
independently of its neighbours; a node stores the character and token counts of its subtree. An
edit locates its leaves by character offset, re-encodes only those, and updates their ancestors.

A tree is two arrays in heap order: node 1 is the root, and node i has children 2i and 2i + 1.
Both public functions work row by row without a shuffle. Every input row produces one output row,
even with a null or duplicate id, and empty input produces empty output. Null text is treated as
empty, and there is no limit on text length.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crosstick.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    owners,
    segment_sums,
)
from crosstick.llm.batches import select_id_and_text, map_batches
from crosstick.llm.encoding import LARGE_CHUNK_REBATCHER
from crosstick.llm.tokenizer import Tokenizer, load_tokenizer, split_segments

_TOKEN_COUNTS_SCHEMA = "doc_id long, text string, n_tokens long, char_tree array<int>, token_tree array<int>"
_SORTED_EDITS_SQL = """
    array_sort(transform(filter(edits, e -> e.start IS NOT NULL), e -> struct(
        CAST(greatest(e.start, 0) AS long) AS start,
        CAST(greatest(e.length, 0) AS long) AS length,
        coalesce(make_valid_utf8(e.replacement), '') AS replacement)))
"""

Edit = tuple[int, int, str]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, leaf_size: int = 16
) -> DataFrame:
    """Return ``doc_id, text, n_tokens, char_tree, token_tree``. Store this table for later incremental updates."""
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch(batch: pa.RecordBatch):
        chars, tokens, offsets = _build_leaves(
            tokenizer, batch["text"], np.ones(len(batch), np.int64), leaf_size
        )
        trees = [
            to_list_array(*_build_segment_trees(leaves, offsets))
            for leaves in (chars, tokens)
        ]
        return batch["doc_id"], batch["text"], segment_sums(tokens, offsets), *trees

    return map_batches(
        select_id_and_text(docs),
        count_batch,
        _TOKEN_COUNTS_SCHEMA,
        LARGE_CHUNK_REBATCHER,
    )


def apply_edits(
    counts_df: DataFrame, tokenizer_path: str, leaf_size: int = 16
) -> DataFrame:
    """Apply the ``edits`` column to a ``count_tokens`` table. The result supports further edits.

    An edit is a struct of ``start``, ``length`` and ``replacement``, using zero-based character
    offsets into the stored text. Edits are sorted by those fields and clipped to the text, and
    overlapping edits never delete a character twice. Edits with a null start are ignored; other
    null fields default to zero or the empty string. ``n_tokens_before`` is the previous token
    count, and ``n_chars_encoded`` is the number of characters that were re-encoded.
    """
    tokenizer = load_tokenizer(counts_df.sparkSession, tokenizer_path)

    def update_batch(batch: pa.RecordBatch):
        trees = list(
            map(
                SegmentTree,
                _to_python_lists(batch["char_tree"]),
                _to_python_lists(batch["token_tree"]),
            )
        )
        texts = batch["text"].to_pylist()
        regions_by_doc = list(
            map(_find_edit_regions, trees, texts, _parse_edits(batch["edits"]))
        )
        regions = list(chain.from_iterable(regions_by_doc))
        n_slots = np.array(
            [region.end_leaf - region.first_leaf for region in regions], np.int64
        )
        chars, tokens, offsets = _build_leaves(
            tokenizer,
            pa.array([r.text for r in regions], pa.string()),
            n_slots,
            leaf_size,
        )
        doc_offsets = lengths_to_offsets(list(map(len, regions_by_doc)))
        # Iterate in reverse so that a growing region does not shift the leaf indices of the remaining regions.
        for region_idx, doc_idx in reversed(
            list(enumerate(owners(doc_offsets).tolist()))
        ):
            region, leaves = regions[region_idx], slice(
                offsets[region_idx], offsets[region_idx + 1]
            )
            trees[doc_idx].replace(
                region.first_leaf,
                region.end_leaf,
                chars[leaves].tolist(),
                tokens[leaves].tolist(),
            )
        return (
            batch["doc_id"],
            list(map(_splice_regions, texts, regions_by_doc)),
            [tree.tokens[1] for tree in trees],
            [tree.chars for tree in trees],
            [tree.tokens for tree in trees],
            batch["n_tokens"],
            segment_sums(chars, offsets[doc_offsets]),
        )

    stored_cols = ("doc_id", "text", "n_tokens", "char_tree", "token_tree")
    input_df = counts_df.select(*stored_cols, expr(_SORTED_EDITS_SQL).alias("edits"))
    return map_batches(
        input_df,
        update_batch,
        f"{_TOKEN_COUNTS_SCHEMA}, n_tokens_before long, n_chars_encoded long",
        LARGE_CHUNK_REBATCHER,
    )


@dataclass
class SegmentTree:
    chars: list[int]
    tokens: list[int]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing ``position``, or the nearest leaf if out of range."""
        chars, width = self.chars, len(self.chars) // 2
        position = min(max(position, 0), chars[1] - 1)
        node = 1
        start = 0
        while node < width:
            node *= 2
            if position >= start + chars[node]:
                start += chars[node]
                node += 1
        return node - width, start, start + chars[node]

    def replace(
        self, start: int, end: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace the leaves in ``[start, end)``, rebuilding the tree if the number of leaves grows."""
        width = len(self.chars) // 2
        if len(chars) > end - start:
            old = np.array([self.chars[width:], self.tokens[width:]])
            leaves = np.hstack(
                [old[:, :start], [chars, tokens], old[:, end:][:, old[0, end:] > 0]]
            )
            self.chars, self.tokens = (
                _build_segment_trees(row, lengths_to_offsets([len(row)]))[0].tolist()
                for row in leaves
            )
            return
        for tree, leaves in ((self.chars, chars), (self.tokens, tokens)):
            for node, value in enumerate(leaves, width + start):
                delta = value - tree[node]
                while node and delta:
                    tree[node] += delta
                    node //= 2


@dataclass
class _EditRegion:
    """Contiguous leaves affected by edits, with their range in the original text and their replacement text."""

    first_leaf: int
    end_leaf: int
    start: int
    end: int
    text: str


def _find_edit_regions(
    tree: SegmentTree, text: str, edits: list[Edit]
) -> list[_EditRegion]:
    """Return the regions to re-encode, merging any that overlap.

    A segment boundary depends on the character on either side, so regions extend one character beyond their edits.
    """
    regions, prev_end = [], 0
    for start, length, replacement in edits:
        start, end = (
            min(max(position, prev_end), len(text))
            for position in (start, start + length)
        )
        first_leaf, low, _ = tree.locate(start - 1)
        last_leaf, _, high = tree.locate(end)
        if regions and first_leaf < regions[-1].end_leaf:
            prev_region = regions.pop()
            first_leaf = prev_region.first_leaf
            low = prev_region.start
            prefix = prev_region.text[
                : len(prev_region.text) - (prev_region.end - start)
            ]
        else:
            prefix = text[low:start]
        regions.append(
            _EditRegion(
                first_leaf,
                last_leaf + 1,
                low,
                high,
                prefix + replacement + text[end:high],
            )
        )
        prev_end = end
    return regions


def _splice_regions(text: str, regions: list[_EditRegion]) -> str:
    parts, prev_end = [], 0
    for region in regions:
        parts += text[prev_end : region.start], region.text
        prev_end = region.end
    return "".join([*parts, text[prev_end:]])


def _build_leaves(
    tokenizer: Tokenizer, texts: pa.Array, n_slots: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, ...]:
    """Return character and token counts per leaf, and leaf offsets per text.

    Each text is spread over its ``n_slots`` leaves, unless they would average over ``2 * leaf_size`` segments.
    """
    segments, segment_offsets = split_segments(texts)
    n_segments = np.diff(segment_offsets)
    n_leaves = np.where(
        n_segments > 2 * leaf_size * n_slots, -(-n_segments // leaf_size), n_slots
    )
    offsets = lengths_to_offsets(n_leaves)
    row = owners(offsets)
    leaf_starts = (
        segment_offsets[row]
        + (np.arange(len(row)) - offsets[row]) * n_segments[row] // n_leaves[row]
    )
    splits = np.append(leaf_starts, len(segments))
    return (
        segment_sums(pc.utf8_length(segments).to_numpy(), splits),
        segment_sums(tokenizer.count(segments), splits),
        offsets,
    )


def _build_segment_trees(
    leaves: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a segment tree of sums for each group of leaves, padded with empty leaves to a power of two."""
    height = np.frexp(np.diff(offsets) - 1)[1].astype(np.int64)
    tree_offsets = lengths_to_offsets(2 << height)
    tree = owners(tree_offsets)
    node = np.arange(len(tree)) - tree_offsets[tree]
    level = np.frexp(np.maximum(node, 1))[1] - 1
    span = 1 << (height[tree] - level)
    start = offsets[tree] + (node - (1 << level)) * span
    prefix_sums = lengths_to_offsets(leaves)
    low, high = (
        prefix_sums[np.clip(bound, offsets[tree], offsets[tree + 1])]
        for bound in (start, start + span)
    )
    return (high - low).astype(np.int32), tree_offsets


def _to_python_lists(list_array: pa.Array, values: list | None = None) -> list[list]:
    """Convert an Arrow list array to Python lists. Much faster than ``to_pylist``."""
    values = list_array.flatten().to_numpy().tolist() if values is None else values
    offsets = list_offsets(list_array).tolist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:], strict=False)]


def _parse_edits(edits: pa.Array) -> list[list[Edit]]:
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in edits.flatten().flatten()
    )
    return _to_python_lists(edits, list(zip(*fields, strict=True)))
