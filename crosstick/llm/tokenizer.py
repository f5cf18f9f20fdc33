"""Batch encoding and decoding of text using an automaton compiled from a byte-level BPE tokenizer file."""

import json
import os
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from crosstick.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    to_byte_buffers,
    concat_ranges,
)
from crosstick.llm.bpe_automaton import GAP, Automaton
from crosstick.llm.words import is_space

# Default byte-level pre-tokenizer regex, used unless the tokenizer file defines its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Vocabularies map these bytes to the same code points, and all other bytes to U+0100 and up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_UNESCAPE = {
    ord(char): bytes([byte]).decode(errors="surrogateescape")
    for char, byte in _CHAR_TO_BYTE.items()
}
# Sentinels (surrogate escapes of bytes UTF-8 never uses): one follows each word, one precedes an added token.
_AFTER_WORD, _BEFORE_ADDED = "\udcff", "\udcfe"
_NON_LATIN_PATTERN = r"[^\x{0}-\x{24F}]"
_PROBE_TEXT = "It's  12345 ÉTÉS,\n\n isn't it?\r\n\tNO!\n ½ Æß "
_MEMO_BYTES = 8 << 20
_SEGMENTS_PER_BATCH = 16_384


def resolve_tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(spark: SparkSession, path: str) -> "Tokenizer":
    """Compile and broadcast a ``tokenizers`` JSON file. Executors do not need access to the file."""
    return Tokenizer(
        spark.sparkContext.broadcast(
            _compile_tokenizer(Path(path).read_text(encoding="utf-8"))
        )
    )


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the start of each whitespace run. Return the segments and their offsets per text.

    No pre-token crosses such a boundary or depends on text beyond it, so segments can be encoded
    independently. Texts are never split after a character from a range containing non-ASCII whitespace.
    """
    data, offsets = to_byte_buffers(texts)
    space_mask = is_space(data)
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = space_mask[1:] & ~space_mask[:-1]
    splits[2:-1] &= data[:-2] != 0xC2
    splits[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    splits[offsets] = True
    splits = np.flatnonzero(splits)
    return to_string_array(data, splits), np.searchsorted(splits, offsets)


class Tokenizer:
    """A tokenizer that is compiled once and can be used in any task.

    Its tables are broadcast, and their size depends only on the vocabulary. Each task caches the
    token ids of the segments it has seen, up to a fixed number of bytes.
    """

    def __init__(self, codec_broadcast: Broadcast):
        self._shared = codec_broadcast
        self._known = pa.array([], pa.string())
        self._ids = np.zeros(0, "<u4")
        self._bounds = lengths_to_offsets([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids as little-endian 32-bit integers, and their offsets per text."""
        segments, offsets = split_segments(texts)
        starts, lengths = self._look_up(segments)
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def count(self, segments: pa.Array) -> np.ndarray:
        """Return the number of tokens in each segment."""
        return self._look_up(segments)[1]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids into a string, skipping unknown ids."""
        return self._codec.decode(ids, offsets)

    @cached_property
    def _codec(self) -> "_Codec":
        return _Codec(**self._shared.value)

    def _look_up(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's offset into the cached ids and its token count, encoding any cache misses."""
        if self._known.nbytes > _MEMO_BYTES:
            self._known = self._known[: len(self._known) // 2]
        n_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, segments]).dictionary_encode()
        self._known = dict_array.dictionary
        pa.default_memory_pool().release_unused()
        ids = [self._ids[: self._bounds[n_cached]]]
        offsets = [self._bounds[: n_cached + 1]]
        for start in range(n_cached, len(self._known), _SEGMENTS_PER_BATCH):
            new_ids, new_offsets = self._codec.encode(
                self._known[start : start + _SEGMENTS_PER_BATCH]
            )
            ids.append(new_ids.astype("<u4"))
            offsets.append(offsets[-1][-1] + new_offsets[1:])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)
        cache_idx = dict_array.indices.to_numpy()[n_cached:]
        return self._bounds[cache_idx], np.diff(self._bounds)[cache_idx]


class _Codec:
    """Pre-tokenizes segments for the BPE automaton and decodes token ids back into text."""

    def __init__(
        self,
        tables: dict,
        labels: pa.Array,
        splitter: str,
        pattern: str,
        added: list[str],
        marks_ends: bool,
    ):
        self.automaton = Automaton(**tables)
        self.labels = labels
        self.added = added
        self.marks_ends = marks_ends
        hf_tokenizer = tokenizers.Tokenizer.from_str(splitter)
        self.normalize = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self.pre_tokenize = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self.fold = str.lower if self.normalize("A") == "a" else str
        self.find_words = regex.compile(pattern).findall
        self.split_added = regex.compile(
            r"(\L<added>)", added=added or [_BEFORE_ADDED]
        ).split

    def encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their offsets per segment.

        Latin text takes a regex-only fast path; other text needs the source tokenizer's own Unicode tables.
        """
        needs_fallback = pc.match_substring_regex(segments, _NON_LATIN_PATTERN)
        for content in self.added:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(segments, content)
            )
        words = [
            (
                self.split_fully(segment)
                if fallback
                else self.find_words(self.fold(segment))
            )
            for segment, fallback in zip(
                segments.to_numpy(False),
                needs_fallback.to_numpy(False).tolist(),
                strict=True,
            )
        ]
        ids, offsets = self.automaton.paths(
            _to_symbols(chain.from_iterable(words), self.marks_ends)
        )
        return ids, offsets[lengths_to_offsets(list(map(len, words)))]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if not (in_vocab := ids < len(self.labels)).all():
            ids = ids[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        labels = to_list_array(self.labels.take(ids), offsets)
        if pa.types.is_string(self.labels.type):
            return pc.binary_join(labels, " ")
        return pa.array(
            [
                data.decode(errors="replace")
                for data in pc.binary_join(labels, b"").to_pylist()
            ]
        )

    def split_fully(self, segment: str) -> list[str]:
        words = []
        for i, piece in enumerate(self.split_added(segment)):
            if i % 2:
                words.append(_BEFORE_ADDED + piece)
            else:
                words += [
                    word.translate(_UNESCAPE)
                    for word, _ in self.pre_tokenize(self.normalize(piece))
                ]
        return words


def _to_symbols(words: Iterable[str], marks_ends: bool = False) -> np.ndarray:
    data = _AFTER_WORD.join([*words, ""]).encode(errors="surrogateescape")
    symbols = np.frombuffer(data, np.uint8).astype(np.int16)
    separator_idx = np.flatnonzero(symbols == 0xFF)
    symbols[separator_idx - 1] += 256 * marks_ends
    symbols[separator_idx] = GAP
    return symbols


@lru_cache(maxsize=2)
def _compile_tokenizer(source: str) -> dict:
    """Compile tokenizer JSON into ``_Codec`` arguments, as plain values that any worker can deserialize."""
    spec = json.loads(source)
    model = spec["model"]
    decoder = (spec["decoder"] or {}).get("type")
    if (
        model["type"] != "BPE"
        or decoder not in (None, "ByteLevel")
        or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    vocabulary = model["vocab"]
    suffix = model["end_of_word_suffix"]
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    id_to_token = {token_id: token for token, token_id in (vocabulary | added).items()}

    id_to_symbols = {vocabulary[char]: (byte,) for char, byte in _CHAR_TO_BYTE.items()}
    if suffix:
        id_to_symbols |= {
            vocabulary[char + suffix]: (256 + byte,)
            for char, byte in _CHAR_TO_BYTE.items()
        }
    for content, token_id in added.items():
        id_to_symbols[token_id] = tuple(
            _to_symbols([_BEFORE_ADDED + content], bool(suffix))[:-1].tolist()
        )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]

    labels = [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
    if decoder:
        labels = [
            label.translate(_UNESCAPE).encode(errors="surrogateescape")
            for label in labels
        ]
    first_pre_tokenizer = spec["pre_tokenizer"].get("pretokenizers", [{}])[0]
    codec_args = {
        "tables": vars(Automaton.compile(id_to_symbols, merges, len(labels))),
        "labels": pa.array(labels),
        "splitter": json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        ),
        "pattern": first_pre_tokenizer.get("pattern", {}).get(
            "Regex", _BYTE_LEVEL_PATTERN
        ),
        "added": list(added),
        "marks_ends": bool(suffix),
    }
    codec = _Codec(**codec_args)
    regex_words = [
        codec.find_words(codec.fold(segment))
        for segment in split_segments(pa.array([_PROBE_TEXT]))[0].to_pylist()
    ]
    if not np.array_equal(
        _to_symbols(chain.from_iterable(regex_words)),
        _to_symbols(codec.split_fully(_PROBE_TEXT)),
    ):
        raise ValueError(
            "this tokenizer normalizes or splits text in a way that is not supported"
        )
    return codec_args
