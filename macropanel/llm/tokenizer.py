"""Tokenization with a pretrained tokenizer file, cached to avoid re-encoding repeated words.

Token ids always come from the tokenizer's own library. That library spends most of its time on
repeated words, so texts are split into *chunks* at guaranteed token boundaries, and only chunks
missing from the worker's cache are passed to it. Tokenizers with unrecognized pre-tokenization
rules receive whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from macropanel.llm.arrays import (
    to_binary_array,
    coded,
    lengths_to_offsets,
    pack_pairs,
    quick_hashes,
    row_sums,
    concat_ranges,
    slice_texts,
    unpack_pairs,
    to_utf8_buffers,
)

_REMEMBERED_BYTES = 32 << 20
_LIBRARY_CALL_BYTES = 256 << 10
_SCANNED_BYTES = 64 << 10

# The (normalizer, pre_tokenizer) configs under which a token never spans from a visible
# character into whitespace, or from a letter into a comma or full stop.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_BPE_CONFIG = (None, {**_BYTE_LEVEL, "use_regex": True})
_WORD_BPE_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)

# Lookup table by byte value: whether it can be the last byte of a whitespace character.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
_MAY_END_WHITESPACE = np.isin(np.arange(256), _WHITESPACE_LAST_BYTES)

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Under the word BPE config, a word has the ids of its normalized form regardless of spacing and
# case, and trailing ASCII punctuation is tokenized separately.
_PUNCTUATION = "!\"#$%&'()*+,-./:;=?@"
_USUAL_WORD = "^ [a-zÀ-ÖØ-öø-ÿ]+$"
_VARIED_WORD = f"^[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+[{re.escape(_PUNCTUATION)}]*$"

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to U+0100 and up.
_NON_PRINTING_BYTES = [
    code for code in range(256) if code == ord(" ") or not chr(code).isprintable()
]
_BYTE_SYMBOLS = np.array(
    [
        0x100 + _NON_PRINTING_BYTES.index(code) if code in _NON_PRINTING_BYTES else code
        for code in range(256)
    ],
    "<u2",
)


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded texts: a ragged array of `codes` indexing the `distinct` chunks."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class Tokenizer:
    """A caching wrapper around a `tokenizers` (.json) or `sentencepiece` (.model) vocabulary.

    It adds no special tokens, and neither truncates nor pads. The object holds the file's content,
    so executors need no copy of the file.
    """

    def __init__(self, definition: bytes, library: str):
        self.definition = definition
        self.library = library
        config = json.loads(definition) if library == "tokenizers" else {}
        split_config = (config.get("normalizer"), config.get("pre_tokenizer"))
        self.cuts_words = split_config in (_BYTE_BPE_CONFIG, _WORD_BPE_CONFIG) and all(
            map(_is_chunk_safe, config["added_tokens"])
        )
        self.ignores_spacing = self.cuts_words and split_config == _WORD_BPE_CONFIG
        # An added token that starts with a letter could span a word and its trailing punctuation.
        self._respells = self.ignores_spacing and not any(
            token["content"][:1].isalpha() for token in config["added_tokens"]
        )
        self._memory = _ChunkCache()

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> Tokenizer:
        """Load a tokenizer file by path, or by name in `directory` (default `$TOKENIZER_DIR`)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"a tokenizer file ends in .json or .model: {path}")
        return cls(path.read_bytes(), library_by_suffix[path.suffix])

    @property
    def version(self) -> str:
        """A digest of the vocabulary file and its library's name and version."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.definition).hexdigest()

    def split(self, texts: pa.Array) -> Chunks:
        data, offsets = to_utf8_buffers(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return Chunks(*coded(data, bounds), bounds.searchsorted(offsets))

    def count(self, chunks: Chunks) -> np.ndarray:
        """Return the number of tokens in each text."""
        _, lengths = self._recall(chunks.distinct)
        return row_sums(lengths[chunks.codes], chunks.offsets)

    def encode(self, chunks: Chunks, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ids followed by `end_id`, as little-endian uint32, and the offsets."""
        ids, lengths = self._recall(chunks.distinct)
        ids = np.append(ids, end_id).astype("<u4")
        lengths = np.append(lengths, 1)
        codes = np.insert(chunks.codes, chunks.offsets[1:], len(chunks.distinct))
        # Copy each chunk's ids as one binary value to avoid building a per-token index.
        packed_ids = to_binary_array(ids, lengths_to_offsets(lengths)).cast(
            pa.large_binary()
        )
        id_bytes, bounds = to_utf8_buffers(packed_ids.take(codes))
        text_offsets = chunks.offsets + np.arange(len(chunks.offsets))
        return id_bytes.view(ids.dtype), bounds[text_offsets] // ids.itemsize

    def _recall(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of distinct chunks and the token count of each."""
        return self._memory.use(self._learn(chunks))

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        cache_indices = self._memory.find(chunks)
        for pattern, encode in self._encoders():
            miss_indices = np.flatnonzero(cache_indices < 0)
            misses = chunks.take(miss_indices)
            if pattern:
                matches = pc.match_substring_regex(misses.view(pa.string()), pattern)
                miss_indices = miss_indices[np.asarray(matches)]
                misses = misses.filter(matches)
            if len(miss_indices):
                cache_indices[miss_indices] = self._memory.add(misses, *encode(misses))
        return cache_indices

    def _encoders(self) -> Iterator[tuple[str | None, Callable]]:
        """Yield (chunk pattern, encoder) pairs, cheapest first. None matches any chunk."""
        if self.cuts_words:
            yield _USUAL_WORD if self._respells else _PLAIN_WORD, partial(
                _encode_with_library, self._word_ids
            )
        if self._respells:
            yield _VARIED_WORD, self._respelled
        yield None, partial(_encode_with_library, self._text_ids)

    def _respelled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word variants from the ids of their normalized forms and trailing punctuation."""
        normalized = pc.ascii_lower(pc.ascii_ltrim_whitespace(words.view(pa.string())))
        prefixed = pc.binary_join_element_wise("", normalized, " ")
        data, offsets = to_utf8_buffers(prefixed)
        bounds = np.repeat(offsets, 2)[:-1]
        bounds[1::2] += pc.binary_length(
            pc.ascii_rtrim(prefixed, _PUNCTUATION)
        ).to_numpy()
        parts = to_binary_array(data, bounds).dictionary_encode()
        ids, lengths = self._memory.read(
            self._learn(parts.dictionary)[parts.indices.to_numpy()]
        )
        return ids, lengths[::2] + lengths[1::2]

    def _text_ids(self, chunks: list[bytes]) -> list[list[int]]:
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        if self.library == "sentencepiece":
            return self._engine.encode(texts, num_threads=1)
        encodings = self._engine.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _word_ids(self, words: list[bytes]) -> Iterator[list[int]]:
        """Encode plain words directly with the model, since they need no pre-tokenization."""
        lines = b"\n".join(words)
        if self.ignores_spacing:
            lines = lines.decode().replace(" ", "").lower().encode()
        symbols = (
            _BYTE_SYMBOLS.take(np.frombuffer(lines, np.uint8))
            .tobytes()
            .decode("utf-16-le")
        )
        byte_level_words = symbols.split(chr(_BYTE_SYMBOLS[ord("\n")]))
        tokenize = self._engine.model.tokenize
        return ([token.id for token in tokenize(word)] for word in byte_level_words)

    @cached_property
    def _engine(self):
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.definition)
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        engine = tokenizers.Tokenizer.from_buffer(self.definition)
        engine.no_truncation()
        engine.no_padding()
        return engine


class _ChunkCache:
    """A cache of token ids by chunk that evicts the least frequently used half when full."""

    def __init__(self):
        self._clear()

    @property
    def chunks(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.uses), buffers)

    def find(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index as of the last `use` call, or -1 on a miss.

        On a hash collision only the first chunk is found; the others are re-encoded.
        """
        indices = np.full(len(chunks), -1)
        if len(self.keys):
            hashes, input_indices = unpack_pairs(_build_cache_keys(chunks, 0))
            key_positions = self.keys.searchsorted(pack_pairs(hashes, 0))
            cached_hashes, cached_indices = unpack_pairs(
                self.keys.take(key_positions, mode="clip")
            )
            indices[input_indices] = np.where(
                cached_hashes == hashes, cached_indices, -1
            )
            candidates = self.chunks.take(np.maximum(indices, 0))
            indices = np.where(np.asarray(pc.equal(candidates, chunks)), indices, -1)
        return indices

    def add(self, chunks: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        start_index, (data, bounds) = len(self.uses), to_utf8_buffers(chunks)
        self.bounds = _append_to_buffer(self.bounds, len(self.data) + bounds[1:])
        self.data = _append_to_buffer(self.data, data)
        self.offsets = _append_to_buffer(
            self.offsets, len(self.ids) + np.cumsum(lengths)
        )
        self.ids = _append_to_buffer(self.ids, ids)
        self.uses = _append_to_buffer(self.uses, np.zeros(len(chunks), np.int32))
        return np.arange(start_index, len(self.uses))

    def use(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and lengths at `indices`. May evict entries, invalidating the indices."""
        result = self.read(indices)
        self.uses[indices] += 1
        while self.data.nbytes + self.ids.nbytes + self.uses.nbytes > _REMEMBERED_BYTES:
            retained = np.sort(
                np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2]
            )
            chunks = self.chunks.take(retained)
            encoded = self.read(retained)
            use_counts = self.uses[retained]
            self._clear()
            self.add(chunks, *encoded)
            self.uses[:] = use_counts // 2
        if (start_index := len(self.keys)) < len(self.uses):
            self.keys = _append_to_buffer(
                self.keys, _build_cache_keys(self.chunks[start_index:], start_index)
            )
            # A stable sort merges two sorted runs in one pass.
            self.keys.sort(kind="stable")
        return result

    def read(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return self.ids[concat_ranges(starts, lengths)], lengths

    def _clear(self) -> None:
        self.data, self.bounds = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int32)
        # Packed (chunk hash, cache index) pairs, in ascending order.
        self.keys = np.zeros(0, np.int64)


def _build_cache_keys(chunks: pa.Array, start_index: int) -> np.ndarray:
    return np.sort(
        pack_pairs(quick_hashes(chunks), start_index + np.arange(len(chunks)))
    )


def _append_to_buffer(values: np.ndarray, new_values: np.ndarray) -> np.ndarray:
    """Append `new_values` to `values`, over-allocating so later appends can avoid a copy."""
    buffer = values.base
    size = len(values) + len(new_values)
    if not isinstance(buffer, np.ndarray) or len(buffer) <= size:
        buffer = np.empty(size + size // 2, values.dtype)
        buffer[: len(values)] = values
    buffer[len(values) : size] = new_values
    return buffer[:size]


def _encode_with_library(
    encode_batch: Callable[[list[bytes]], Iterable[list[int]]], chunks: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode chunks in batches, returning the concatenated ids and each chunk's token count."""
    ids, lengths = array("I"), []
    for batch in slice_texts(chunks, _LIBRARY_CALL_BYTES):
        for chunk_ids in encode_batch(batch.to_numpy(zero_copy_only=False).tolist()):
            ids.fromlist(chunk_ids)
            lengths.append(len(chunk_ids))
    return np.asarray(ids, np.uint32), np.array(lengths, np.int64)


def _is_chunk_safe(added_token: dict) -> bool:
    """Return whether an added token matches the same way in a chunk as in the whole text."""
    content = added_token["content"]
    is_context_sensitive = any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip")
    )
    return not (
        is_context_sensitive
        or content.isalpha()
        or any(c.isspace() or c in ",." for c in content)
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed after a visible character, and each , or . after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    # Scan in blocks so the working set fits in the CPU cache.
    for start in range(0, len(data), _SCANNED_BYTES):
        block = data[start : start + _SCANNED_BYTES + 2]
        previous, current = block[1:-1], block[2:]
        is_space = (current == ord(" ")) | (current == ord("\n"))
        is_punctuation = (current == ord(",")) | (current == ord("."))
        previous_lower = previous | 0x20
        block_mask = is_space | (
            is_punctuation & (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
        )
        ambiguous = np.flatnonzero(
            is_space & ((previous <= ord(" ")) | (previous >= 0x80))
        )
        # No two-byte character from U+00C0 up is whitespace, regardless of its last byte.
        lead_bytes = block[ambiguous]
        block_mask[ambiguous] = ~_MAY_END_WHITESPACE[previous[ambiguous]] | (
            (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF)
        )
        is_boundary[start + 2 :][: len(block_mask)] = block_mask
    return is_boundary
