"""Encode text with a `tokenizers` definition, caching token ids to avoid re-encoding words."""

import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm.arrays import get_bytes_and_offsets
from tickloom.llm.words import hash_spans

# Frequent words appear early, so a full cache stops accepting entries instead of evicting them.
CACHE_BYTES = 16 << 20
_BYTES_PER_ENTRY = 140

# A byte-level tokenizer never merges a letter with the punctuation after it, or a visible
# character with the whitespace after it. Text can be split wherever a byte's `_BYTE_CLASS_FLAGS`
# share a bit with the next byte's `_BYTE_BOUNDARY_FLAGS`.
_LETTER, _VISIBLE = 1, 2
_BYTE_CLASS_FLAGS = bytes(
    _LETTER * (chr(code) in string.ascii_letters) + _VISIBLE * (0x20 < code < 0x7F)
    for code in range(256)
)
_BYTE_BOUNDARY_FLAGS = bytes(
    _LETTER * (chr(code) in string.punctuation) + _VISIBLE * (chr(code) in " \n")
    for code in range(256)
)

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map unprintable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    0x100 + _UNPRINTABLE.index(code) if code in _UNPRINTABLE else code
    for code in range(256)
]


class Encoder:
    """Caching encoder that matches the tokenizer's ids exactly, treating special tokens as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._by_words = self._works_by_words()
        # Cache of fragments and their token ids, with a sorted index from hash to cache row.
        self._fragments = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat uint32 array, and each text's offset into it."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[1:-1] = _word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        id_bytes, id_offsets = get_bytes_and_offsets(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _works_by_words(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments, encoding only the cache misses."""
        data, offsets = get_bytes_and_offsets(fragments)
        hashes = hash_spans(data.tobytes(), offsets[:-1], np.diff(offsets))
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows.take(positions, mode="clip")
        misses = pc.indices_nonzero(
            pc.not_equal(self._fragments.take(rows), fragments)
        ).to_numpy()
        misses = misses[np.argsort(hashes[misses])]
        rows[misses] = len(self._ids) + np.arange(len(misses))
        encoded = map(
            self._encode_anew, fragments.take(misses).to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.large_binary())])
        if self._ids.nbytes + self._fragments.nbytes < CACHE_BYTES:
            self._ids = ids
            self._fragments = pa.concat_arrays(
                [self._fragments, fragments.take(misses)]
            )
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._rows = np.insert(self._rows, positions[misses], rows[misses])
        return ids.take(rows)

    def _encode_anew(self, fragment: str) -> bytes:
        """Encode an uncached fragment. Plain words can skip pre-tokenization, which is 4x faster."""
        if self._by_words and _PLAIN_WORD.fullmatch(fragment):
            byte_symbols = fragment.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            return array(
                "I", [token.id for token in self._model.tokenize(byte_symbols)]
            ).tobytes()
        return array(
            "I", self._tokenizer.encode(fragment, add_special_tokens=False).ids
        ).tobytes()


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return, for each byte except the first, whether the text can be split before it."""
    raw = data.tobytes()
    prev_flags = np.frombuffer(raw.translate(_BYTE_CLASS_FLAGS), np.uint8)[:-1].copy()
    # Two-byte characters from U+00C0 on, such as accented letters, are never whitespace.
    prev_flags[1:][data[:-2] - np.uint8(0xC3) <= 0xDF - 0xC3] = _VISIBLE
    return (
        prev_flags & np.frombuffer(raw.translate(_BYTE_BOUNDARY_FLAGS), np.uint8)[1:]
        != 0
    )
