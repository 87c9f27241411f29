"""Array helpers for the work that tasks do on a batch of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import filterfalse, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 2**20
_CACHE_MAX_BYTES = 64 * 2**20
_CACHE_ENTRY_BYTES = 130
_PAIR_SLOT_BITS = 21
_EMPTY_SLOT = -1
_SHINGLES_PER_PART = 2**16
_SHINGLE_SEED = 42
# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class WordBatch(NamedTuple):
    """Texts cut into words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return owners(np.diff(self.offsets))


class WordCache:
    """Remembers what a costly function of words returned, and starts afresh when that takes too much memory."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable]) -> None:
        self._compute = compute
        self._known: dict[bytes, object] = {}
        self._bytes = 0

    def __call__(self, distinct: pa.Array) -> list:
        if self._bytes > _CACHE_MAX_BYTES:
            self._known, self._bytes = {}, 0
        words = as_bytes(distinct)
        new = list(filterfalse(self._known.__contains__, words))
        self._known.update(zip(new, self._compute(new), strict=True))
        self._bytes += _CACHE_ENTRY_BYTES * len(new) + 2 * sum(map(len, new))
        return list(map(self._known.__getitem__, words))


class PairCache:
    """Remembers what a costly function of two natural numbers below 2**31 returned, and looks up whole arrays.

    It has a fixed number of slots, and starts afresh when over half of them would be taken.
    """

    def __init__(
        self, compute: Callable[[int, int], int], slot_bits: int = _PAIR_SLOT_BITS
    ) -> None:
        self._compute = compute
        self._shift = 64 - slot_bits
        self._pairs = np.full(2**slot_bits, _EMPTY_SLOT, np.int64)
        self._results = np.zeros(2**slot_bits, np.int32)
        self._taken = 0

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        pairs = firsts.astype(np.int64) << 32 | seconds
        slots = (pairs.view(np.uint64) * _GOLDEN >> self._shift).view(np.int64)
        displaced = searching = np.flatnonzero(self._pairs[slots] != pairs)
        while len(searching := searching[self._pairs[slots[searching]] != _EMPTY_SLOT]):
            slots[searching] = (slots[searching] + 1) % len(self._pairs)
            searching = searching[self._pairs[slots[searching]] != pairs[searching]]
        results = self._results[slots]
        missing = displaced[self._pairs[slots[displaced]] == _EMPTY_SLOT]
        if len(missing):
            new, codes = np.unique(pairs[missing], return_inverse=True)
            computed = map(
                self._compute, (new >> 32).tolist(), (new & 0xFFFFFFFF).tolist()
            )
            results[missing] = np.fromiter(computed, np.int32, len(new))[codes]
            self._store(slots[missing], pairs[missing], results[missing])
        return results

    def _store(self, slots: np.ndarray, pairs: np.ndarray, results: np.ndarray) -> None:
        free, chosen = np.unique(slots, return_index=True)
        self._pairs[free], self._results[free] = pairs[chosen], results[chosen]
        self._taken += len(free)
        if 2 * self._taken > len(self._pairs):
            self._pairs[:], self._taken = _EMPTY_SLOT, 0


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts when all are laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """For items laid end to end, the number of the item at each position."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions from each start on, as many as its size, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def runs(values: np.ndarray) -> Iterator[slice]:
    """The runs of equal values."""
    cuts = [*find_run_starts(values).tolist(), len(values)]
    return map(slice, cuts, cuts[1:])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of consecutive items whose sizes, without that of the last one, add up to less than ``limit``."""
    return runs(sizes_to_offsets(sizes)[:-1] // limit)


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``limit`` bytes, which bounds the memory of the work on them."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_bytes(
    values: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``values[codes]`` end to end, and ``offsets`` into the codes turned into offsets into those."""
    data, starts = flatten_bytes(values.take(codes))
    return data, starts[offsets]


def classify_characters(data: np.ndarray, kind_of: Callable[[str], int]) -> np.ndarray:
    """For each byte of UTF-8 text, the kind of the character that it is part of."""
    plain = bytes(kind_of(chr(point)) for point in range(128)).ljust(256)
    kinds = np.frombuffer(bytearray(data).translate(plain), np.uint8)
    wide = np.flatnonzero(data >= 128)
    points = code_points(data[wide].tobytes().decode())
    distinct, codes = np.unique(points, return_inverse=True)
    widths = 2 + (points >= 0x800).astype(np.int64) + (points >= 0x10000)
    kinds[wide] = np.repeat(
        np.array([kind_of(chr(point)) for point in distinct], np.uint8)[codes], widths
    )
    return kinds


def code_points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def split_words(data: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> WordBatch:
    """Cut bytes into words. ``starts`` ends with the end of the last word; ``offsets`` count words, by text."""
    encoded = to_binary_array(data, starts).dictionary_encode()
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_by_byte_mask(
    data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray
) -> WordBatch:
    """Take as words the longest runs of wanted bytes within each text."""
    follows = np.concatenate([[False], wanted])
    follows[offsets] = False
    begins = wanted & ~follows[:-1]
    kept = data[wanted]
    starts = np.append(np.flatnonzero(begins[wanted]), len(kept))
    return split_words(kept, starts, np.searchsorted(np.flatnonzero(begins), offsets))


def split_on_whitespace(texts: pa.Array) -> WordBatch:
    """The words between ASCII white space, with A to Z in lower case."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return split_by_byte_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def extract_letter_words(texts: pa.Array) -> WordBatch:
    """The runs of letters and marks of any script, in lower case."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = classify_characters(
        data, lambda character: unicodedata.category(character)[0] in "LM"
    )
    return split_by_byte_mask(data, offsets, in_word.view(bool))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words)), np.uint64, len(words)
    )


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of some integer columns."""
    hashes = np.full(len(columns[0]), _GOLDEN)
    for column in columns:
        np.add(hashes, column, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= _MIX_FIRST
        hashes ^= hashes >> 31
    hashes *= _MIX_SECOND
    return hashes ^ (hashes >> 29)


def hash_shingles(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """The XXH64 of every run of so many words, joined by spaces, in parts of bounded size.

    Words are as in :func:`spaced_words`. A shorter text is a single shingle, and one without words has none.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, skipped, None) for skipped in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED))
    for left in range(len(words) - width + 1 if words else 0, 0, -_SHINGLES_PER_PART):
        yield np.fromiter(hashes, "<u8", min(left, _SHINGLES_PER_PART))
