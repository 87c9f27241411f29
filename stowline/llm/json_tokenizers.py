"""Tokenizers loaded from a ``tokenizers`` JSON file, with pre-tokenization and subword encoding as separate steps.

Splitting text into pre-tokens is cheap, while encoding a pre-token as subwords is expensive. Separating the steps
lets callers encode each distinct pre-token only once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tokenizers

from stowline.llm import batches
from stowline.llm.batches import WordBatch

# Contraction suffixes that byte-level tokenizers split off together with the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One probe per character class: letter, digit, symbol. A character that joins none of them is whitespace.
_PROBES = "a1!"
_WHITESPACE_KIND = len(_PROBES)
# This byte never occurs in UTF-8, so it distinguishes a special token from an ordinary pre-token with the same text.
_SPECIAL_TOKEN_MARKER = b"\xff"
_PRE_TOKENS_PER_CALL = 1024


def json_tokenizer(definition: bytes) -> JsonTokenizer:
    """Return the fastest implementation that produces the same token IDs as the library for this definition."""
    config = json.loads(definition)
    pre_config = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_config.get("type") == "ByteLevel"
        and pre_config.get("use_regex", True)
        and not pre_config["add_prefix_space"]
    )
    return (
        ByteLevelTokenizer
        if is_byte_level and not config["normalizer"]
        else JsonTokenizer
    )(definition)


class JsonTokenizer:
    """General-purpose tokenizer. Special token strings in the input map to their IDs, as in the library's default."""

    def __init__(self, definition: bytes) -> None:
        self._library = tokenizers.Tokenizer.from_buffer(definition)
        self._library.no_truncation()
        self._library.no_padding()
        added_tokens = self._library.get_added_tokens_decoder()
        has_normalizer = self._library.normalizer is not None
        if any(
            t.single_word or t.lstrip or t.rstrip or (t.normalized and has_normalizer)
            for t in added_tokens.values()
        ):
            raise ValueError(
                "added tokens that depend on the text around them are not supported"
            )
        self._special_ids = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

    def pre_tokens(self, texts: pa.Array) -> WordBatch:
        """Split texts into pre-tokens, whose boundaries no subword can cross."""
        pre_tokens_by_text = [list(self._cut(text)) for text in batches.as_bytes(texts)]
        list_array = pa.array(pre_tokens_by_text, pa.large_list(pa.large_binary()))
        encoded = list_array.values.dictionary_encode()
        return WordBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            list_array.offsets.to_numpy(),
        )

    def piece_ids(self, pre_tokens: list[bytes]) -> Iterator[bytes]:
        """Yield the subword IDs of each pre-token as little-endian uint32 bytes."""
        model = self._library.model
        for pre_token in pre_tokens:
            if pre_token.startswith(_SPECIAL_TOKEN_MARKER):
                ids = [self._special_ids[pre_token.removeprefix(_SPECIAL_TOKEN_MARKER)]]
            else:
                ids = [piece.id for piece in model.tokenize(pre_token.decode())]
            yield np.array(ids, "<u4").tobytes()

    def _cut(self, text: bytes) -> Iterator[bytes]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                yield _SPECIAL_TOKEN_MARKER + segment
            elif segment:
                normalized = (
                    segment.decode()
                    if normalizer is None
                    else normalizer.normalize_str(segment.decode())
                )
                words = (
                    [normalized]
                    if pre_tokenizer is None
                    else [
                        word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
                )
                yield from map(str.encode, words)


class ByteLevelTokenizer(JsonTokenizer):
    """Standard byte-level BPE, with pre-tokenization vectorized over a batch by comparing adjacent characters."""

    def __init__(self, definition: bytes) -> None:
        super().__init__(definition)
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str

        # Classify with the library, since its Unicode version may differ from Python's.
        def classify_char(char: str) -> int:
            return next(
                (
                    kind
                    for kind, probe in enumerate(_PROBES)
                    if len(pre_tokenize(probe + char)) == 1
                ),
                _WHITESPACE_KIND,
            )

        self._kind_of = cache(classify_char)

    def pre_tokens(self, texts: pa.Array) -> WordBatch:
        """Split texts into runs of letters, digits, symbols or whitespace. A run keeps one leading space, if any."""
        data, offsets = batches.flatten_bytes(texts)
        special_spans = self._special_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans] = True

        char_kinds = batches.classify_characters(data, self._kind_of)
        starts = is_boundary.copy()
        starts[1:-1] |= (char_kinds[1:] != char_kinds[:-1]) & (data[:-1] != ord(" "))
        is_whitespace = char_kinds == _WHITESPACE_KIND
        is_whitespace_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        starts[:-2] |= is_whitespace_end & (data[:-1] < 0x80)
        multibyte_ends = np.flatnonzero(is_whitespace_end & (data[:-1] >= 0x80))
        starts[
            np.where(
                data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
            )
        ] = True
        _split_contractions(data, starts, is_boundary)
        starts[
            batches.concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False

        starts = np.flatnonzero(starts)
        return batches.split_words(data, starts, np.searchsorted(starts, offsets))

    def piece_ids(self, pre_tokens: list[bytes]) -> Iterator[bytes]:
        """Yield the subword IDs of each pre-token as little-endian uint32 bytes."""
        for start in range(0, len(pre_tokens), _PRE_TOKENS_PER_CALL):
            words = list(
                map(bytes.decode, pre_tokens[start : start + _PRE_TOKENS_PER_CALL])
            )
            encoding = self._library.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            yield from batches.as_bytes(
                batches.to_binary_array(np.array(encoding.ids, "<u4"), 4 * offsets)
            )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        bounds = offsets.tolist()
        matches_by_text = (
            self._special.finditer(data, start, end)
            for start, end in zip(bounds, bounds[1:])
        )
        return np.array(
            [match.span() for matches in matches_by_text for match in matches], np.int64
        ).reshape(-1, 2)


def _split_contractions(
    data: np.ndarray, starts: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(data)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~is_boundary[matches + offset]
            ]
        starts[matches + 1] = False
        starts[matches + len(suffix) + 1] = True
