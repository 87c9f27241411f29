"""SentencePiece segmentation using a Viterbi search that reuses work across words with a common prefix.

The distinct words of a batch, including their word-start markers, are sorted into depth-first trie order. The
forward pass takes one step per trie node, so only the characters after a word's common prefix with the previous word
are processed. Steps are vectorized across all nodes at the same depth. The few longest words, which would leave
those arrays almost empty, are processed one node at a time.

A unigram model scores a path by the sum of its pieces' log probabilities. A BPE model has no such scores, but its
result is the unique path on which no two adjacent pieces would be merged differently in isolation.
Its transitions therefore score zero or negative infinity, and the same search reproduces the BPE token ids exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from stowline.llm import batches
from stowline.llm.batches import WordBatch

_WORD_START_MARKER = "▁"
# Protobuf field numbers and enum values used in the model file.
_PIECES = 1
_TRAINER = 2
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 2**18
# The fixed overhead of one vectorized step is roughly the cost of this many scalar steps.
_MIN_VECTORIZED_WORDS = 64
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")


class SentencePieceTokenizer:
    """Tokenizer for a unigram or BPE model. The word-start marker is represented internally as a space."""

    def __init__(self, model_proto: bytes) -> None:
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        model_type, piece_types = _parse_model_and_piece_types(model_proto)
        if model_type not in (_UNIGRAM, _BPE) or not {*piece_types} <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )

        self._ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        self._unknown_id = processor.unk_id().to_bytes(4, "little")
        scores, surfaces = {}, []
        for piece_id, piece_type in enumerate(piece_types):
            piece = processor.id_to_piece(piece_id).replace(_WORD_START_MARKER, " ")
            if piece_type == _NORMAL:
                self._ids[piece], scores[piece] = piece_id.to_bytes(
                    4, "little"
                ), processor.get_score(piece_id)
                surfaces.append(piece.encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[ord(surfaces[-1])] = piece_id.to_bytes(4, "little")
            else:
                surfaces.append(processor.decode([piece_id]).encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(_WORD_START_MARKER) else b""
        )
        self._prefixes = prefixes = _PrefixAutomaton(scores)
        self._lattice = (_MergeLattice if model_type == _BPE else _UnigramLattice)(
            scores, prefixes
        )
        self._prefix_ids = np.full(len(prefixes.texts), -1, "<i4")
        self._prefix_ids[[prefixes.numbers[piece] for piece in self._ids]] = (
            _unpack_ids(self._ids.values())
        )
        self._cuts = _build_split_table(list(scores))

    def pre_tokens(self, texts: pa.Array) -> WordBatch:
        """Normalize texts, mark word starts, and split between adjacent bytes that occur together in no piece."""
        normalized = [
            self._library.normalize(text).replace(_WORD_START_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = batches.flatten_bytes(pa.array(normalized, pa.large_string()))
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = self._cuts[_byte_pairs(data)]
        if not self._byte_ids:
            in_vocab = batches.classify_characters(data, self._ids.__contains__).view(
                bool
            )
            starts[1:-1] &= in_vocab[:-1] | in_vocab[1:]
        starts[offsets] = True
        starts = np.flatnonzero(starts)
        return batches.split_words(data, starts, np.searchsorted(starts, offsets))

    def piece_ids(self, pre_tokens: list[bytes]) -> Iterator[bytes]:
        """Return each word's piece ids as little-endian 32-bit integers."""
        return iter(
            batches.as_bytes(self.segment(pa.array(pre_tokens, pa.large_binary())))
        )

    def segment(self, pre_tokens: pa.Array) -> pa.Array:
        """Like :meth:`piece_ids`, but accepts and returns Arrow arrays."""
        words = pre_tokens.cast(pa.large_string())
        trie_order = pc.array_sort_indices(words).to_numpy()
        lengths = pc.utf8_length(words).to_numpy()[trie_order]
        max_depth = (
            np.sort(lengths)[-_MIN_VECTORIZED_WORDS]
            if len(lengths) >= _MIN_VECTORIZED_WORDS
            else 0
        )
        vector_idx = trie_order[lengths <= max_depth]
        scalar_idx = trie_order[lengths > max_depth]
        ids = pa.array(
            list(self._walk(words.take(scalar_idx).to_pylist())), pa.large_binary()
        )
        if len(vector_idx):
            ids = pa.concat_arrays(
                [
                    ids,
                    self._walk_abreast(
                        words.take(vector_idx), lengths[lengths <= max_depth]
                    ),
                ]
            )
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate([scalar_idx, vector_idx])] = np.arange(len(words))
        return ids.take(inverse_order)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        offsets = batches.sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = batches.as_bytes(
            batches.to_binary_array(*batches.gather_bytes(self._surfaces, ids, offsets))
        )
        return pa.array(
            [_decode_utf8(text.removeprefix(self._added_prefix)) for text in joined],
            pa.string(),
        )

    def _walk_abreast(self, words: pa.Array, lengths: np.ndarray) -> pa.Array:
        """Segment sorted words, given their lengths in characters, with one vectorized step per trie level.

        The words are concatenated, each preceded by a slot for its empty prefix. At each position, ``last_pieces``
        holds the last piece of the best segmentation so far, and ``path_scores`` holds that segmentation's score.
        """
        offsets = batches.sizes_to_offsets(lengths)
        code_points = np.insert(
            batches.code_points(batches.flatten_bytes(words)[0].tobytes().decode()),
            offsets[:-1],
            0,
        )
        starts = offsets + np.arange(len(offsets))
        last_pieces = np.zeros(len(code_points), np.int32)
        path_scores = np.zeros(len(code_points))
        positions = starts[:-1]
        nodes = np.zeros(len(lengths), np.int64)
        states = np.zeros(1, np.int32)
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            positions = positions[active] + 1
            nodes = nodes[active]
            lengths = lengths[active]
            run_starts = batches.find_run_starts(nodes << 32 | code_points[positions])
            ends = positions[run_starts]
            states = self._prefixes.after(states[nodes[run_starts]], code_points[ends])
            characters = self._prefixes.after(np.zeros_like(states), code_points[ends])
            pieces, scores = self._lattice.best_steps(
                last_pieces, path_scores, ends, states, characters
            )
            nodes = batches.owners(np.diff(run_starts, append=len(positions)))
            last_pieces[positions], path_scores[positions] = (
                pieces[nodes],
                scores[nodes],
            )
        return self._backtrack_abreast(last_pieces, code_points, starts)

    def _backtrack_abreast(
        self, last_pieces: np.ndarray, code_points: np.ndarray, starts: np.ndarray
    ) -> pa.Array:
        is_end = np.zeros(len(last_pieces), bool)
        positions = starts[1:] - 1
        word_starts = starts[:-1]
        while len(active := np.flatnonzero(positions > word_starts)):
            positions = positions[active]
            word_starts = word_starts[active]
            is_end[positions] = True
            positions = positions - self._prefixes.sizes[last_pieces[positions]]
        ends = np.flatnonzero(is_end)
        ids = self._prefix_ids[last_pieces[ends]]
        counts = np.ones(len(ends), np.int64)
        unknown = np.flatnonzero(ids < 0)
        if self._byte_ids:
            unknown_code_points = code_points[ends[unknown]]
            counts[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_code_points, side="right"
            )
            unknown_bytes = np.frombuffer(
                unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            fallback_ids = _unpack_ids(self._byte_ids[byte] for byte in range(256))[
                unknown_bytes
            ]
        else:
            counts[unknown[1:]] = np.diff(ends[unknown]) > 1
            fallback_ids = self._library.unk_id()
        ids = np.repeat(ids, counts)
        ids[ids < 0] = fallback_ids
        return batches.to_binary_array(
            ids.view(np.uint8),
            4 * batches.sizes_to_offsets(counts)[np.searchsorted(ends, starts)],
        )

    def _walk(self, words: Iterable[str]) -> Iterator[bytes]:
        """Segment sorted words one at a time.

        ``path[i]`` is the state after ``i`` characters: the last piece of their best segmentation, its forward
        score, and the earliest possible start of a piece that extends beyond this position.
        """
        path, previous = [("", 0.0, 0)], ""
        best_step = self._lattice.best_step
        prefixes = self._prefixes.numbers
        for word in words:
            prefix_len = 0
            for char, previous_char in zip(word, previous):
                if char != previous_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            min_start = path[prefix_len][2]
            for end in range(prefix_len + 1, len(word) + 1):
                while min_start < end - 1 and word[min_start:end] not in prefixes:
                    min_start += 1
                path.append(best_step(path, word, min_start, end))
            previous = word
            yield self._backtrack(path)

    def _backtrack(self, path: list[tuple]) -> bytes:
        ids, end = [], len(path) - 1
        while end:
            piece = path[end][0]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return b"".join(ids[::-1])


class _PrefixAutomaton:
    """Automaton with one state per piece prefix. State 0 is the empty prefix or a character that starts no piece.

    The *state* of a text is its longest suffix that is a piece prefix, which determines all pieces ending there.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self.texts = [
            "",
            *dict.fromkeys(
                piece[:end] for piece in scores for end in range(1, len(piece) + 1)
            ),
        ]
        self.numbers = {text: state for state, text in enumerate(self.texts)}
        self.sizes = np.maximum(list(map(len, self.texts)), 1)
        self.after = batches.PairCache(self._state_after)
        self._long_pieces = {
            piece: self.numbers[piece] for piece in scores if len(piece) > 1
        }

    @cached_property
    def longest(self) -> np.ndarray:
        """For each prefix, the state of its longest suffix that is a multi-character piece, or zero if none."""
        return np.array([self._ending(text, self._long_pieces) for text in self.texts])

    @cached_property
    def shorter(self) -> np.ndarray:
        """Like :attr:`longest`, but restricted to proper suffixes."""
        return np.array(
            [self._ending(text[1:], self._long_pieces) for text in self.texts]
        )

    def _state_after(self, state: int, code_point: int) -> int:
        return self._ending(self.texts[state] + chr(code_point), self.numbers)

    @staticmethod
    def _ending(text: str, state_by_text: dict[str, int]) -> int:
        while text and text not in state_by_text:
            text = text[1:]
        return state_by_text.get(text, 0)


class _UnigramLattice:
    def __init__(self, scores: dict[str, float], prefixes: _PrefixAutomaton) -> None:
        self._scores = scores
        self._unknown = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._prefixes = prefixes
        self._prefix_scores = np.array(
            [scores.get(text, self._unknown) for text in prefixes.texts]
        )

    def best_steps(
        self,
        last_pieces: np.ndarray,
        path_scores: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
        characters: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized :meth:`best_step`: return the piece and score at each end, given its state and last character."""
        prefixes = self._prefixes
        best_pieces = characters.copy()
        best_scores = np.full(len(ends), -math.inf)
        nodes = np.arange(len(ends))
        pieces = prefixes.longest[states]
        while len(active := np.flatnonzero(pieces)):
            nodes, pieces = nodes[active], pieces[active]
            scores = (
                path_scores[ends[nodes] - prefixes.sizes[pieces]]
                + self._prefix_scores[pieces]
            )
            improved = np.flatnonzero(scores > best_scores[nodes])
            best_pieces[nodes[improved]], best_scores[nodes[improved]] = (
                pieces[improved],
                scores[improved],
            )
            pieces = prefixes.shorter[pieces]
        char_scores = path_scores[ends - 1] + self._prefix_scores[characters]
        return np.where(char_scores > best_scores, characters, best_pieces), np.maximum(
            char_scores, best_scores
        )

    def best_step(
        self, path: list[tuple], word: str, min_start: int, end: int
    ) -> tuple:
        best_piece, best_score = "", -math.inf
        for start in range(min_start, end):
            piece = word[start:end]
            score = path[start][1] + self._scores.get(
                piece, self._unknown if start == end - 1 else -math.inf
            )
            if score > best_score:
                best_piece, best_score = piece, score
        return best_piece, best_score, min_start


class _MergeLattice:
    def __init__(self, scores: dict[str, float], prefixes: _PrefixAutomaton) -> None:
        self._scores = scores
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._allowed: dict[tuple[str, str], bool] = {}
        self._prefixes, texts = prefixes, prefixes.texts
        self._are_allowed = batches.PairCache(
            lambda left, right: self._may_follow(texts[left], texts[right])
        )

    def best_steps(
        self,
        last_pieces: np.ndarray,
        path_scores: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
        characters: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized :meth:`best_step`: return the piece and score at each end, given its state and last character."""
        prefixes = self._prefixes
        best_pieces = characters.copy()
        nodes = np.arange(len(ends))
        pieces = prefixes.longest[states]
        while len(active := np.flatnonzero(pieces)):
            nodes, pieces = nodes[active], pieces[active]
            allowed = np.flatnonzero(
                self._are_allowed(
                    last_pieces[ends[nodes] - prefixes.sizes[pieces]], pieces
                )
            )
            best_pieces[nodes[allowed]] = pieces[allowed]
            pieces = prefixes.shorter[pieces]
            pieces[allowed] = 0
        return best_pieces, np.zeros(len(ends))

    def best_step(
        self, path: list[tuple], word: str, min_start: int, end: int
    ) -> tuple:
        """Find the unique valid last piece of a prefix, falling back to its last character if no longer one fits."""
        for start in range(min_start, end - 1):
            piece = word[start:end]
            if piece in self._scores:
                pair = path[start][0], piece
                allowed = self._allowed.get(pair)
                if allowed is None:
                    if len(self._allowed) >= _PAIR_CACHE_SIZE:
                        self._allowed.clear()
                    allowed = self._allowed[pair] = self._may_follow(*pair)
                if allowed:
                    return piece, 0.0, min_start
        return word[end - 1], 0.0, min_start

    def _may_follow(self, left: str, right: str) -> bool:
        """Return whether BPE builds both pieces without a merge across their boundary ever taking priority."""
        right_steps = self._history(right)
        if right_steps[-1][0] != right or not left:
            return right_steps[-1][0] == right
        left_steps = iter(self._history(left))
        right_steps = iter(right_steps)
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_symbol, left_score = next(left_steps)
            else:
                right_symbol, _, right_score = next(right_steps)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge score at each step of merging a piece's characters."""
        if piece not in self._histories:
            symbols, history = list(piece), []
            while not history or history[-1][2] > -math.inf:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                best_score = max(scores, default=-math.inf)
                history.append((symbols[0], symbols[-1], best_score))
                merge_idx = scores.index(best_score) if scores else 0
                symbols[merge_idx : merge_idx + 2] = [
                    "".join(symbols[merge_idx : merge_idx + 2])
                ]
            self._histories[piece] = history
        return self._histories[piece]


def _unpack_ids(ids: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(ids), "<i4")


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_split_table(pieces: list[str]) -> np.ndarray:
    """Flag the byte pairs that can be split: the second byte starts a character and no piece contains the pair."""
    can_split = np.arange(2**16) & 0xC0 != 0x80
    can_split[
        _byte_pairs(np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8))
    ] = False
    return can_split


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_UTF8_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _parse_model_and_piece_types(model_proto: bytes) -> tuple[int, list[int]]:
    """Parse the model type and piece types, which the SentencePiece API does not expose."""
    model_type, piece_types = _UNIGRAM, []
    for field_number, value in _fields(model_proto):
        if field_number == _PIECES:
            piece_types.append(dict(_fields(value)).get(_PIECE_TYPE, _NORMAL))
        elif field_number == _TRAINER:
            model_type = dict(_fields(value)).get(_MODEL_TYPE, model_type)
    return model_type, piece_types


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 0x80:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] & 0x7F, end
