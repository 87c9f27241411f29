"""Test tokenization and token counts against the `tokenizers` and `sentencepiece` reference libraries."""

import random
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import batches, queries
from stowline.llm.json_tokenizers import json_tokenizer
from stowline.llm.sentence_pieces import SentencePieceTokenizer
from stowline.llm.token_counts import count_pieces, count_tokens
from stowline.llm.tokens import Vocabulary, get_tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import bag, frame, read_snapshot_rows

TOKENIZER_FILES = [queries.BYTE_BPE, "word_bpe_49k.json", queries.SENTENCEPIECE_MODEL]
CHARACTERS = "'' \n\t\r\x1c\x85\xa0\u2003\u3000stdmA7é½語🌱▁!.\u0301\x00"
FRAGMENTS = st.sampled_from(
    [*CHARACTERS, "re", "ve", "ll", "  ", "the", "<|endoftext|>"]
)
TEXT_LISTS = st.lists(
    st.lists(FRAGMENTS, max_size=30).map("".join) | st.text(), min_size=1, max_size=6
)


@cache
def library_encoder(name):
    path = str(get_tokenizer_path(name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def own_tokenizer(name):
    return (SentencePieceTokenizer if name.endswith(".model") else json_tokenizer)(
        get_tokenizer_path(name).read_bytes()
    )


def encode(tokenizer, texts):
    pre_tokens = tokenizer.pre_tokens(pa.array(texts))
    piece_ids = list(tokenizer.piece_ids(batches.as_bytes(pre_tokens.distinct)))
    codes_per_text = np.split(pre_tokens.codes, pre_tokens.offsets[1:-1])
    return [
        np.frombuffer(b"".join(piece_ids[code] for code in codes), "<u4").tolist()
        for codes in codes_per_text
    ]


def build_unigram_model(scores):
    """Serialize a SentencePiece unigram model by hand, with no byte fallback and default whitespace handling."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(*entry, 1) for entry in scores.items()),
    ]
    return b"".join(pieces) + encode_field(3, encode_field(1, b"identity"))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=TEXT_LISTS)
def test_token_ids_match_library(name, texts):
    assert encode(own_tokenizer(name), texts) == [
        library_encoder(name)(text) for text in texts
    ]


def test_long_runs_of_tied_merges_match_library():
    texts = [
        pattern * repeats + "a"
        for pattern in (" ", "a", "ab", "-", "=")
        for repeats in (*range(40), 1000)
    ]
    name = queries.SENTENCEPIECE_MODEL
    assert encode(own_tokenizer(name), texts) == library_encoder(name)(texts)


def test_unigram_model_selects_most_probable_segmentation():
    rng = random.Random(2)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abé", k=rng.randint(1, 4)))
        for _ in range(80)
    }
    model_proto = build_unigram_model(
        {
            piece: -rng.randrange(2**9, 2**13) / 2**10
            for piece in sorted(pieces | {*"▁abé"})
        }
    )
    texts = ["".join(rng.choices("aabbé  xж", k=rng.randrange(20))) for _ in range(500)]
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    tokenizer = SentencePieceTokenizer(model_proto)
    assert encode(tokenizer, texts) == reference.encode(texts)
    assert tokenizer.decode(pa.array(reference.encode(texts))).to_pylist() == list(
        map(reference.decode, reference.encode(texts))
    )


def test_common_prefix_is_searched_once(monkeypatch):
    model = own_tokenizer(queries.SENTENCEPIECE_MODEL)
    searched_prefixes = []
    original_best_step = model._lattice.best_step
    monkeypatch.setattr(
        model._lattice,
        "best_step",
        lambda *args: searched_prefixes.append(args[1][: args[3]])
        or original_best_step(*args),
    )
    words = [" walking", " wall", " walked", " walk"]
    list(model.piece_ids([word.encode() for word in words]))
    assert sorted(searched_prefixes) == sorted(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_large_batch_search_is_vectorized_and_visits_each_prefix_once(monkeypatch):
    model = own_tokenizer(queries.SENTENCEPIECE_MODEL)
    batch_sizes = []
    monkeypatch.setattr(
        model._lattice,
        "best_step",
        lambda *args: pytest.fail("a step was taken by itself"),
    )
    words = [
        f" {first}{second}ing"
        for first in "bcdfghlmnprst"
        for second in ("a", "e", "i", "o", "u", "y")
    ]
    expected = library_encoder(queries.SENTENCEPIECE_MODEL)(
        [word[1:] for word in words]
    )
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for ids in model.piece_ids(list(map(str.encode, words)))
    ] == expected

    original_best_steps = model._lattice.best_steps
    monkeypatch.setattr(
        model._lattice,
        "best_steps",
        lambda *args: batch_sizes.append(len(args[2])) or original_best_steps(*args),
    )
    model.segment(pa.array(words))
    assert batch_sizes == [len({word[:end] for word in words}) for end in range(1, 7)]


def test_token_ids_match_library_on_large_edge_case_batch():
    rng = random.Random(3)
    name = queries.SENTENCEPIECE_MODEL
    fragments = [
        *CHARACTERS,
        *"abeinorж=-",
        "the",
        "ing",
        "tion",
        "    ",
        "ст",
        "\u0800",
        "\U00010000",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ] + ["ab" * 3000]
    assert encode(own_tokenizer(name), texts) == library_encoder(name)(texts)


def test_pair_cache_handles_slot_collisions():
    pair_cache = batches.PairCache(
        lambda first, second: 10 * first + second, slot_bits=7
    )
    rng = np.random.default_rng(1)
    for left_ids, right_ids in rng.integers(10, size=(200, 2, 10)):
        assert (
            pair_cache(left_ids, right_ids).tolist()
            == (10 * left_ids + right_ids).tolist()
        )


def test_encode_decode_round_trip_on_edge_cases(spark):
    vocabulary = Vocabulary(spark, get_tokenizer_path(queries.SENTENCEPIECE_MODEL))
    encoded = documents(spark, EDGE_CASE_ROWS).withColumn(
        "ids", vocabulary.encode("text")
    )
    for text, ids, decoded in encoded.select(
        "text", "ids", vocabulary.decode("ids")
    ).collect():
        assert (ids, decoded) == (
            library_encoder(queries.SENTENCEPIECE_MODEL)(text or ""),
            text or "",
        )
    assert (
        documents(spark, [])
        .select(vocabulary.decode(vocabulary.encode("text")))
        .collect()
        == []
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    vocabulary = Vocabulary(spark, get_tokenizer_path(queries.SENTENCEPIECE_MODEL))
    id_arrays = [
        None,
        [],
        [1, 2],
        [3 + 0xE2, 3 + 0x82],
        [3 + ord("A"), None, -4, 10**6],
    ]
    decoded = frame(spark, zip(id_arrays), "ids array<int>").select(
        vocabulary.decode("ids")
    )
    assert [text for (text,) in decoded.collect()] == [
        "",
        "",
        "",
        "\ufffd" * 2,
        "A" + " ⁇ " * 3,
    ]


def test_sentencepiece_ids_match_library_on_sample(spark, sample_snapshot):
    rows = queries.sentence_piece_round_trip(spark, sample_snapshot).collect()
    encoder = library_encoder(queries.SENTENCEPIECE_MODEL)
    expected = {
        doc["doc_id"]: encoder(doc["text"] or "")
        for doc in read_snapshot_rows(sample_snapshot, "documents")
    }
    assert {row.doc_id: row.ids for row in rows} == expected and all(
        row.round_trip for row in rows
    )


@pytest.mark.parametrize(
    ("name", "max_broadcast"),
    [*zip(TOKENIZER_FILES, (0, 20, 10**6)), (queries.BYTE_BPE, 20)],
)
def test_per_row_token_counts_match_library_on_edge_cases(spark, name, max_broadcast):
    vocabulary = Vocabulary(spark, get_tokenizer_path(name))
    counts = count_tokens(
        documents(spark, EDGE_CASE_ROWS), vocabulary, max_broadcast=max_broadcast
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    encoder = library_encoder(name)
    assert bag(counts) == bag(
        [(doc_id, len(text.encode()), len(encoder(text))) for doc_id, text in texts]
    )


def test_pieces_are_counted_once_per_distinct_pre_token(spark):
    vocabulary = Vocabulary(spark, get_tokenizer_path(queries.BYTE_BPE))
    docs = documents(spark, [(doc_id, "to be to be") for doc_id in range(9)])
    assert bag(count_pieces(docs, vocabulary)) == bag(
        [(b"to", 9, 1), (b" to", 9, 1), (b" be", 18, 1)]
    )
    assert bag(count_tokens(documents(spark, [(1, None)]), vocabulary)) == bag(
        [(1, 0, 0)]
    )


def test_token_counts_match_library_on_sample(spark, sample_snapshot):
    expected = []
    for doc in read_snapshot_rows(sample_snapshot, "documents"):
        num_tokens = len(library_encoder(queries.BYTE_BPE)(doc["text"] or ""))
        expected.append(
            (
                doc["doc_id"],
                len((doc["text"] or "").encode()),
                num_tokens,
                num_tokens > 512,
            )
        )
    assert bag(queries.token_counts(spark, sample_snapshot)) == bag(expected)
