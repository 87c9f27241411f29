"""Encode text columns to token ids and decode them, using a ``.json`` or ``.model`` vocabulary file.

The file is read on the driver and broadcast, so executors do not need a local copy. No BOS or EOS tokens are added,
and no truncation or padding is applied.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from stowline.llm import batches
from stowline.llm.corpus import TextFunction, map_texts_with_setup
from stowline.llm.json_tokenizers import JsonTokenizer, json_tokenizer
from stowline.llm.sentence_pieces import SentencePieceTokenizer

_TOKENIZER_LOADERS = {".json": json_tokenizer, ".model": SentencePieceTokenizer}
_IDS_PER_SLICE = 2**20

Tokenizer = JsonTokenizer | SentencePieceTokenizer


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer definition, broadcast for use in Spark tasks."""

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        path = Path(path)
        if path.suffix not in _TOKENIZER_LOADERS:
            raise ValueError(
                f"{path.name} is neither a .json tokenizer nor a SentencePiece .model"
            )
        self._reader = _TOKENIZER_LOADERS[path.suffix]
        self._definition = spark.sparkContext.broadcast(path.read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode each text to token ids, matching the reference library. Null and empty texts yield an empty array.

        Unigram scores are summed per word in double precision. When segmentations tie in the reference library's
        single precision, the one with the higher double-precision score is chosen.
        """

        def setup() -> TextFunction:
            encode = make_encoder(self.open())
            return lambda texts: _to_id_lists(*encode(texts))

        return map_texts_with_setup(text, setup, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of SentencePiece ids to text. A null array decodes to an empty string.

        Control ids produce no text, null and out-of-vocabulary ids decode as the unknown piece, and each invalid
        UTF-8 byte becomes U+FFFD. Normalised text survives a round trip, except that the word boundary marker
        U+2581 decodes to a space.
        """
        self._require_decoder()

        def decode_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = self.open()
            for id_lists in arrays:
                for row_slice in batches.slice_by_size(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy(),
                    _IDS_PER_SLICE,
                ):
                    yield tokenizer.decode(id_lists[row_slice])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of each text's ``ids`` and ``decoded`` text, using one Python worker instead of two."""
        self._require_decoder()

        def setup() -> TextFunction:
            tokenizer = self.open()
            encode = make_encoder(tokenizer)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = _to_id_lists(*encode(texts))
                return pa.StructArray.from_arrays(
                    [ids, tokenizer.decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return map_texts_with_setup(text, setup, "ids array<int>, decoded string")

    def open(self) -> Tokenizer:
        """Build the tokenizer. Call once per task; each worker caches its last SentencePiece model across tasks."""
        return (
            _load_cached_model
            if self._reader is SentencePieceTokenizer
            else self._reader
        )(self._definition.value)

    def _require_decoder(self) -> None:
        if self._reader is not SentencePieceTokenizer:
            raise ValueError("only SentencePiece models can decode")


def make_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a per-task encoder that maps texts to a flat array of token ids and each text's offset into it."""
    piece_ids = (
        tokenizer.segment
        if isinstance(tokenizer, SentencePieceTokenizer)
        else batches.WordCache(tokenizer.piece_ids)
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens = tokenizer.pre_tokens(texts)
        packed_ids = pa.array(piece_ids(pre_tokens.distinct), pa.large_binary())
        data, offsets = batches.gather_bytes(
            packed_ids, pre_tokens.codes, pre_tokens.offsets
        )
        return data.view("<u4"), offsets // 4

    return encode


@lru_cache(maxsize=1)
def _load_cached_model(definition: bytes) -> SentencePieceTokenizer:
    return SentencePieceTokenizer(definition)


def _to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.view("<i4"))
