"""Text scoring with an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z, and appending one end token.
"""

from __future__ import annotations

import math
import posixpath
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from stowline.llm import batches, ngram_counts
from stowline.llm.corpus import map_texts_with_setup, sanitize_text
from stowline.llm.hash_arrays import ShardedHashTable
from stowline.llm.ngram_counts import CONTEXT_WIDTH, END, START, WORD_WIDTH, CountStats
from stowline.scratch import get_shared_folder
from stowline.session import (
    default_settings,
    get_shuffle_partitions,
    generate_unique_name,
)
from stowline.sources import storage

# Standard discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TOKENS_PER_SHARD = 1_000_000
# Without this, Spark keeps the shuffle files of a finished counting job until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Table locations and summary statistics of a fitted model. It can be pickled for later runs."""

    folder: str
    vocabulary: ShardedHashTable
    tables: list[ShardedHashTable]
    tallies: list[CountStats]
    train_texts: int
    train_tokens: int
    distinct_tokens: int

    def score(self, text: Column | str) -> Column:
        """Return a struct column with each text's total log10 probability as ``score``, and its ``perplexity``.

        ``n_tokens`` counts the text's tokens and ``n_known`` those seen in training. ``base_score`` is a unigram
        baseline with add-one smoothing. Null or empty text is scored as just the end token. Out-of-vocabulary words
        map to a single unknown token, so scores are finite. Scores are 0 if the training corpus was empty.
        """
        _distribute_tables(self.folder, self.vocabulary, *self.tables)
        return map_texts_with_setup(
            text, lambda: partial(self._score, defaultdict(dict)), _SCORE_SCHEMA
        )

    def _score(self, shard_caches: dict[int, dict], texts: pa.Array) -> pa.Array:
        sentences = ngram_counts.encode_sentences(
            texts, len(self.tables), self.vocabulary, shard_caches[0]
        )
        is_token = sentences.ids != START
        lengths = sentences.tokens_per_text
        counts = np.where(sentences.ids == END, self.train_texts, sentences.counts)[
            is_token
        ]
        sum_by_text = partial(
            np.add.reduceat, indices=batches.sizes_to_offsets(lengths)[:-1]
        )
        scores = sum_by_text(
            np.log10(self._probabilities(sentences, shard_caches)[is_token])
        )
        fields = {
            "n_tokens": lengths,
            "n_known": sum_by_text(np.sign(counts)),
            "base_score": sum_by_text(
                np.log10((counts + 1) / (self.train_tokens + self.distinct_tokens + 1))
            ),
            "score": scores,
            "perplexity": 10 ** (-scores / lengths),
        }
        return pa.record_batch(fields).to_struct_array()

    def _probabilities(
        self, sentences: ngram_counts.EncodedSentences, shard_caches: dict[int, dict]
    ) -> np.ndarray:
        """Interpolate each order in turn, starting from uniform. Each n-gram is the context for the next position."""
        probabilities = np.full(len(sentences.ids), 1 / (self.distinct_tokens + 1))
        unigrams = self.tallies[0]
        totals, successor_counts = unigrams.total, (
            unigrams.ones,
            unigrams.twos,
            unigrams.distinct - unigrams.ones - unigrams.twos,
        )
        for order, (table, stats) in enumerate(zip(self.tables, self.tallies), 1):
            counts, *context_stats = table.look_up(
                batches.hash_rows(sentences.ngrams(order)), shard_caches[order]
            ).T
            order_discounts = discounts(stats)
            discounted_counts = counts - np.array([0, *order_discounts]).take(
                counts, mode="clip"
            )
            backoff_mass = sum(
                discount * count
                for discount, count in zip(order_discounts, successor_counts)
            )
            np.divide(
                discounted_counts + backoff_mass * probabilities,
                totals,
                out=probabilities,
                where=totals > 0,
            )
            if context_stats:
                totals, *successor_counts = (
                    np.roll(column, 1) for column in context_stats
                )
        return probabilities


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    *,
    shards: int | None = None,
) -> LanguageModel:
    """Count all n-grams in the ``text`` column and write the model to a new subfolder of ``folder``.

    ``folder`` defaults to the shared folder. Tasks write to it directly, so PyArrow must support its file system.
    Null texts are treated as empty, rows are not deduplicated, and other columns are ignored.

    The number of ``shards`` per table does not affect scores. The default of one per million tokens suits small
    executors. Every batch of texts reads every shard, so for a large corpus use as few as task memory allows.
    """
    if order < 1 or (shards is not None and shards < 1):
        raise ValueError("the order and the number of shards must be at least 1")
    spark = docs.sparkSession
    name = generate_unique_name("ngrams")
    folder = storage.qualify_path(spark, f"{folder or get_shared_folder(spark)}/{name}")
    fs, root = storage.for_tasks(spark, folder)
    texts_df = docs.select(sanitize_text().alias("text"))
    vocab_shards = shards or get_shuffle_partitions(spark)
    vocabulary = ShardedHashTable(
        fs, f"{root}/{name}_words", vocab_shards, WORD_WIDTH, whole_keys=True
    )
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        word_stats, num_texts = ngram_counts.count_words(texts_df, vocabulary)
    _distribute_tables(folder, vocabulary)

    shards = shards or max(
        spark.sparkContext.defaultParallelism,
        math.ceil((word_stats.total + num_texts) / _TOKENS_PER_SHARD),
    )
    widths = [CONTEXT_WIDTH] * (order - 1) + [1]
    tables = [
        ShardedHashTable(fs, f"{root}/{name}_order_{n}", shards, width)
        for n, width in enumerate(widths, 1)
    ]
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        ngram_stats = ngram_counts.count_ngrams(texts_df, vocabulary, tables)
    return LanguageModel(
        folder,
        vocabulary,
        tables,
        ngram_stats,
        num_texts,
        word_stats.total + num_texts,
        word_stats.distinct + (num_texts > 0),
    )


def discounts(stats: CountStats) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    count_of_counts = (stats.ones, stats.twos, stats.threes, stats.fours)
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = stats.ones / (stats.ones + 2 * stats.twos)
    estimates = tuple(
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _distribute_tables(folder: str, *tables: ShardedHashTable) -> None:
    """Distribute tables that are not locally mounted to all executors, including those added later."""
    for table in tables:
        if not table.is_mounted:
            SparkSession.active().sparkContext.addFile(
                f"{folder}/{posixpath.basename(table.folder)}", recursive=True
            )
