"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016).

A word seen in training is scored by its log frequency in each language. An out-of-vocabulary word gets the mean log
frequency of its longest known character n-grams. Words are lowercased runs of Unicode letters and marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stowline.llm import batches
from stowline.llm.corpus import bounded_sample, map_texts, slice_batches, sanitize_text

UNDETERMINED = "und"
_WHOLE_WORD = 0
# A feature unseen in a language gets a log10 frequency this far below a single occurrence in the largest language.
_UNSEEN_PENALTY = 1.0
_HAS_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    ``tables[n]`` holds n-grams and ``tables[0]`` holds words. Each has one entry per observed (feature, language)
    pair, sorted by hash, with the language index and the *gain*: log frequency relative to an unseen feature.
    """

    languages: list[str]
    tables: Broadcast

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with each text's most likely ``language`` and a confidence ``score`` from 0 to 1.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Ties go
        to the language that sorts first. Words made up entirely of unseen characters lower the score
        proportionally, so for an unknown script all languages tie with score 0.
        """
        return map_texts(text, self._identify, "language string, score double")

    def accepts(self, text: Column | str, min_score: float = 0.4) -> Column:
        """Check whether each text confidently matches a known language. An empty model only requires a letter."""
        if not self.languages:
            return sanitize_text(text).rlike(_HAS_LETTER)
        score = self.identify(text)["score"]
        return (score > 0) & (score >= min_score)

    def _identify(self, texts: pa.Array) -> pa.Array:
        predictions = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        if self.languages:
            words = batches.extract_letter_words(texts)
            text_indices = words.owners
            word_counts = np.maximum(np.diff(words.offsets), 1)
            gains = self._word_gains(words.distinct)
            total_gains = [
                np.bincount(text_indices, lang_gains[words.codes], len(texts))
                for lang_gains in gains
            ]
            coverage = (
                np.bincount(text_indices, gains.any(axis=0)[words.codes], len(texts))
                / word_counts
            )
            # Words in a text are strongly correlated, so divide the total by the square root of the word count.
            log_scores = np.array(total_gains) / np.sqrt(word_counts)
            has_letter = pc.match_substring_regex(texts, _HAS_LETTER).to_numpy(
                zero_copy_only=False
            )
            predictions = has_letter * (log_scores.argmax(axis=0) + 1)
            scores = (
                has_letter
                * coverage
                / (10 ** (log_scores - log_scores.max(axis=0))).sum(axis=0)
            )
        labels = pa.array([UNDETERMINED, *self.languages])
        return pa.record_batch(
            {"language": labels.take(predictions), "score": scores}
        ).to_struct_array()

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a matrix of gains with one row per language and one column per word."""
        gains = np.zeros((len(self.languages), len(words)), np.float32)
        unmatched = np.arange(len(words))
        tables = self.tables.value
        for ngram_size in (_WHOLE_WORD, *range(len(tables) - 1, 0, -1)):
            known_hashes, lang_ids, known_gains = tables[ngram_size]
            hashes, word_indices = _extract_features(words.take(unmatched), ngram_size)
            sort_indices = np.argsort(hashes)
            hashes = hashes[sort_indices]
            word_indices = word_indices[sort_indices]
            starts = np.searchsorted(known_hashes, hashes)
            match_counts = np.searchsorted(known_hashes, hashes, "right") - starts
            hits_per_word = np.bincount(
                word_indices[match_counts > 0], minlength=len(unmatched)
            )
            entries = batches.concat_ranges(starts, match_counts)
            word_indices = np.repeat(word_indices, match_counts)
            weighted_gains = (
                known_gains[entries] / hits_per_word[word_indices]
            ).astype(np.float32)
            np.add.at(
                gains.reshape(-1),
                lang_ids[entries].astype(np.int64) * len(words)
                + unmatched[word_indices],
                weighted_gains,
            )
            unmatched = unmatched[hits_per_word == 0]
        return gains


def fit_language_identifier(
    docs: DataFrame, *, max_sample_bytes: int = 24 * 2**20, longest_ngram: int = 5
) -> LanguageIdentifier:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring other columns and rows where either is null.

    The model is fitted on at most ``max_sample_bytes`` of distinct, untruncated texts, split evenly across languages.
    It keeps every word and n-gram in the sample, so this parameter also bounds the broadcast size.
    """

    def count_features(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(record_batches):
            for label in batch["label"].unique():
                words = batches.extract_letter_words(
                    batch["text"].filter(pc.equal(batch["label"], label))
                )
                frequencies = np.bincount(words.codes)
                for size in range(longest_ngram + 1):
                    hashes, word_indices = _extract_features(words.distinct, size)
                    hashes, codes = np.unique(hashes, return_inverse=True)
                    constants = {
                        "label": pa.repeat(label, len(hashes)),
                        "size": np.full(len(hashes), size, np.int8),
                    }
                    feature_counts = np.bincount(
                        codes, frequencies[word_indices]
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {**constants, "hash": hashes, "seen": feature_counts}
                    )

    labelled_df = docs.where(col("lang").isNotNull() & col("text").isNotNull())
    train_df = labelled_df.select(
        col("lang").cast("string").alias("label"), sanitize_text().alias("text")
    )
    partial_counts_df = bounded_sample(train_df, max_sample_bytes).mapInArrow(
        count_features, "label string, size byte, hash long, seen long"
    )
    counts = (
        partial_counts_df.groupBy("size", "hash", "label")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    languages = sorted(counts["label"].unique().to_pylist())
    tables = [
        _table(counts.filter(pc.field("size") == size), languages)
        for size in range(longest_ngram + 1)
    ]
    return LanguageIdentifier(
        languages, docs.sparkSession.sparkContext.broadcast(tables)
    )


def _table(
    counts: pa.Table, languages: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = counts.sort_by("hash")
    lang_ids = pc.index_in(counts["label"], pa.array(languages, pa.string())).to_numpy()
    feature_counts = counts["seen"].to_numpy()
    totals = np.bincount(lang_ids, feature_counts)
    gains = (
        np.log10(feature_counts / totals[lang_ids] * totals.max(initial=1))
        + _UNSEEN_PENALTY
    )
    return counts["hash"].to_numpy(), lang_ids, gains.astype(np.float32)


def _extract_features(
    words: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of whole words or their space-padded n-grams, and the source word index of each hash."""
    if ngram_size == _WHOLE_WORD:
        return batches.hash_words(words).view(np.int64), np.arange(len(words))
    # Don't pad unigrams: a lone space carries no information and would make every word match.
    padding = " " if ngram_size > 1 else ""
    padded = pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    code_points = batches.code_points(
        batches.flatten_bytes(padded)[0].tobytes().decode()
    )
    lengths = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(lengths - ngram_size + 1, 0)
    starts = batches.concat_ranges(batches.sizes_to_offsets(lengths)[:-1], counts)
    hashes = batches.hash_rows(
        [code_points[starts + offset] for offset in range(ngram_size)]
    )
    return hashes.view(np.int64), batches.owners(counts)
