"""Compression-based toxicity scoring: toxic text compresses better with a dictionary trained on toxic text.

Two zstandard dictionaries are trained, one on toxic and one on ordinary (non-toxic) text. A window's *saving* is its
compressed size in bytes with the ordinary dictionary minus its size with the toxic one. Each window is a single word,
because in longer windows the surrounding words dilute the signal from an isolated insult. Logistic regression maps
the rate of windows in a passage that reach each saving threshold to a calibrated probability. The dictionaries are
trained on a bounded sample, while calibration uses all labels.

Labels are document-level, and most words in a toxic document are harmless. To avoid wasting dictionary capacity on
those, the toxic dictionary is trained on the windows that discriminate between toxic and ordinary documents.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    least,
    left,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from stowline.llm import batches
from stowline.llm.corpus import (
    TextFunction,
    bounded_sample,
    select_keyed_texts,
    map_texts_with_setup,
)
from stowline.llm.sieve import prefilter_by_id
from stowline.operators.joins import join_on
from stowline.scratch import materialize_as_parquet

SAVING_THRESHOLDS = (1, 2, 3, 4, 6, 8, 12)
_PASSAGE_WINDOWS = 1000
# Smoothing term added to the passage length so that a chance hit does not dominate a short passage.
_PRIOR_WINDOWS = 20
_DICTIONARY_BYTES = 2**16
# Shape of the dictionary training set: (number of samples, windows per sample).
_TRAINING_WINDOWS = (8192, 8)
_MAX_TRAINING_WINDOW_BYTES = 256
# Zstandard stores very short inputs uncompressed. Compressible padding makes it use the dictionary.
_PADDING = bytes(32)
_STEM_LENGTHS = range(3, 11)
_MIN_ODDS_RATIO = 6
# Fraction of a document's words at which a stem is considered to fully explain the label.
_STEM_DENSITY_THRESHOLD = 0.002
# Features are non-increasing in the threshold, so levels 0 to 15 give at most 170,544 bins per label.
_MAX_LEVEL = 15
_RIDGE = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionDictionaries:
    """The two trained zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def saving_function(self) -> Callable[[list[bytes]], list[int]]:
        """Return a function that computes the compression saving of each word, in bytes."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)

        def compute_savings(words: list[bytes]) -> list[int]:
            padded_windows = (_window(word) + _PADDING for word in words)
            return [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in padded_windows
            ]

        return compute_savings

    def evidence(self, text: Column | str) -> Column:
        """Compute one feature per saving threshold for each text.

        Each is the square root of the percentage of windows that reach the threshold, maximised over passages.
        """

        def setup() -> TextFunction:
            savings_cache = batches.WordCache(self.saving_function())
            return lambda texts: _compute_passage_features(
                batches.extract_letter_words(texts), savings_cache
            )

        return map_texts_with_setup(text, setup, "array<double>")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. If training lacked either class, it has no dictionaries and always scores 0."""

    dictionaries: CompressionDictionaries | None = None
    bias: float = 0.0
    weights: tuple[float, ...] = ()

    def score(self, text: Column | str) -> Column:
        """Return the probability that each whole text is toxic. Null and wordless texts score as having no hits."""
        if self.dictionaries is None:
            return lit(0.0)
        features = self.dictionaries.evidence(text)
        logit = sum(
            (weight * features[i] for i, weight in enumerate(self.weights)),
            lit(self.bias),
        )
        return 1 / (1 + exp(-logit))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows_per_label: int = 20_000,
    max_sample_bytes: int = 24 * 2**20,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents that have a ``toxic`` label (0 or 1), joined on ``doc_id``.

    The dictionaries are trained on a sample of distinct, untruncated texts within both limits. ``max_rows_per_label``
    also caps the number of broadcast labels. Scores are calibrated on all distinct labelled texts, so they reflect
    the true base rate of toxicity. Rows with a null id, label or text are skipped, and a document with conflicting
    labels counts as toxic. Other columns are ignored.
    """
    labels_by_id = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("label"))
        .dropna()
    )
    matched_labels = materialize_as_parquet(
        join_on(labels_by_id, docs.select("doc_id").distinct(), ["doc_id"], "semi")
    )
    texts = select_keyed_texts(docs).where(col("text") != "")
    examples = texts.join(
        broadcast(_downsample_labels(matched_labels, max_rows_per_label)), "doc_id"
    )
    dictionaries = _train_dictionaries(bounded_sample(examples, max_sample_bytes))
    if dictionaries is None:
        return ToxicityModel()
    bias, *weights = _fit_nonnegative_logistic(
        *_bin_features(texts, matched_labels, dictionaries)
    ).tolist()
    return ToxicityModel(dictionaries, bias, tuple(weights))


def _bin_features(
    texts: DataFrame, labels: DataFrame, dictionaries: CompressionDictionaries
) -> list[np.ndarray]:
    """Bin all distinct labelled texts by label and features, and return each bin's mean features, label and size."""
    features = (
        dictionaries.evidence("text").cast("array<decimal(8,6)>").alias("evidence")
    )
    doc_features = prefilter_by_id(texts, labels).maybe_listed.select(
        "doc_id", "text_key", features
    )
    examples = join_on(doc_features, labels, ["doc_id"]).drop("doc_id").distinct()
    bin_key = transform("evidence", lambda value: ceil(sqrt(value / 10) * _MAX_LEVEL))
    # Decimal sums are exact, so the means do not depend on partitioning.
    means = array(
        *(avg(col("evidence")[i]).cast("double") for i in range(len(SAVING_THRESHOLDS)))
    )
    bins = examples.groupBy("label", bin_key.alias("cell")).agg(
        means.alias("means"), count("*").alias("size")
    )
    return [
        np.array(column)
        for column in zip(*sorted(bins.select("means", "label", "size").collect()))
    ]


def _downsample_labels(labels: DataFrame, max_rows_per_label: int) -> DataFrame:
    """Downsample each class before the labels are joined to the documents, to avoid shuffling text."""
    toxic, ordinary = (
        labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows_per_label)
        for label in (True, False)
    )
    return materialize_as_parquet(toxic.union(ordinary))


def _train_dictionaries(sample: DataFrame) -> CompressionDictionaries | None:
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]+"), 0).alias("words")
    texts = sample.select("label", xxhash64("text").alias("text"), words)
    doc_words = texts.select(
        "label", "text", size("words").alias("size"), explode("words").alias("word")
    )
    doc_words = materialize_as_parquet(
        doc_words.groupBy("word", "label", "text").agg(
            (count("*") / F.max("size")).alias("density")
        )
    )
    doc_freqs = doc_words.groupBy("word").agg(
        count_if("label").alias("toxic"), count_if(~col("label")).alias("ordinary")
    )

    table = doc_freqs.toArrow().sort_by("word")
    vocabulary = np.array(batches.as_bytes(table["word"].combine_chunks()), object)
    toxic_counts = table["toxic"].to_numpy()
    ordinary_counts = table["ordinary"].to_numpy()
    if not toxic_counts.any() or not ordinary_counts.any():
        return None
    stems = tuple(
        map(
            str.encode,
            _select_discriminative_stems(
                doc_words, doc_freqs, float(toxic_counts.sum() / ordinary_counts.sum())
            ),
        )
    )
    toxic_weights = (
        toxic_counts
        * np.array([(word + b" ").startswith(stems) for word in vocabulary])
        if stems
        else toxic_counts
    )
    initial = CompressionDictionaries(
        _train_dictionary(vocabulary, toxic_weights),
        _train_dictionary(vocabulary, ordinary_counts),
    )

    # Hard negative mining: retrain the ordinary dictionary with half of its weight on false-positive words.
    false_positives = (
        ordinary_counts
        * (np.array(initial.saving_function()(vocabulary)) > 0)
        * (toxic_weights <= ordinary_counts)
    )
    return CompressionDictionaries(
        initial.toxic,
        _train_dictionary(
            vocabulary,
            ordinary_counts / ordinary_counts.sum()
            + false_positives / max(false_positives.sum(), 1),
        ),
    )


def _select_discriminative_stems(
    doc_words: DataFrame, doc_freqs: DataFrame, prior_odds: float
) -> list[str]:
    """Greedily select word prefixes that are rare in ordinary texts, ranked by their coverage of toxic texts.

    A text is downweighted for each selected stem that covers it, which excludes words that are frequent only
    because of near-duplicate texts.
    """
    terminated_word = concat("word", lit(" "))
    stem = explode(
        array_distinct(array(*(left(terminated_word, lit(n)) for n in _STEM_LENGTHS)))
    ).alias("stem")
    toxic_count = F.sum("toxic")
    ordinary_count = F.sum("ordinary")
    stem_stats = (
        doc_freqs.select(stem, "toxic", "ordinary")
        .groupBy("stem")
        .agg(
            (
                (toxic_count > 1)
                & (toxic_count / (ordinary_count + 0.5) >= _MIN_ODDS_RATIO * prior_odds)
            ).alias("suspect"),
            (toxic_count / (toxic_count + ordinary_count + 1)).alias("precision"),
        )
    )
    hits = (
        doc_words.where("label")
        .select(stem, "text", "density")
        .join(stem_stats.where("suspect"), "stem")
    )
    strength = F.round(
        least(F.sum("density") / _STEM_DENSITY_THRESHOLD, lit(1))
        * F.max("precision") ** 2,
        6,
    )
    strengths = (
        hits.groupBy("stem", "text").agg(strength.alias("strength")).groupBy("stem")
    )
    strength_by_text = map_from_entries(
        sort_array(collect_list(struct("text", "strength")))
    )
    candidates = strengths.agg(
        strength_by_text, F.sum("strength").alias("total")
    ).where(col("total") >= 1)
    candidates, coverage = dict(candidates.drop("total").collect()), Counter()

    def marginal_gain(candidate: str) -> float:
        return sum(
            value / (1 + coverage[text_hash])
            for text_hash, value in candidates[candidate].items()
        )

    selected = ()
    heap = sorted((-marginal_gain(candidate), candidate) for candidate in candidates)
    while heap and heap[0][0] <= -1:
        neg_cached_gain, candidate = heapq.heappop(heap)
        if (current_gain := marginal_gain(candidate)) < -neg_cached_gain:
            heapq.heappush(heap, (-current_gain, candidate))
        elif not candidate.startswith(selected):
            selected += (candidate,)
            coverage.update(candidates[candidate].keys())
    return list(selected)


def _train_dictionary(words: np.ndarray, weights: np.ndarray) -> bytes:
    """Train a dictionary on a weighted sample of windows, keeping it small because long match offsets cost more."""
    sampled_words = np.random.default_rng(0).choice(
        words, _TRAINING_WINDOWS, p=weights / weights.sum()
    )
    dict_size = min(
        _DICTIONARY_BYTES,
        1024 + 3 * sum(len(_window(word)) for word in set(sampled_words.flat)),
    )
    samples = [
        b"".join(_window(word[:_MAX_TRAINING_WINDOW_BYTES]) for word in row)
        for row in sampled_words
    ]
    return zstandard.train_dictionary(dict_size, samples, k=64, d=8, level=9).as_bytes()


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=5,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress


def _window(word: bytes) -> bytes:
    """Join the word with its reverse, doubling its saving so that less is lost when sizes round to whole bytes."""
    return b"<%s|%s>" % (word, word[::-1])


def _compute_passage_features(
    words: batches.WordBatch, savings_cache: batches.WordCache
) -> pa.Array:
    """Compute features over all windows, splitting each text evenly into the fewest passages within the size limit."""
    savings = np.array(savings_cache(words.distinct), np.int64)[words.codes]
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(-(-word_counts // _PASSAGE_WINDOWS), 1)
    passage_offsets = batches.sizes_to_offsets(passage_counts)
    hit_idx = np.flatnonzero(savings >= min(SAVING_THRESHOLDS))
    text_idx = np.searchsorted(words.offsets, hit_idx, "right") - 1
    passage_idx = (
        passage_offsets[text_idx]
        + (hit_idx - words.offsets[text_idx])
        * passage_counts[text_idx]
        // word_counts[text_idx]
    )
    hit_counts = [
        np.bincount(passage_idx[savings[hit_idx] >= t], minlength=passage_offsets[-1])
        for t in SAVING_THRESHOLDS
    ]
    hit_rates = np.maximum.reduceat(hit_counts, passage_offsets[:-1], axis=1) / (
        word_counts / passage_counts + _PRIOR_WINDOWS
    )
    return pa.array(np.sqrt(100 * hit_rates).T.tolist(), pa.list_(pa.float64()))


def _fit_nonnegative_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, dropping features with negative weights so that extra hits never lower a score."""
    feature_mask = np.ones(features.shape[1])
    while (weights := _fit_logistic(features * feature_mask, labels, counts))[
        1:
    ].min() < 0:
        feature_mask[weights[1:].argmin()] = 0
    return weights


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the bias and weights with damped Newton steps, using ``counts`` as sample weights."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (counts * probs * (1 - probs)) @ design + _RIDGE * np.eye(
            len(weights)
        )
        weights -= (
            np.linalg.solve(
                hessian, design.T @ (counts * (probs - labels)) + _RIDGE * weights
            )
            / 2
        )
    return weights
