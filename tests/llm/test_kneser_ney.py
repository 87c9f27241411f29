"""Test the Kneser-Ney language model against a dictionary-based implementation of the textbook recursion."""

import math
import pickle
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.fs
import pytest

from stowline.llm import queries
from stowline.llm.hash_arrays import ShardedHashTable
from stowline.llm.kneser_ney import FALLBACK_DISCOUNTS, fit_language_model
from stowline.sources import storage
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, split_words
from tests.support import read_snapshot_rows

START, END = object(), object()


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in ngram_counts.elements())
        self.followers = defaultdict(Counter)
        self.discounts = {}
        self.sums = {}
        for size in range(order, 0, -1):
            count_of_counts = Counter(ngram_counts.values())
            self.discounts[size] = (0, *FALLBACK_DISCOUNTS)
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[size] = (0, *estimates)
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)
        for context, word_counts in self.followers.items():
            self.sums[context] = word_counts.total(), sum(
                self.discounts[len(context) + 1][min(n, 3)]
                for n in word_counts.values()
            )

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, word, context):
        lower_order_prob = (
            self.probability(word, context[1:])
            if context
            else 1 / (len(self.words) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context][word],
            self.sums[context],
        )
        return (
            count
            - self.discounts[len(context) + 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        denominator = self.words.total() + len(self.words) + 1
        unigram_score = sum(math.log10((count + 1) / denominator) for count in counts)
        score = sum(
            math.log10(self.probability(ngram[-1], ngram[:-1]))
            for ngram in self.grams(text)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(counts)),
        )


def test_reference_model_probabilities_sum_to_one_per_context():
    model = ReferenceModel([prose(seed, 300) for seed in range(9)], 3)
    for context in [
        (START, START),
        (START, "ka"),
        ("ka", "lo"),
        ("unseen", "lo"),
        ("lo", "unseen"),
    ]:
        assert sum(
            model.probability(word, context) for word in [*model.words, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "training"),
    [
        (1, EDGE_CASE_ROWS),
        (2, EDGE_CASE_ROWS[:-8]),
        (4, EDGE_CASE_ROWS),
        (3, []),
        (3, [(1, None)]),
    ],
    ids=["unigrams", "bigrams", "four", "nothing", "null"],
)
def test_scores_match_reference_on_edge_cases(spark, order, training):
    model = fit_language_model(documents(spark, training), order)
    reference = ReferenceModel([t for _, t in training], order)
    scored = documents(
        spark, [*EDGE_CASE_ROWS, (90, prose(9, 500) + " never seen")]
    ).select("text", model.score("text"))
    for text, scores in scored.collect():
        assert tuple(scores) == pytest.approx(reference.scores(text), rel=1e-9)


@pytest.mark.parametrize("shards", [1, 13])
def test_scores_are_independent_of_shard_count(spark, shards):
    texts = [prose(seed, 200) for seed in range(5)]
    docs = documents(spark, list(enumerate(texts)))
    reference = ReferenceModel(texts, 3)
    model = fit_language_model(docs, shards=shards)
    assert {table.shards for table in (model.vocabulary, *model.tables)} == {shards}
    for text, scores in docs.select("text", model.score("text")).collect():
        assert tuple(scores) == pytest.approx(reference.scores(text), rel=1e-9)


def test_sample_scores_match_reference_and_beat_unigram_baseline_on_held_out_documents(
    spark, sample_snapshot
):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_snapshot_rows(sample_snapshot, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = queries.language_model_scores(spark, sample_snapshot).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {reference.words.total()}
    for row in rows:
        scores = (row.n_tokens, row.n_known, row.base_score, row.score, row.perplexity)
        assert scores == pytest.approx(reference.scores(texts[row.doc_id]), rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("whole_keys", [False, True])
def test_sharded_hash_table_lookup_returns_stored_values(tmp_path, whole_keys):
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**64, 60_000, np.uint64))
    table = ShardedHashTable(
        pyarrow.fs.LocalFileSystem(), str(tmp_path / "table"), 3, 2, whole_keys
    )
    is_stored = (hashes % 7 > 0) & (table.shard_of(hashes) < 2)
    rows = (
        np.column_stack([hashes % 5 + 1, hashes >> 20]).astype(np.int64)
        * is_stored[:, None]
    )
    for shard in (0, 1, 2, 1):
        in_shard = is_stored & (table.shard_of(hashes) == shard)
        table.write_shard(shard, hashes[in_shard], rows[in_shard].T)
    shard_cache = {}
    assert (table.look_up(hashes, shard_cache) == rows).all()
    assert not shard_cache[0].keys.flags.owndata


def test_executors_fetch_model_from_unmounted_storage(spark, tmp_path, monkeypatch):
    filesystem = pyarrow.fs.SubTreeFileSystem(
        str(tmp_path), pyarrow.fs.LocalFileSystem()
    )
    monkeypatch.setattr(
        storage, "for_tasks", lambda _, path: (filesystem, path.rpartition("/")[2])
    )
    docs = documents(spark, [(1, "a b a")])
    model = pickle.loads(pickle.dumps(fit_language_model(docs, 2, str(tmp_path))))
    assert tuple(docs.select(model.score("text")).first()[0]) == pytest.approx(
        ReferenceModel(["a b a"], 2).scores("a b a")
    )
