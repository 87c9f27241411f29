"""Held-out accuracy tests for toxicity classification and language identification. Insults and languages are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from stowline.llm import queries
from stowline.llm.corpus import bounded_sample
from stowline.llm.language import fit_language_identifier
from stowline.llm.toxicity import fit_toxicity_model
from stowline.snapshot import read_table
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.support import bag, frame, read_snapshot_rows

INSULTS = ["grobnik", "zwurf", "plodzer", "snivvet"]
SYLLABLES = {
    "north": ("ka", "lo", "mi", "ten"),
    "south": ("zu", "pé", "qua", "vi"),
    "east": ("да", "ро", "ми", "же"),
}


def insulting(seed, words):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(INSULTS) if i % 30 == 3 else word
        for i, word in enumerate(prose(seed, words).split())
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (100 + seed, (insulting if seed % 4 == 0 else prose)(seed, 40 + seed))
        for seed in range(200)
    ]
    labels = [(100 + seed, int(seed % 4 == 0)) for seed in range(200)]
    labels += [(None, 1), (0, 1), (3, None), (100, 0), (999, 1)]
    return fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        frame(spark, labels, "doc_id long, toxic int"),
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (prose(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    rows += [
        ("kazu " * 9, "south"),
        ("kazu", "north"),
        (None, "west"),
        ("words", None),
        ("", "east"),
    ]
    return fit_language_identifier(
        frame(spark, rows, "text string, lang string").withColumn("label", lit(1))
    )


def results(spark, column, texts):
    return [
        row[0]
        for row in documents(spark, list(enumerate(texts))).select(column).collect()
    ]


def test_detects_insults_at_any_position(spark, toxicity):
    clean = [prose(900, 12), prose(901, 300), prose(902, 40_000)]
    toxic = [
        insulting(903, 12),
        insulting(904, 300).upper(),
        f"{prose(905, 40_000)} {insulting(906, 900)}",
    ]
    scores = results(spark, toxicity.score("text"), clean + toxic)
    assert [score >= 0.5 for score in scores] == [False] * 3 + [True] * 3


def test_edge_case_texts_are_not_toxic(spark, toxicity):
    scores = results(
        spark, toxicity.score("text"), [text for _, text in EDGE_CASE_ROWS]
    )
    assert all(0 <= score < 0.5 for score in scores) and scores[0] == scores[1]
    assert results(spark, toxicity.score("text"), [None]) == scores[:1]


@pytest.mark.parametrize("labels", [[], [(3, 0)], [(3, 1)], [(1, 1), (12, 1), (3, 0)]])
def test_toxicity_is_zero_unless_both_classes_have_training_words(spark, labels):
    model = fit_toxicity_model(
        documents(spark, EDGE_CASE_ROWS), frame(spark, labels, "doc_id long, toxic int")
    )
    assert results(spark, model.score("text"), ["one", None]) == [0, 0]


def test_toxicity_model_fits_with_one_short_example_per_class(spark):
    model = fit_toxicity_model(
        documents(spark, EDGE_CASE_ROWS),
        frame(spark, [(3, 0), (13, 1)], "doc_id long, toxic int"),
    )
    assert all(
        0 <= score <= 1
        for score in results(spark, model.score("text"), ["one", "x", None])
    )


def test_scores_are_calibrated_on_all_labels_when_downsampling(spark):
    # 10% of the documents contain insults; another 5% are labelled toxic as label noise.
    docs = documents(
        spark,
        [(seed, (prose if seed % 10 else insulting)(seed, 90)) for seed in range(1000)],
    )
    labels = [(seed, int(seed % 10 == 0 or seed % 20 == 1)) for seed in range(1000)]
    model = fit_toxicity_model(
        docs, frame(spark, labels, "doc_id long, toxic int"), max_rows_per_label=40
    )
    assert docs.agg(avg(model.score("text"))).first()[0] == pytest.approx(
        0.15, abs=0.005
    )


def test_predicts_toxicity_of_held_out_sample_documents(spark, sample_snapshot):
    rows = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, sample_snapshot).collect()
    }
    assert len(rows) == len(read_snapshot_rows(sample_snapshot, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labelled_rows = [
        (rows[label["doc_id"]], label["toxic"])
        for label in read_snapshot_rows(sample_snapshot, "labels")
    ]
    assert (
        np.mean(
            [row.predicted for row, toxic in labelled_rows if row.held_out and toxic]
        )
        >= 0.8
    )
    assert (
        np.mean(
            [
                row.predicted
                for row, toxic in labelled_rows
                if row.held_out and not toxic
            ]
        )
        <= 0.02
    )


def test_held_out_labels_and_partitioning_do_not_change_the_toxicity_model(
    spark, sample_snapshot
):
    docs, labels = (
        read_table(spark, sample_snapshot, name) for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic",
        when(queries.assign_fold(5) == 0, 1 - col("toxic")).otherwise(col("toxic")),
    )
    assert queries.train_toxicity_model(docs, labels) == queries.train_toxicity_model(
        docs.repartition(5), flipped
    )


def test_language_id_uses_word_frequency_with_ngram_backoff(spark, languages):
    expected = {
        "kazu": "south",
        "Kalomitenkalo!": "north",
        "ZUPÉVIZUQUAVI": "south",
        "ж": "east",
        "t k": "north",
    }
    expected[f"zupé {prose(50, 50_000, SYLLABLES['east'])}"] = "east"
    actual = results(spark, languages.identify("text"), expected)
    assert [row.language for row in actual] == list(expected.values()) and all(
        0.5 < row.score <= 1 for row in actual
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_tie(
    spark, languages
):
    texts = [None, "", "12 + 3 ❤️", "語"]
    *no_letters, unknown_script = results(spark, languages.identify("text"), texts)
    assert no_letters == [("und", 0)] * 3 and unknown_script.language in SYLLABLES
    assert results(spark, languages.accepts("text"), [*texts, "kalo"]) == [
        False
    ] * 4 + [True]
    assert len(
        results(spark, languages.identify("text"), [text for _, text in EDGE_CASE_ROWS])
    ) == len(EDGE_CASE_ROWS)


def test_rejects_long_text_in_unknown_script_despite_a_few_known_words(
    spark, languages
):
    greek_text = prose(1, 3000, ("α", "βε", "γο", "λι"))
    texts = [
        greek_text,
        f"kalo miten {greek_text}",
        f"{prose(2, 50, SYLLABLES['north'])} βεγο",
    ]
    north_only_model = fit_language_identifier(
        frame(spark, [("kalo miten", "north")], "text string, lang string")
    )
    for model in (languages, north_only_model):
        assert results(spark, model.accepts("text"), texts) == [False, False, True]
    assert results(spark, languages.identify("text"), [greek_text]) == [("east", 0)]


def test_language_id_without_training_data_returns_undetermined_and_accepts_text_with_letters(
    spark,
):
    model = fit_language_identifier(
        frame(spark, [("words", None)], "text string, lang string")
    )
    assert results(spark, model.identify("text"), ["words"]) == [("und", 0)]
    assert results(spark, model.accepts("text"), ["words", "12", None]) == [
        True,
        False,
        False,
    ]


def test_predicts_language_of_held_out_sample_documents(spark, sample_snapshot):
    expected = {
        doc["doc_id"]: doc["lang"]
        for doc in read_snapshot_rows(sample_snapshot, "documents")
    }
    rows = queries.language_predictions(spark, sample_snapshot).collect()
    assert len(rows) == len(expected)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == expected[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )


def test_bounded_sample_limits_size_covers_all_labels_and_ignores_duplicates(spark):
    rows = [("common", prose(seed, 50)) for seed in range(600)] + [
        ("rare", prose(0, 9000))
    ]
    examples = frame(spark, rows, "label string, text string")
    sample = bag(bounded_sample(examples, 40_000))
    assert (
        rows[-1] in sample
        and 10_000
        < sum(len(text) for label, text in sample if label == "common")
        <= 20_000
    )
    assert (
        bag(bounded_sample(examples.union(examples).repartition(7), 40_000)) == sample
    )
