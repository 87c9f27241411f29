"""End-to-end tests of the pipeline stages on a synthetic corpus."""

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from stowline.llm import queries
from stowline.scratch import materialize_as_parquet
from tests.llm.test_classifiers import insulting
from tests.llm.test_packing import reference_chunks
from tests.llm.texts import documents, prose
from tests.support import bag, frame, values

CLEAN_DOCS = [(seed, prose(seed, 150)) for seed in range(60)] + [
    (60, prose(60, 3000)),
    (None, prose(61, 150)),
]
DROPPED_DOCS_BY_STAGE = {
    "toxicity": [(100 + seed, insulting(100 + seed, 150)) for seed in range(30)],
    "language_id": [(200, None), (201, ""), (202, "1234 !!!")],
    "exact_dedup": [
        (300, CLEAN_DOCS[0][1].replace(" ", "", 3)),
        CLEAN_DOCS[1],
        CLEAN_DOCS[-1],
    ],
    "simhash_near_dedup": [(400, prose(60, 3001)), (401, CLEAN_DOCS[2][1].upper())],
}


def write_corpus(spark, corpus_dir, rows):
    docs = documents(spark, rows).withColumn("lang", when(col("doc_id") != 5, "north"))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id >= 100))
        for doc_id in (*range(50), *range(100, 120))
        if rows
    ]
    frame(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return docs


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    remaining = bag(
        [*CLEAN_DOCS, *(row for rows in DROPPED_DOCS_BY_STAGE.values() for row in rows)]
    )
    docs = write_corpus(spark, tmp_path, list(remaining.elements()))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, str(tmp_path)))
        remaining -= bag(DROPPED_DOCS_BY_STAGE[name])
        assert (
            docs.columns == columns and bag(docs, "doc_id", "text") == remaining
        ), name
    first_chunks = corpus_pipeline.run(spark, str(tmp_path)).where(col("piece") == 0)
    assert values(first_chunks, "doc_id") == [None, *range(61)]


def test_training_sequences_contain_tokens_of_retained_documents(spark, tmp_path):
    write_corpus(spark, tmp_path, CLEAN_DOCS + DROPPED_DOCS_BY_STAGE["exact_dedup"])
    chunks = []
    for row in corpus_pipeline.training_sequences(spark, str(tmp_path)).collect():
        assert len(row.ids) <= 4 * 1024
        boundaries = [*(4 * offset for offset in row.offsets), len(row.ids)]
        chunks += [
            (doc_id, bytes(row.ids[start:end]))
            for doc_id, start, end in zip(row.doc_ids, boundaries, boundaries[1:])
        ]
    assert bag(chunks) == bag(
        [(chunk[0], chunk[-1]) for chunk in reference_chunks(CLEAN_DOCS, 1024)]
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty")
    write_corpus(spark, corpus_dir, [])
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.token_counts,
        queries.simhash_components,
        queries.sentence_piece_round_trip,
        queries.exact_duplicate_groups,
        queries.language_predictions,
        queries.language_model_scores,
    ],
)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
