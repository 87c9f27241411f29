import pytest
from pyspark.sql.functions import col, lit

from stowline.llm.sieve import prefilter_by_id
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import bag, get_final_plan, frame


@pytest.mark.parametrize(
    ("max_bytes", "false_hits"), [(2**20, 0.03), (4096, 0.46)], ids=["roomy", "crowded"]
)
def test_prefilter_has_no_false_negatives_regardless_of_bitmap_size(
    spark, settings, max_bytes, false_hits
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(60_000).toDF("doc_id")
    lookup_ids = spark.range(0, 60_000, 3).select(col("id").cast("int").alias("doc_id"))
    result = prefilter_by_id(docs, lookup_ids, max_bytes=max_bytes)
    candidates, unmatched = map(bag, result)
    assert candidates + unmatched == bag(docs) and all(
        doc_id % 3 for (doc_id,) in unmatched
    )
    assert 1 - len(unmatched) / 40_000 == pytest.approx(false_hits, abs=0.015)
    assert "SortMergeJoin" not in get_final_plan(result.unlisted)


@pytest.mark.parametrize("ids", [[], [None, 3, 3, 99]])
def test_prefilter_splits_edge_case_rows_and_preserves_columns(spark, ids):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit("theirs") for name in ("page", "bit", "bytes")}
    )
    candidates, unmatched = prefilter_by_id(docs, frame(spark, zip(ids), "doc_id long"))
    assert candidates.columns == unmatched.columns == docs.columns
    assert bag(candidates, "doc_id", "text") == bag(
        [row for row in EDGE_CASE_ROWS if row[0] in ids]
    )
    assert bag(unmatched, "doc_id", "text") == bag(
        [row for row in EDGE_CASE_ROWS if row[0] not in ids]
    )
