"""Test that every query runs on empty tables and returns no rows, apart from fixed-size outputs."""

from concurrent.futures import ThreadPoolExecutor

from stowline.cli import get_snapshot_queries
from tests.odd_snapshot import write_snapshot


def test_queries_on_empty_tables(spark, tmp_path):
    snapshot = write_snapshot(tmp_path, {})

    def count_rows(query):
        return len(query(spark, snapshot).collect())

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(count_rows, query)
            for name, query in get_snapshot_queries().items()
        }
    assert {
        name: str(future.exception())[:300]
        for name, future in futures.items()
        if future.exception()
    } == {}
    # The profile still returns one row per column, and the backfill one row per day in its range.
    row_counts = {
        name: future.result() for name, future in futures.items() if future.result()
    }
    assert row_counts == {"column_profile": 16, "backfill_date_range": 8}
