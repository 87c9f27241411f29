"""Shared test data builders and comparison helpers."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from stowline.spec import EVENTS


def at(text):
    return None if text is None else datetime.fromisoformat(text)


def make_event(id="a1", received_at="2024-03-01 08:00:00", **fields):
    """Build an event record as it appears in a source JSON file."""
    defaults = {
        "event_type": "user_changed",
        "username": "ann",
        "user_type": "member",
        "organization_name": "Acme",
    }
    return {
        **dict.fromkeys(EVENTS.names),
        **defaults,
        "id": id,
        "received_at": received_at,
        **fields,
    }


def frame(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_events_df(spark, events):
    typed_events = (
        {**event, "received_at": at(event["received_at"])} for event in events
    )
    return frame(
        spark,
        [[event[name] for name in EVENTS.names] for event in typed_events],
        EVENTS.schema,
    )


def land(folder, files):
    """Write files under a folder, serializing any content other than str or bytes as JSON."""
    for name, content in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        payload = content if isinstance(content, str | bytes) else json.dumps(content)
        path.write_bytes(payload.encode() if isinstance(payload, str) else payload)
    return str(folder)


def list_files_recursively(folder):
    folder = Path(str(folder).removeprefix("file:"))
    return {
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    }


def bag(rows, *columns):
    """Return the rows of a DataFrame, Arrow table or list as a multiset, rounding floats for stable comparison."""
    if hasattr(rows, "toArrow"):
        rows = rows.select(*columns or "*").toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def values(rows, column):
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in rows.select(column).orderBy(column).collect()]


def read_snapshot_rows(snapshot, table):
    return pq.read_table(f"{snapshot}/{table}.parquet").to_pylist()


def run_duckdb_query(snapshot, sql):
    """Run SQL in DuckDB over the tables of a snapshot."""
    with duckdb.connect() as connection:
        for path in Path(snapshot).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs triggered by an action."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def get_final_plan(rows):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
