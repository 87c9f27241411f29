"""CSV reader and writer for lossless round-trip exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowline.functions.times import TIMESTAMP_FORMAT
from stowline.sources import storage

# Multiline CSV files are not splittable, so read parallelism is limited by the number of files.
RECORDS_PER_FILE = 500_000

# Follow RFC 4180. Spark's defaults escape with backslashes, trim whitespace and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write CSV files with headers to a new directory. Null is an empty field, and ``''`` is a quoted empty field.

    File names sort in row order, so a sorted DataFrame produces a sorted export.
    """
    df.write.options(
        **_CSV_OPTIONS, sep=delimiter, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Read a CSV export. Empty fields, quoted or not, become null; a malformed record fails the read."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, sep=delimiter, multiLine=True, mode="FAILFAST"
    )
    # charToEscapeQuoteEscaping defaults to the NUL character, which the parser would then drop from quoted fields.
    return reader.csv(storage.literal_glob(path), charToEscapeQuoteEscaping='"')
