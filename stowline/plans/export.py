"""CSV export jobs. The output folder must not already exist, as exports never overwrite data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from stowline.functions.times import parse_day
from stowline.models.activity import activity_report
from stowline.plans.load import LoadReport, report_rejections
from stowline.scratch import cached, checkpointed
from stowline.sources import files
from stowline.sources.delimited import write_csv
from stowline.sources.warehouse import Warehouse
from stowline.spec import TableSpec


def extract_to_csv(
    warehouse: Warehouse,
    spec: TableSpec,
    json_folder: str,
    csv_folder: str,
    day: str | date | None = None,
) -> LoadReport:
    """Convert a folder of JSON files to CSV, optionally filtered to one day (including the following midnight).

    Only the filter key is type-checked; all other values pass through unchanged. Rejected files are recorded in the
    warehouse, as they are for a load.
    """
    day = None if day is None else parse_day(day)
    fields = [
        field if field.name == spec.filter_key else field.unchecked
        for field in spec.fields
    ]
    validated_df = files.validate_json_folder(warehouse.spark, json_folder, fields)
    with cached(files.filter_records_by_day(validated_df, spec, day)) as filtered_df:
        report = report_rejections(warehouse, csv_folder, filtered_df)
        write_csv(
            files.extract_typed_records(filtered_df, fields, carry=[]),
            csv_folder,
            spec.delimiter,
        )
    return report


def export_activity_report(events_df: DataFrame, output_folder: str) -> DataFrame:
    """Write the activity report as CSV and return it. File names and rows follow the report's sort order."""
    report_df = checkpointed(activity_report(events_df))
    write_csv(report_df.orderBy("row_no"), output_folder)
    return report_df
