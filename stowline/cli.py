"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from stowline.functions.times import parse_day
from stowline.plans import (
    backfill,
    daily_runs,
    export,
    load,
    migration,
    modelling,
    repair,
    scripts,
)
from stowline.quality import landed
from stowline.scratch import cached
from stowline.session import build_session
from stowline.sources import delimited, files, jdbc, landing
from stowline.sources.warehouse import MissingTableError, Slicing, Warehouse
from stowline.spec import BUNDLED_SPECS, EVENTS, STREAMED_EVENTS, TableSpec, read_spec
from stowline.streaming import ingest
from stowline.streaming.commits import Progress
from stowline.streaming.upsert import upsert_files

Arguments = argparse.Namespace
Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "sources", "streaming", "models", "quality", "learning")
_ROWS_SHOWN = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(spark or build_session(), arguments) or 0
    except (ValueError, FileNotFoundError, MissingTableError) as error:
        print(f"stowline: {error}", file=sys.stderr)
        return 1


def get_snapshot_queries() -> dict[str, Query]:
    """Every query that runs on a snapshot, by name."""
    modules = [
        importlib.import_module(f"stowline.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load every dataset by its spec, in full or for one day, and rebuild the fact table."""
    job = load.import_sources if arguments.no_model else modelling.load_and_model
    warehouse = Warehouse(spark, arguments.warehouse)
    for report in job(
        warehouse,
        arguments.specs,
        arguments.raw,
        arguments.day,
        single_delta=arguments.single_delta,
    ):
        print(report)


def _load_csv(spark: SparkSession, arguments: Arguments) -> None:
    """Load a CSV file, or a folder of them, by column position."""
    job = load.append_csv if arguments.append else load.load_csv
    print(job(Warehouse(spark, arguments.warehouse), arguments.spec, arguments.path))


def _load_new(spark: SparkSession, arguments: Arguments) -> None:
    """Load the files not seen before, as one all-or-nothing run per landing day."""
    ledger = daily_runs.load_new_files(
        Warehouse(spark, arguments.warehouse),
        arguments.spec,
        _read_landed_files(spark, arguments),
    )
    _show(ledger.orderBy(desc("run_day")))


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Reload a range of days one by one, resuming where an earlier call stopped."""
    ledger = backfill.backfill(
        Warehouse(spark, arguments.warehouse),
        arguments.spec,
        _read_landed_files(spark, arguments),
        arguments.first_day,
        arguments.last_day,
        max_days=arguments.max_days,
        ledger_name=arguments.ledger,
    )
    _show(ledger.orderBy(desc("load_day")))


def _validate(spark: SparkSession, arguments: Arguments) -> int:
    """List the files that a load would reject, and fail if there are any."""
    report = landed.validation_report(
        _read_landed_files(spark, arguments), arguments.spec
    )
    with cached(report.where(~files.is_valid())) as rejected:
        _show(rejected.orderBy("file_path"))
        return 0 if rejected.isEmpty() else 1


def _model(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the fact table, then run a folder of SQL models in order."""
    warehouse = Warehouse(spark, arguments.warehouse)
    models = modelling.read_models(arguments.models)
    modelling.rebuild_facts(warehouse)
    modelling.run_models(warehouse, models)


def _deduplicate(spark: SparkSession, arguments: Arguments) -> None:
    """Turn a table's stand-ins for null back into null, and keep one copy of each row."""
    repair.deduplicate(Warehouse(spark, arguments.warehouse).table(arguments.table))


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the small partitions that streams and appends have left in a table. Stop its streams first."""
    slicing = Slicing(arguments.by_day) if arguments.by_day else None
    repair.compact(
        Warehouse(spark, arguments.warehouse).table(arguments.table), slicing
    )


def _retry(spark: SparkSession, arguments: Arguments) -> None:
    """Store the dead letters that fit a corrected spec. Stop the consumer first."""
    repair.retry_dead_letters(Warehouse(spark, arguments.warehouse), arguments.spec)


def _extract(spark: SparkSession, arguments: Arguments) -> None:
    """Convert a dataset's JSON files to CSV, in full or for one day."""
    warehouse = Warehouse(spark, arguments.warehouse)
    source = load.get_dataset_folder(arguments.spec, arguments.raw)
    print(
        export.extract_to_csv(
            warehouse, arguments.spec, source, arguments.output, arguments.day
        )
    )


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Write a table as CSV files into a new folder."""
    rows = Warehouse(spark, arguments.warehouse).table(arguments.table).read()
    delimited.write_csv(rows, arguments.output, arguments.delimiter)


def _deliver(spark: SparkSession, arguments: Arguments) -> None:
    """Replace a table in the database that STOWLINE_JDBC_URL names by a dataset."""
    database = jdbc.Database.from_environment()
    if database is None:
        raise ValueError("STOWLINE_JDBC_URL is not set")
    warehouse = Warehouse(spark, arguments.warehouse)
    spec = arguments.spec
    rows = warehouse.table(spec.final_table).read()
    refused = warehouse.table(spec.audit_table("undelivered"))
    print(
        f"{arguments.target}: {jdbc.deliver(rows, spec.fields, database, arguments.target, refused)} rows"
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run the producer or a consumer of the streaming route."""
    route = ingest.Ingest(
        Warehouse(spark, arguments.warehouse),
        arguments.spec,
        arguments.landing,
        arguments.work,
    )
    route.start(
        arguments.role, arguments.every, arguments.group_size
    ).awaitTermination()


def _stream_upsert(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert each file of a dataset into its master as the file lands."""
    warehouse = Warehouse(spark, arguments.warehouse)
    folder = load.get_dataset_folder(arguments.spec, arguments.raw)
    upsert_files(
        warehouse,
        arguments.spec,
        folder,
        Progress(arguments.checkpoint, arguments.every),
    ).awaitTermination()


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run SQL statements in order. Their changes take effect together, or not at all if one fails."""
    texts = [
        path.read_text(encoding="utf-8") for path in arguments.file
    ] + arguments.statements
    for result in scripts.run_script(Warehouse(spark, arguments.warehouse), texts):
        _show(result)


def _migrate(spark: SparkSession, arguments: Arguments) -> None:
    """Bring a dataset's stored table in line with its changed spec, unless that would lose a value."""
    changed = migration.migrate(Warehouse(spark, arguments.warehouse), arguments.spec)
    print(
        f"{arguments.spec.final_table}: {'migrated' if changed else 'already as declared'}"
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a report, or rehearse a job, on a snapshot folder."""
    result = get_snapshot_queries()[arguments.name](spark, arguments.snapshot)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _show(result)


def _read_landed_files(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return landing.read_batch_files(
        spark, load.get_dataset_folder(arguments.spec, arguments.raw)
    )


def _show(rows: DataFrame) -> None:
    rows.show(_ROWS_SHOWN, truncate=False)


def _with_argparse_errors(convert: Callable[[str], object]) -> Callable[[str], object]:
    """Make argparse show why a value was refused."""

    def checked(text: str) -> object:
        try:
            return convert(text)
        except (ValueError, OSError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return checked


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stowline", description="Load, stream and model account events on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    day = {"type": _with_argparse_errors(parse_day), "help": "YYYY-MM-DD"}
    every = {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep running at this interval instead of stopping when idle",
    }

    def command(
        run: Callable,
        *,
        warehouse: bool = True,
        raw: bool = False,
        spec: TableSpec | None = None,
    ) -> Callable[..., argparse.Action]:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(command=run)
        if warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder that holds the tables"
            )
        if raw:
            subparser.add_argument(
                "--raw",
                required=True,
                help="the folder with one landing folder per dataset",
            )
        if spec:
            subparser.add_argument(
                "--spec",
                type=_with_argparse_errors(read_spec),
                default=spec,
                help="default: the event spec",
            )
        return subparser.add_argument

    option = command(_load, raw=True)
    option(
        "--specs",
        default=BUNDLED_SPECS / "batch",
        help="a folder of specs; default: events and organisations",
    )
    option("--day", **day)
    option("--single-delta", action="store_true", help="let no file override another")
    option("--no-model", action="store_true", help="leave the fact table as it is")

    option = command(_load_csv, spec=EVENTS)
    option("path")
    option(
        "--append",
        action="store_true",
        help="add the rows instead of replacing by the spec's policy",
    )

    command(_load_new, raw=True, spec=EVENTS)

    option = command(_backfill, raw=True, spec=EVENTS)
    option("first_day", **day)
    option("last_day", **day)
    option("--max-days", type=int, help="stop after this many days")
    option(
        "--ledger", help="the ledger table; name a new one to repeat a finished range"
    )

    command(_validate, warehouse=False, raw=True, spec=EVENTS)

    option = command(_model)
    option(
        "--models",
        default=modelling.BUNDLED_MODELS,
        help="a folder of .sql files; default: the bundled models",
    )

    option = command(_deduplicate)
    option("table", help="namespace.table")

    option = command(_compact)
    option("table", help="namespace.table")
    option(
        "--by-day",
        metavar="COLUMN",
        help="slice the table by the day of this column from now on",
    )

    command(_retry, spec=STREAMED_EVENTS)

    option = command(_extract, raw=True, spec=EVENTS)
    option("output", help="a new folder")
    option("--day", **day)

    option = command(_export)
    option("table", help="namespace.table")
    option("output", help="a new folder")
    option("--delimiter", default=",")

    option = command(_deliver, spec=EVENTS)
    option("target", help="the table in the database")

    option = command(_stream, spec=STREAMED_EVENTS)
    option("role", choices=ingest.ROLES)
    option("--landing", required=True, help="the folder to watch")
    option(
        "--work", required=True, help="the folder for queue, archive and checkpoints"
    )
    option("--every", **every)
    option(
        "--group-size",
        type=int,
        default=ingest.DEFAULT_GROUP_SIZE,
        help="the batch consumer's rows per commit",
    )

    option = command(_stream_upsert, raw=True, spec=EVENTS)
    option(
        "--checkpoint",
        required=True,
        help="the folder in which the stream keeps its place",
    )
    option("--every", **every)

    option = command(_sql)
    option("statements", nargs="*")
    option(
        "--file",
        type=Path,
        action="append",
        default=[],
        help="a script to run first; may be given several times",
    )

    command(_migrate, spec=EVENTS)

    option = command(_query, warehouse=False)
    option(
        "name",
        choices=sorted(get_snapshot_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    option("snapshot")
    option(
        "--output",
        help="write the result as Parquet into this new folder instead of showing it",
    )
    return parser
