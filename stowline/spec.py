"""Table specs: YAML files that name a table, its typed columns and how it is loaded."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BUNDLED_SPECS = Path(__file__).parent / "specs"
DEFAULT_BUCKETS = 32

# The SQL type names that a spec may use, apart from numeric and decimal, which take arguments.
_TYPES: dict[str, DataType] = {
    "varchar": StringType(),
    "character varying": StringType(),
    "text": StringType(),
    "string": StringType(),
    "smallint": ShortType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "real": FloatType(),
    "double": DoubleType(),
    "double precision": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "timestamp_ntz": TimestampNTZType(),
}
# The columns that loads and streams keep beside the declared ones. Names with "__" are reserved too.
_RESERVED = {
    "body",
    "commit_no",
    "fault",
    "file_path",
    "load_id",
    "message_id",
    "record_no",
    "source_file",
}
_MAX_PRECISION = 38
_DECLARED_TYPE = re.compile(r"([a-z ]+?)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?")
_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class SpecError(ValueError):
    """A spec lacks an entry, names an unknown type or contradicts itself."""


@dataclass(frozen=True)
class Field:
    """A declared column. ``limit`` is the most code points that a text column may hold."""

    name: str
    type: DataType
    limit: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)

    @property
    def is_time(self) -> bool:
        return isinstance(self.type, TimestampNTZType | DateType)

    @property
    def unchecked(self) -> Field:
        """The column as text of any length, which every value fits."""
        return Field(self.name, StringType())

    @property
    def fault(self) -> str:
        """What reports call a value that does not fit this column."""
        if self.is_text:
            return "too_long"
        return "bad_" + self.type.typeName().removesuffix("_ntz")


@dataclass(frozen=True)
class TableSpec:
    """A table and its load policy.

    A load replaces ``table`` with the files in ``folder``. If ``master`` is set, ``table`` is only the
    latest delta, and is then upserted into ``master`` by ``key``. ``filter_key`` is the column that a
    one-day load filters on; a dataset without one always loads in full.

    The final table is sliced by ``slice_by``, by default the key: into days for a time, else into ``buckets``.
    """

    table: str
    fields: tuple[Field, ...]
    folder: str | None = None
    delimiter: str = ","
    filter_key: str | None = None
    master: str | None = None
    key: str | None = None
    slice_by: str | None = None
    buckets: int = DEFAULT_BUCKETS

    def __post_init__(self) -> None:
        folded = {name.lower() for name in self.names}
        if len(folded) != len(self.fields):
            raise SpecError("a column is declared twice")
        if taken := sorted(
            name for name in folded if name in _RESERVED or "__" in name
        ):
            raise SpecError(f"the column name {taken[0]!r} is reserved")
        if self.filter_key and not (
            self.filter_key in self.names and self.field(self.filter_key).is_time
        ):
            raise SpecError(
                f"filter_key {self.filter_key!r} is no declared timestamp or date column"
            )
        if self.master and self.key not in self.names:
            raise SpecError(f"delta_key {self.key!r} is no declared column")
        if self.slice_by and self.slice_by not in self.names:
            raise SpecError(f"slice_by {self.slice_by!r} is no declared column")
        if not isinstance(self.buckets, int) or self.buckets < 1:
            raise SpecError("buckets must be a whole number of at least 1")
        if self.master == self.table:
            raise SpecError("master_table must differ from table_name")
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise SpecError(
                "the delimiter must be one character other than a quote or a line break"
            )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def final_table(self) -> str:
        """The table in which the dataset ends up."""
        return self.master or self.table

    def audit_table(self, purpose: str) -> str:
        """The name of a table in which jobs keep records about this dataset."""
        return f"audit.{self.final_table.replace('.', '_')}_{purpose}"

    def field(self, name: str) -> Field:
        """The declared column of that name."""
        return self.fields[self.names.index(name)]


def read_spec(path: str | Path) -> TableSpec:
    """Read and check one spec file."""
    try:
        return parse_spec(yaml.safe_load(Path(path).read_text(encoding="utf-8")))
    except (SpecError, yaml.YAMLError) as error:
        raise SpecError(f"{path}: {error}") from error


def read_specs(folder: str | Path) -> list[TableSpec]:
    """Read every spec in a folder, in name order. One faulty spec refuses them all."""
    return [
        read_spec(path)
        for path in sorted(Path(folder).iterdir())
        if path.suffix in (".yaml", ".yml")
    ]


def parse_spec(entries: Mapping[str, Any]) -> TableSpec:
    """Build a spec from the entries of a spec file."""
    namespace = _identifier(entries, "schema")
    columns = _required(entries, "columns")
    if not isinstance(columns, Sequence):
        raise SpecError("'columns' must be a list")
    upsert = entries.get("delta_params")
    return TableSpec(
        table=f"{namespace}.{_identifier(entries, 'table_name')}",
        fields=tuple(parse_field(column) for column in columns),
        folder=entries.get("load_prefix"),
        delimiter=str(entries.get("delimiter", ",")),
        filter_key=entries.get("filter_key"),
        master=f"{namespace}.{_identifier(upsert, 'master_table')}" if upsert else None,
        key=_identifier(upsert, "delta_key") if upsert else None,
        slice_by=entries.get("slice_by"),
        buckets=entries.get("buckets", DEFAULT_BUCKETS),
    )


def text_limits(fields: Sequence[Field]) -> dict[str, int]:
    """The limit of each text column that has one."""
    return {field.name: field.limit for field in fields if field.limit is not None}


def parse_field(entries: Mapping[str, Any]) -> Field:
    """Build a column from its ``name``, its SQL ``type`` and an optional ``length``."""
    name = _identifier(entries, "name")
    declared = str(_required(entries, "type")).strip().lower()
    if entries.get("length"):
        declared += f"({entries['length']})"
    match = _DECLARED_TYPE.fullmatch(declared)
    base, size, scale = match.groups() if match else (None, None, None)
    if base in _TYPES and size is None:
        return Field(name, _TYPES[base])
    if _TYPES.get(base) == StringType() and scale is None:
        return Field(name, StringType(), int(size))
    if (
        base in ("numeric", "decimal")
        and size
        and max(int(scale or 0), 1) <= int(size) <= _MAX_PRECISION
    ):
        return Field(name, DecimalType(int(size), int(scale or 0)))
    raise SpecError(f"column {name!r} has the unknown type {declared!r}")


def _required(entries: Any, key: str) -> Any:
    if not isinstance(entries, Mapping) or not entries.get(key):
        raise SpecError(f"the entry {key!r} is required")
    return entries[key]


def _identifier(entries: Any, key: str) -> str:
    value = _required(entries, key)
    if not isinstance(value, str) or not _IDENTIFIER.fullmatch(value):
        raise SpecError(
            f"{key} {value!r} must be a letter followed by letters, digits or underscores"
        )
    return value


EVENTS = read_spec(BUNDLED_SPECS / "batch" / "events.yaml")
ORGANIZATIONS = read_spec(BUNDLED_SPECS / "batch" / "organizations.yaml")
STREAMED_EVENTS = read_spec(BUNDLED_SPECS / "stream" / "events.yaml")
