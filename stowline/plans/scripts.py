"""Execute user SQL scripts atomically against the warehouse.

Spark has no transactions and does not support DELETE or UPDATE on Parquet tables. Each statement is therefore
dispatched to the equivalent table operation, while its queries, predicates and values are passed to Spark unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from stowline.functions import sql_text
from stowline.scratch import materialize_as_parquet
from stowline.sources.warehouse import TableMetadata, Table, Warehouse
from stowline.spec import parse_field, get_max_lengths

_TABLE = r"\{?(?P<name>\w+\.\w+)\b\}?"
_ALIAS = r"(?: (?:AS )?(?!(?:WHERE|SET)\b)(?P<alias>\w+))?"
_WHERE = r"(?: WHERE\b(?P<condition>.+))?"
_COLUMNS = r"\s*\((?P<columns>\?+)\)"
_CREATE = (
    rf"CREATE (?P<replacing>OR REPLACE )?TABLE (?P<if_absent>IF NOT EXISTS )?{_TABLE}"
)
_QUERY = re.compile(r"\(|(?:SELECT|WITH|VALUES|FROM|TABLE|EXPLAIN)\b", re.IGNORECASE)


class ScriptError(ValueError):
    """Raised when a statement fails and the whole script is rolled back."""


def run_script(warehouse: Warehouse, script: str | Sequence[str]) -> list[DataFrame]:
    """Run a SQL script, or a list of scripts, in one transaction and return the result of each query.

    Each statement sees the effects of earlier ones. Supported statements are queries, ``CREATE TABLE`` (with columns,
    ``LIKE`` or ``AS``), ``INSERT``, ``UPDATE``, ``DELETE``, ``TRUNCATE``, ``DROP TABLE`` and ``CREATE SCHEMA``.
    """
    scripts = [script] if isinstance(script, str) else script
    statements = [
        statement for sql in scripts for statement in sql_text.statements(sql)
    ]
    is_read_only = all(map(_QUERY.match, statements))
    results = []
    with warehouse.transaction() as txn:
        for number, statement in enumerate(statements, 1):
            try:
                if _QUERY.match(statement):
                    results.append(
                        txn.sql(statement)
                        if is_read_only
                        else materialize_as_parquet(txn.sql(statement))
                    )
                else:
                    _change(txn, statement)
            except Exception as error:
                raise ScriptError(
                    f"nothing was changed, as statement {number} failed: {statement}\n{error}"
                ) from error
    return results


def _change(warehouse: Warehouse, statement: str) -> None:
    for pattern, handler in _STATEMENT_HANDLERS:
        if match := re.fullmatch(
            pattern.replace(" ", r"\s+"),
            sql_text.mask_nested_sql(statement),
            re.IGNORECASE | re.DOTALL,
        ):
            groups = {
                key: captured and statement[slice(*match.span(key))]
                for key, captured in match.groupdict().items()
            }
            if handler is not None:
                handler(warehouse.table(groups.pop("name")), **groups)
            return
    raise ValueError("this kind of statement is not supported")


def _execute_create(
    table: Table,
    replacing: str | None,
    if_absent: str | None,
    query: str | None = None,
    columns: str = "",
) -> None:
    if table.exists():
        if if_absent:
            return
        if not replacing:
            raise ValueError(f"the table {table.name} exists already")
    if query:
        table.replace(table.warehouse.sql(query))
        return
    if like_match := re.fullmatch(rf"\s*LIKE\s+{_TABLE}\s*", columns, re.IGNORECASE):
        schema, partitioning, properties = table.warehouse.table(
            like_match["name"]
        ).shape
        max_lengths = properties.get("limits", {})
    else:
        column_defs = (
            dict(zip(("name", "type"), column.split(maxsplit=1)))
            for column in sql_text.split(columns, ",")
        )
        fields = list(map(parse_field, column_defs))
        schema = StructType([StructField(field.name, field.type) for field in fields])
        partitioning = None
        max_lengths = get_max_lengths(fields)
    _execute_drop(table, if_present="always")
    table.create(schema, partitioning, limits=max_lengths)


def _execute_drop(table: Table, if_present: str | None) -> None:
    if table.exists() or not if_present:
        table.drop()


def _execute_insert(
    table: Table, overwriting: str | None, columns: str | None, query: str
) -> None:
    """Insert the query result by position. Columns omitted from the column list are set to null."""
    if columns and _QUERY.match(columns.strip()):
        columns, query = None, f"({columns}) {query}"
    metadata = table.shape
    names = (
        [_resolve_column(metadata, name).name for name in sql_text.split(columns, ",")]
        if columns
        else metadata.schema.names
    )
    null_columns = {
        name: lit(None) for name in metadata.schema.names if name not in names
    }
    df = _cast_to_table_types(
        metadata,
        table.warehouse.sql(query).toDF(*names).withColumns(null_columns),
        metadata.schema.names,
    )
    if overwriting:
        table.replace(
            df.select(*metadata.schema.names), metadata.slicing, **metadata.notes
        )
    else:
        table.append(df)


def _execute_delete(
    table: Table, alias: str | None = None, condition: str | None = None
) -> None:
    if condition is None:
        metadata = table.shape
        table.replace(table.read().limit(0), metadata.slicing, **metadata.notes)
    else:
        keep_condition = f"NOT coalesce(({condition}), false)"
        table.edit(
            _build_select_transform(table, alias, "*", condition),
            _build_select_transform(table, alias, "*", keep_condition),
        )


def _execute_update(
    table: Table, alias: str | None, assignments: str, condition: str | None
) -> None:
    """Update matching rows, evaluating every assignment against the original row values."""
    metadata = table.shape
    condition = condition or "true"
    update_exprs = {}
    for assignment in sql_text.split(assignments, ","):
        name, _, value = assignment.partition("=")
        column = _resolve_column(metadata, name)
        update_exprs[column.name] = (
            f"if(({condition}), CAST(({value}) AS {column.dataType.simpleString()}), `{column.name}`)"
        )
    projection = ", ".join(
        ["*", *(f"{expr} AS `_new_{name}`" for name, expr in update_exprs.items())]
    )

    def apply_updates(df: DataFrame) -> DataFrame:
        projected_df = _build_select_transform(table, alias, projection, "true")(df)
        return _cast_to_table_types(
            metadata,
            projected_df.withColumns(
                {name: col(f"_new_{name}") for name in update_exprs}
            ),
            list(update_exprs),
        )

    table.edit(_build_select_transform(table, alias, "*", condition), apply_updates)


def _build_select_transform(
    table: Table, alias: str | None, projection: str, condition: str
) -> Callable[[DataFrame], DataFrame]:
    query = f"SELECT {projection} FROM {{rows}} AS {alias or table.name.partition('.')[2]} WHERE {condition}"
    return lambda df: table.warehouse.sql(query, rows=df)


def _resolve_column(metadata: TableMetadata, name: str) -> StructField:
    for column in metadata.schema:
        if column.name.lower() == name.strip().strip("`").lower():
            return column
    raise ValueError(f"there is no column {name.strip()}")


def _cast_to_table_types(
    metadata: TableMetadata, df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Cast the named columns to the table's types. Strings exceeding a column's maximum length raise an error."""
    cast_exprs = {
        name: col(name).cast(metadata.schema[name].dataType) for name in names
    }
    for name, max_length in metadata.notes.get("limits", {}).items():
        if name in cast_exprs:
            length_error = raise_error(
                f"a value of {name} has more than {max_length} characters"
            )
            cast_exprs[name] = when(
                length(cast_exprs[name]) > max_length, length_error
            ).otherwise(cast_exprs[name])
    return df.withColumns(cast_exprs)


# Patterns apply to the masked statement, and a space matches any whitespace.
# CREATE SCHEMA is a no-op because namespaces are implicit.
_STATEMENT_HANDLERS = (
    (r"CREATE (?:SCHEMA|DATABASE) (?:IF NOT EXISTS )?\w+", None),
    (rf"{_CREATE}(?: USING parquet)? AS\b(?P<query>.+)", _execute_create),
    (rf"{_CREATE} (?P<columns>LIKE \S+)", _execute_create),
    (rf"{_CREATE}{_COLUMNS}(?: USING parquet)?", _execute_create),
    (rf"DROP TABLE (?P<if_present>IF EXISTS )?{_TABLE}(?: CASCADE)?", _execute_drop),
    (rf"TRUNCATE (?:TABLE )?{_TABLE}", _execute_delete),
    (
        rf"INSERT (?:INTO|(?P<overwriting>OVERWRITE)) (?:TABLE )?{_TABLE}(?:{_COLUMNS})?(?P<query>.+)",
        _execute_insert,
    ),
    (rf"DELETE FROM {_TABLE}{_ALIAS}{_WHERE}", _execute_delete),
    (rf"UPDATE {_TABLE}{_ALIAS} SET (?P<assignments>.+?){_WHERE}", _execute_update),
)
