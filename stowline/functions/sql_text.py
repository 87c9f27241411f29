"""Locate statement boundaries and table references in SQL text. All other parsing is left to Spark."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

_STRING = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STRING_OR_COMMENT = re.compile(rf"({_STRING})|--[^\n]*|/\*(?!\+).*?\*/", re.DOTALL)
_TABLE_REFERENCE = re.compile(
    r"\{([A-Za-z][\w.]*)\}|(?<![\w.])([A-Za-z]\w*\.\w+)|[{}]", re.ASCII
)
# Tokens that can follow an unaliased table reference.
_NO_ALIAS = re.compile(
    r"\s*(?:$|[,);]|(?:WHERE|GROUP|HAVING|WINDOW|ORDER|SORT|LIMIT|UNION|EXCEPT|INTERSECT|ON|USING"
    r"|JOIN|INNER|LEFT|RIGHT|FULL|CROSS|SEMI|ANTI|NATURAL|LATERAL)\b)",
    re.IGNORECASE,
)


def statements(sql: str) -> list[str]:
    """Strip comments from a SQL script and split it into statements."""
    return split(_STRING_OR_COMMENT.sub(lambda match: match[1] or " ", sql), ";")


def split(sql: str, separator: str) -> list[str]:
    """Split SQL on separators outside string literals and parentheses, dropping empty parts."""
    parts = (
        sql[match.start() : match.end()].strip()
        for match in re.finditer(f"[^{separator}]+", mask_nested_sql(sql))
    )
    return [part for part in parts if part]


def mask_nested_sql(sql: str) -> str:
    """Mask string literals, comments and the contents of parentheses, preserving character offsets."""
    masked_chars, depth = [], 0
    for char in _mask_strings_and_comments(sql):
        depth -= char == ")"
        masked_chars.append("?" if depth > 0 else char)
        depth += char == "("
    return "".join(masked_chars)


def bind_tables(
    sql: str, resolve: Callable[[str, bool], DataFrame | None]
) -> tuple[str, dict[str, DataFrame]]:
    """Return a ``spark.sql`` template and a DataFrame binding for each table reference that ``resolve`` recognizes.

    ``resolve`` is called for every ``a.b``, which may also be a column, and every ``{name}``, which is always a table.
    """
    bindings, template_parts, pos = {}, [], 0
    masked_sql = _mask_strings_and_comments(sql)
    for match in _TABLE_REFERENCE.finditer(masked_sql):
        name = match[1] or match[2]
        if name is None or (df := resolve(name, bool(match[1]))) is None:
            continue
        template_parts.append(_escape_braces(sql[pos : match.start()]))
        pos = match.end()
        short_name = name.rpartition(".")[2]
        if masked_sql.startswith(".", pos):
            template_parts.append(short_name)
        else:
            key = f"table_{len(bindings)}"
            bindings[key] = df
            template_parts.append(
                f"{{{key}}} AS {short_name}"
                if _NO_ALIAS.match(masked_sql, pos)
                else f"{{{key}}}"
            )
    return "".join(template_parts) + _escape_braces(sql[pos:]), bindings


def _mask_strings_and_comments(sql: str) -> str:
    return _STRING_OR_COMMENT.sub(
        lambda match: ("?" if match[1] else " ") * len(match[0]), sql
    )


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
