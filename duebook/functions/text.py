"""Column expressions for parsing and formatting strings."""

from __future__ import annotations

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, trim, when

from duebook.defaults import MISSING
from duebook.functions.logic import any_of


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that ``F.col`` does not parse dots as nested field access."""
    return col("`" + name.replace("`", "``") + "`")


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty or ``NA``."""
    trimmed = trim(text)
    return when(~trimmed.isin("", MISSING), trimmed)


def format_value(value: Column) -> Column:
    """Cast a value to string, replacing null with ``NA``."""
    return coalesce(value.cast("string"), lit(MISSING))


def fill_template(template: str, /, **fields: Column) -> Column:
    """Fill the ``{name}`` placeholders in a template. Null fields render as ``NA``, so the result is never null."""
    parts = []
    for literal, name, format_spec, conversion in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in fields or format_spec or conversion:
            raise ValueError(
                f"template {template!r} may only use the plain fields {sorted(fields)}"
            )
        parts.append(format_value(fields[name]))
    return concat(*parts)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal substrings, ignoring word boundaries."""
    return any_of(text.contains(substring) for substring in substrings)
