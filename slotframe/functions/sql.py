"""Helpers for composing Spark SQL expression text. Large per-feature expressions are
written as SQL text and turned into a Column with one ``F.expr`` call, which keeps
plan construction cheap on the driver (one parse instead of thousands of calls)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def expr(text: str, alias: str | None = None) -> Column:
    c = F.expr(text)
    return c.alias(alias) if alias else c



def any_of(parts) -> str:
    parts = list(parts)
    return "(" + " OR ".join(f"({p})" for p in parts) + ")" if parts else "false"


def string_array(values) -> str:
    return "array(" + ", ".join("'" + v.replace("'", "\\'") + "'" for v in values) + ")"


def double_literal(x: float) -> str:
    """A double constant in SQL text that parses back to exactly ``x``."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"
