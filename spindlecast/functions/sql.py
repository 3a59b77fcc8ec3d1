"""Helpers for safely embedding identifiers and literals in SQL expressions."""

import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Return a double literal. A bare `0.7` would be parsed as a decimal, which compares differently at boundaries."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array(expressions: Iterable[str]) -> str:
    """An `array<double>` of the given expressions, which may be none."""
    return f"CAST(array({', '.join(expressions)}) AS array<double>)"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single array or map literal of `data_type`."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its key."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace each column of `df` named in `expressions` with the corresponding SQL expression."""
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )
