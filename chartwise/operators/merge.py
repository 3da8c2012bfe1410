"""Merging the values of a group into one text, in a stated order."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ordered_text(value: str, sep: str, order_by: Sequence[str], distinct: bool = False,
                 empty: str | None = "") -> Column:
    """Aggregate: the group's non-NULL ``value`` texts joined by ``sep`` in ``order_by`` order.

    ``order_by`` items are SQL sort items over column names, such as
    ``"result_title ASC NULLS LAST"``.  Repeated values stay unless
    ``distinct``; a group with no value gives ``empty`` (NULL when None).
    """
    sep_sql = "'" + sep.replace("'", "\\'") + "'"
    body = ("DISTINCT " if distinct else "") + _quote(value)
    expr = f"listagg({body}, {sep_sql}) WITHIN GROUP (ORDER BY {', '.join(order_by)})"
    agg = F.expr(expr)
    return agg if empty is None else F.coalesce(agg, F.lit(empty))


def sorted_text(value: str, sep: str = ", ", distinct: bool = False, empty: str | None = "") -> Column:
    """Aggregate: the group's values sorted ascending by code point, joined by ``sep``."""
    return ordered_text(value, sep, [f"{_quote(value)} ASC"], distinct=distinct, empty=empty)
