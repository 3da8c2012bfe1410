"""Reshaping: dynamic pivots, their long cell grid, name discovery and ordering."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys of one row of the wide exam output.
PIVOT_KEYS = ["mrn", "csn", "result_datetime"]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def discover_names(df: DataFrame, name_col: str, key_cols: Sequence[str]) -> list[str]:
    """Distinct non-NULL names of ``name_col``, sorted by code point, checked for clashes.

    Raises when two names differ only in case (Spark resolves columns ignoring case), or when a name equals a
    key column ignoring case.
    """
    distinct = df.filter(F.col(name_col).isNotNull()).select(name_col).distinct()
    found = [r[0] for r in distinct.collect()]
    seen: dict[str, str] = {}
    for name in found:
        low = name.lower()
        if low in seen:
            raise ValueError(f"pivot names {seen[low]!r} and {name!r} differ only in case")
        seen[low] = name
    clash = {k.lower() for k in key_cols} & set(seen)
    if clash:
        raise ValueError(f"pivot name equals a key column: {sorted(seen[c] for c in clash)}")
    return sorted(found)


def pivot_wide(df: DataFrame, keys: Sequence[str], name_col: str, value_col: str,
               names: Sequence[str], fill: str = "") -> DataFrame:
    """One row per key tuple, one column per name holding the greatest value; blanks are ``fill``.

    The name list is given, so Spark skips its own discovery job; an empty
    list gives an empty frame of the keys.
    """
    if not names:
        return df.select(*keys).filter(F.lit(False))
    wide = df.groupBy(*keys).pivot(name_col, list(names)).agg(F.max(F.col(value_col).cast("string")))
    return wide.select(
        *keys, *[F.coalesce(F.col(_q(n)), F.lit(fill)).alias(n) for n in names]
    )


def cell_grid(df: DataFrame, keys: Sequence[str], name_col: str, value_col: str, fill: str = "") -> DataFrame:
    """Every key tuple against every name, with the greatest value or ``fill``.

    A key tuple's values travel as one map, so the number of names is not bound by what a table
    can hold in columns.  NULL names are left out.
    """
    named = df.filter(F.col(name_col).isNotNull())
    names = [r[0] for r in named.select(name_col).distinct().orderBy(name_col).collect()]
    cells = named.groupBy(*keys, name_col).agg(F.max(F.col(value_col).cast("string")).alias("_value"))
    rows = cells.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(name_col, "_value"))).alias("_cells"))
    every = F.explode(F.lit(names).cast("array<string>")).alias(name_col)
    return rows.select(*keys, "_cells", every).select(
        *keys, name_col, F.coalesce(F.try_element_at("_cells", F.col(name_col)), F.lit(fill)).alias("cell"))


def first_seen_order(df: DataFrame, name_col: str, time_col: str) -> DataFrame:
    """Distinct non-NULL names with their earliest time and 1-based position in time order.

    Ties and NULL times are ordered by name.  The window runs over one row
    per name, a set bounded by the number of names.
    """
    firsts = df.filter(F.col(name_col).isNotNull()).groupBy(name_col).agg(
        F.min(time_col).alias("first_seen")
    )
    w = Window.orderBy(F.col("first_seen").asc_nulls_last(), F.col(name_col).asc())
    return firsts.select(name_col, "first_seen", F.row_number().over(w).cast("int").alias("position"))
