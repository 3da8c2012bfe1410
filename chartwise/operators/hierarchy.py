"""Trees stored as adjacency lists (``event_id``, ``parent_event_id``).

``flatten_three_levels`` reads a fixed-depth tree with two equi-joins.
``resolve_roots`` follows parent links to any depth with pointer jumping:
each round replaces a node's pointer by its pointer's pointer, so a chain of
depth d resolves in about log2(d) rounds, each a single shuffle join.  The
state is written to the shared folder every round, so lineage stays
short and a lost executor costs one round, not the whole chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.session import staged


def flatten_three_levels(
    top: DataFrame, middle: DataFrame, bottom: DataFrame,
    id_col: str = "event_id", parent_col: str = "parent_event_id", chosen: Column | None = None,
) -> DataFrame:
    """Join top -> middle -> bottom rows through parent links.

    Inputs must carry ``id_col`` and ``parent_col`` under the prefixes
    ``t_``, ``m_`` and ``b_`` (for example ``t_event_id``).  A middle row may
    not be its own top (the ids must differ); NULL ids match nothing.  Every
    matching triple is one output row.

    The upper two levels are written first, so Spark knows how few middle rows are left before it reads
    the bottom level: it sends them to the bottom rows if they are small, and otherwise drops bottom rows
    by a Bloom filter of their parents before any shuffle. It only builds that filter from rows under a
    condition, so ``chosen`` repeats the one that selected the top rows.
    """
    tm = top.join(
        middle,
        (F.col(f"m_{parent_col}") == F.col(f"t_{id_col}"))
        & (F.col(f"m_{id_col}") != F.col(f"t_{id_col}")),
        "inner",
    )
    tm = staged(tm, "upper-levels")
    if chosen is not None:
        tm = tm.filter(chosen)
    return tm.join(bottom, F.col(f"b_{parent_col}") == F.col(f"m_{id_col}"), "inner")


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Root and depth of every node of a forest given as (``node``, ``parent``).

    ``edges`` has one row per node; ``parent`` is NULL for a root.  Returns
    ``node``, ``root``, ``depth`` and ``in_cycle``; nodes on a cycle or
    leading into one get NULL root and depth.

    Stopping rule: depths along a chain are contiguous, so once a round
    resolves no new node, every node still unresolved is on or behind a cycle.
    """
    state = staged(edges.select(
        "node",
        F.col("parent").alias("ptr"),
        F.when(F.col("parent").isNull(), F.col("node")).alias("root"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
    ), "tree")
    unresolved = state.filter(F.col("root").isNull()).count()
    while unresolved:
        target = state.select(
            F.col("node").alias("t_node"),
            F.col("ptr").alias("t_ptr"),
            F.col("root").alias("t_root"),
            F.col("dist").alias("t_dist"),
        )
        open_ = state.filter(F.col("root").isNull())
        done = state.filter(F.col("root").isNotNull())
        stepped = open_.join(target, open_["ptr"] == target["t_node"], "left").select(
            "node",
            F.when(F.col("t_root").isNull(), F.col("t_ptr")).alias("ptr"),
            F.col("t_root").alias("root"),
            (F.col("dist") + F.coalesce(F.col("t_dist"), F.lit(0))).alias("dist"),
        )
        state = staged(done.unionByName(stepped), "tree")
        still = state.filter(F.col("root").isNull()).count()
        if still == unresolved:
            break
        unresolved = still
    return state.select(
        "node",
        "root",
        F.when(F.col("root").isNotNull(), F.col("dist")).cast("int").alias("depth"),
        F.col("root").isNull().alias("in_cycle"),
    )
