"""Target suggestions for unmapped result kinds, learned from already-mapped results.

A multinomial naive Bayes model over word features: words of the result
title (``t:``) and of its values (``v:``).  Training counts how often each
feature occurs with each target element among mapped results; an unmapped
result kind is scored against every target that shares at least one of its
features, and its best ``top`` targets are suggested for a person to review.

Everything is a grouped count or an equi-join on a feature: the model has
one row per (feature, target) and is bounded by the crosswalk's targets
times the vocabulary, and no pair of result rows is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise import config
from chartwise.functions import temporal
from chartwise.operators.joins import anti_join
from chartwise.plans.conversion import flatten_event_tree_frames, map_results, usable_crosswalk
from chartwise.sources.tables import Tables

TARGET = ["epic_exam_area", "epic_data_element", "epic_cui"]
KIND = ["form_name", "section_name", "event_cd", "result_title"]


def _words(c: str, tag: str):
    parts = F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda w: F.length(w) > 0), lambda w: F.concat(F.lit(tag), w))


def _features(df: DataFrame) -> DataFrame:
    """Adds ``_feat``: distinct words of the title and of the value, lower-cased and tagged."""
    return df.withColumn("_feat", F.array_distinct(F.concat(_words("result_title", "t:"), _words("result_val", "v:"))))


def suggest_targets(training: DataFrame, queries: DataFrame, key_cols, top: int = 3) -> DataFrame:
    """Best ``top`` targets per query key.

    ``training`` has ``result_title``, ``result_val`` and the target columns;
    ``queries`` has ``key_cols``, ``result_title`` and ``result_val``.
    """
    # Targets may lack a part. Structs with equal parts are equal, NULL ones included.
    training = training.withColumn("target", F.struct(*TARGET))
    train = _features(training).select("target", F.explode("_feat").alias("feature"))
    model = train.groupBy("feature", "target").agg(F.count(F.lit(1)).alias("c"))
    per_target = train.groupBy("target").agg(F.count(F.lit(1)).alias("n_t"))
    n_vocab = train.select("feature").distinct().count()
    n_rows = training.count()
    rows_per_target = training.groupBy("target").agg(F.count(F.lit(1)).alias("rows_t"))
    stats = per_target.join(rows_per_target, "target").select(
        "target",
        F.log(F.col("n_t") + F.lit(n_vocab)).alias("log_norm"),
        F.log(F.col("rows_t") / F.lit(max(n_rows, 1))).alias("log_prior"),
    )
    # Query kinds may hold NULL key parts; one text key keeps them joinable.
    queries = queries.withColumn("_k", F.to_json(F.struct(*[F.col(c) for c in key_cols])))
    kinds = queries.select("_k", *key_cols).distinct()
    qf = _features(queries).select("_k", F.explode("_feat").alias("feature")).groupBy(
        "_k", "feature"
    ).agg(F.count(F.lit(1)).alias("w"))
    weight = qf.groupBy("_k").agg(F.sum("w").alias("w_total"))
    shared = qf.join(model, "feature").groupBy("_k", "target").agg(
        F.sum(F.col("w") * F.log(F.col("c") + 1)).alias("s_shared")
    )
    scored = shared.join(weight, "_k").join(stats, "target").select(
        "_k", "target.*",
        (F.col("s_shared") - F.col("w_total") * F.col("log_norm") + F.col("log_prior")).alias("score"),
    )
    w = Window.partitionBy("_k").orderBy(
        F.col("score").desc(), *[F.col(c).asc_nulls_last() for c in TARGET]
    )
    best = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return best.join(kinds, "_k").drop("_k")


def suggest_crosswalk_targets(spark: SparkSession, root: str, as_of=None, file: str = config.EXAM_MAP,
                              days: int = 365, top: int = 3) -> DataFrame:
    """Suggested target elements for charted result kinds that the crosswalk does not map."""
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    mapping = usable_crosswalk(t.code_map_csv, file)
    flat = flatten_event_tree_frames(t.clinical_event, as_of, days)
    mapped = map_results(flat, mapping)
    keys = mapping.select(
        F.col("event_code").alias("event_cd"), F.col("cerner_form").alias("form_name"),
        F.col("cerner_section").alias("section_name"),
    ).distinct()
    unmapped = anti_join(flat, keys, ["event_cd", "form_name", "section_name"])
    return suggest_targets(mapped, unmapped, KIND, top).select(*KIND, "rank", *TARGET, "score")
