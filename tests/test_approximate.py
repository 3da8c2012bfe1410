"""Approximate and sampling queries against exact answers on the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from chartwise.plans import exam_reports, staff


def test_daily_active_users_within_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {r["day"]: r["approx_users"] for r in staff.approx_daily_active_users(spark, root).collect()}
    sessions = spark.read.parquet(f"{root}/connect_session.parquet")
    exact = {r[0]: r[1] for r in sessions.groupBy(F.to_date("create_dttm")).agg(F.count_distinct("user_id")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[d] - exact[d]) / exact[d] for d in exact if exact[d]]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_session_quantiles_have_close_ranks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = staff.approx_session_duration_quantiles(spark, root).collect()
    rows = spark.read.parquet(f"{root}/connect_session.parquet").filter(F.col("end_dttm").isNotNull()).select(
        "session_id", "session_type", "create_dttm", "end_dttm").distinct()
    durations = {}
    for r in rows.collect():
        durations.setdefault(r["session_type"], []).append(int((r["end_dttm"] - r["create_dttm"]).total_seconds()))
    for r in got:
        vals = sorted(durations[r["session_type"]])
        n = len(vals)
        assert r["n_sessions"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fraction = 0.2
    full = exam_reports.exam_conversion(spark, root).count()
    a = exam_reports.sample_converted_rows(spark, root, fraction=fraction, seed=5).collect()
    b = exam_reports.sample_converted_rows(spark, root, fraction=fraction, seed=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    bound = 4 * math.sqrt(full * fraction * (1 - fraction)) + 1
    assert abs(len(a) - full * fraction) <= bound


def test_patients_per_target_within_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = exam_reports.approx_patients_per_target(spark, root).collect()
    conv = exam_reports.exam_conversion(spark, root, days=365)
    exact = {tuple(r[:3]): r[3] for r in conv.groupBy("epic_exam_area", "epic_data_element", "epic_cui").agg(
        F.count_distinct("mrn")).collect()}
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r[0], r[1], r[2])]
        assert abs(r["approx_patients"] - e) <= 0.10 * e
