import re

from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.operators.sessions import SEPARATE_PASS, summarize_sessions
from cartlens.sources.tables import shuffle_tasks

OPEN = ("first_category", "first_price_range")


def test_both_rollup_plans_agree(spark, data_root, workdir):
    clean = jobs.clean(spark, f"{data_root}/sf0.01")
    clean.write.parquet(f"{workdir}/clean")
    stored = spark.read.parquet(f"{workdir}/clean")
    one = summarize_sessions(stored)
    two = summarize_sessions(stored, first_touch=SEPARATE_PASS)
    fixed = [c for c in one.columns if c not in OPEN]
    assert one.select(fixed).exceptAll(two.select(fixed)).count() == 0
    assert two.select(fixed).exceptAll(one.select(fixed)).count() == 0
    # The entry point, open among tied first events, must be some event at the session start.
    firsts = stored.select(
        "session_id", F.col("event_ts").alias("session_start"),
        F.col("category_level_1").alias("first_category"), F.col("price_band").alias("first_price_range"),
    )
    for rolled in (one, two):
        missing = rolled.select("session_id", "session_start", *OPEN).join(
            firsts, ["session_id", "session_start", *OPEN], "left_anti"
        )
        assert missing.count() == 0


def test_no_python_in_plans(spark, data_root):
    plan = jobs.session_table(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_needs_no_shuffle(spark, data_root):
    from cartlens.operators import cleaning

    raw = spark.read.parquet(f"{data_root}/sf0.01/shop_events.parquet")
    assert "Exchange" not in _plan(cleaning.clean_events(raw))


def test_rollup_shuffles_twice_without_join(spark, data_root):
    from cartlens.operators import cleaning

    raw = spark.read.parquet(f"{data_root}/sf0.01/shop_events.parquet")
    plan = _plan(summarize_sessions(cleaning.clean_events(raw)))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Join" not in plan
    # The first shuffle is keyed by session and value, which spreads a hot session.
    first = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line][-1]
    assert "product_id" in first and "session_id" in first


def test_session_timeline_against_brute_force(spark, data_root):
    from cartlens.operators.sessions import session_timeline

    clean = jobs.clean(spark, f"{data_root}/sf0.01")
    got = session_timeline(clean, bucket_seconds=600).toPandas()
    pdf = clean.select("session_id", "event_ts").toPandas().sort_values(["session_id", "event_ts"])
    pdf["gap"] = pdf.groupby("session_id").event_ts.diff().dt.total_seconds()
    assert len(got) == len(pdf)
    for (sid, g_got), (_, g_want) in zip(got.groupby("session_id"), pdf.groupby("session_id")):
        g_got = g_got.sort_values("seq")
        assert list(g_got.seq) == list(range(1, len(g_got) + 1))
        assert list(g_got.event_ts) == list(g_want.event_ts)
        assert g_got.gap_seconds.isna().iloc[0]
        assert list(g_got.gap_seconds.iloc[1:].astype(int)) == list(g_want.gap.iloc[1:].astype(int))


def test_rollup_gathers_nothing_before_its_first_shuffle(spark, data_root):
    # What a task collects before a shuffle grows with the part of the files that it scans.
    plan = _plan(jobs.session_table(spark, f"{data_root}/sf0.001")).split("\n")
    first = max(i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line)
    below = "\n".join(plan[first:])
    assert "Scan parquet" in below
    assert not any(step in below for step in ("Aggregate", "Expand", "Sort", "Window"))


def test_more_tasks_share_the_rollup_of_a_larger_table(spark, data_root, workdir, monkeypatch):
    spark.range(1000).write.parquet(f"{workdir}/stored")
    stored = spark.read.parquet(f"{workdir}/stored")
    assert shuffle_tasks(stored) is None
    assert shuffle_tasks(stored, rows_per_task=90) == 12
    small = jobs.session_table(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(jobs, "shuffle_tasks", lambda raw: shuffle_tasks(raw, rows_per_task=raw.count() // 9))
    large = jobs.session_table(spark, f"{data_root}/sf0.001")
    tasks = int(re.search(r"hashpartitioning\(session_id#\d+, (\d+)\), REPARTITION_BY_NUM", _plan(large))[1])
    assert tasks >= 9 and _plan(large).count("REPARTITION_BY_NUM") == 2 and "REPARTITION_BY_NUM" not in _plan(small)
    fixed = [c for c in small.columns if c not in OPEN]
    assert small.select(fixed).exceptAll(large.select(fixed)).isEmpty() and small.count() == large.count()
