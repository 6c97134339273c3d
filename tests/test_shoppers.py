import itertools
from collections import Counter

from cartlens import jobs
from cartlens.operators import cleaning, evaluation, features
from cartlens.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS, RAW_FIELDS
from tests.helpers import FILE_A, FILE_B, raw_rows


def test_redelivered_events_stay_as_often_as_in_their_fullest_file(spark):
    a, b = raw_rows(spark, FILE_A, "a"), raw_rows(spark, FILE_B, "b")
    again = raw_rows(spark, FILE_A, "a-again").filter("event_type != 'purchase'")
    raw = a.unionByName(b).unionByName(again).unionByName(again.limit(3))
    per_file = Counter(tuple(r) for r in raw.select(*RAW_FIELDS, "source_file").collect())
    most = {}
    for row, n in per_file.items():
        most[row[:-1]] = max(most.get(row[:-1], 0), n)
    expected = raw.limit(0)
    rows = list(itertools.chain.from_iterable([(*row, "any", None)] * n for row, n in most.items()))
    expected = cleaning.clean_events(spark.createDataFrame(rows, expected.schema))
    same = [c for c in expected.columns if c not in ("source_file", "source_file_path", "processing_timestamp")]
    found = cleaning.without_redeliveries(raw).select(same)
    assert found.count() == expected.count() > 10
    assert found.exceptAll(expected.select(same)).count() == 0


def test_first_cart_features_ignore_later_events(spark, data_root):
    events = jobs.clean(spark, f"{data_root}/sf0.001").cache()
    found = {r.session_id: r for r in features.features_at_first_cart(events).collect()}
    sessions = {}
    for e in events.select("session_id", "event_ts", "event_type", "product_id", "price").collect():
        sessions.setdefault(e.session_id, []).append(e)
    checked = 0
    for key, rows in sessions.items():
        carts = [e.event_ts for e in rows if e.event_type == "cart"]
        bought = [e.event_ts for e in rows if e.event_type == "purchase"]
        if not carts or (bought and min(bought) < min(carts)):
            assert key not in found
            continue
        known = [e for e in rows if e.event_ts <= min(carts) and e.event_type != "purchase"]
        row = found[key]
        assert (row.cart_ts, row.label_abandonment) == (min(carts), int(not bought))
        assert row.duration_seconds == (min(carts) - min(e.event_ts for e in known)).total_seconds()
        assert row.cart_count == sum(e.event_type == "cart" for e in known)
        assert row.view_count == sum(e.event_type == "view" for e in known)
        assert row.distinct_products == len({e.product_id for e in known})
        assert row.max_event_price == float(max(e.price for e in known))
        checked += 1
    assert checked == len(found) > 50


def test_drift_equals_largest_distribution_gap(spark, data_root):
    rows = jobs.cart_feature_table(spark, f"{data_root}/sf0.001").cache()
    local = rows.toPandas()
    new = local.cohort_month == local.cohort_month.max()
    found = {r.input: r for r in evaluation.input_drift(rows).collect()}
    assert set(found) == {*NUMERIC_INPUTS, *CATEGORICAL_INPUTS}
    for name, row in found.items():
        assert (row.earlier_rows, row.latest_rows) == ((~new).sum(), new.sum())
        earlier, latest = local[name][~new], local[name][new]
        if name in NUMERIC_INPUTS:
            gap = max(abs((earlier <= x).mean() - (latest <= x).mean()) for x in local[name].unique())
            assert row.label_gap is None and abs(row.numeric_gap - gap) < 1e-9
        else:
            gap = sum(abs((earlier == x).mean() - (latest == x).mean()) for x in local[name].unique()) / 2
            assert row.numeric_gap is None and abs(row.label_gap - gap) < 1e-9
    only = evaluation.input_drift(rows.filter(rows.cohort_month == local.cohort_month.max())).collect()
    assert len(only) == 14 and all(r.numeric_gap is None and r.label_gap is None for r in only)


def test_early_warning_models_report_split_and_best(spark, data_root, workdir):
    rows = jobs.train_early_warning_models(spark, f"{data_root}/sf0.001", f"{workdir}/runs").collect()
    assert [r.is_best for r in rows].count(True) == 1 and len(rows) == 2
    for row in rows:
        assert row.sessions == row.train_rows + row.test_rows > row.test_rows > 0
        assert all(0 <= row[m] <= 1 for m in ("auc_roc", "auc_pr", "accuracy", "precision", "recall", "f1"))
    assert spark.read.parquet(f"{workdir}/runs").count() == 2


def test_only_repeated_rows_are_compared(spark, data_root):
    raw = jobs.raw_events(spark, f"{data_root}/sf0.001")
    repeated, single = cleaning.split_repeated(raw)
    assert raw.exceptAll(repeated.unionAll(single)).count() == 0 and repeated.count() + single.count() == raw.count()
    copies = raw.groupBy(*RAW_FIELDS).count().filter("count > 1").agg({"count": "sum"}).first()[0]
    assert single.select(RAW_FIELDS[0]).count() == single.select(*RAW_FIELDS).distinct().count()
    assert copies <= repeated.count() < 1.1 * copies
    assert single.select(*RAW_FIELDS).intersect(repeated.select(*RAW_FIELDS)).count() == 0
