import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlens.operators import features
from cartlens.schemas import LABEL, NUMERIC_INPUTS


def planted(spark, n=600, seed=11):
    """Made-up cart sessions whose label depends on removals and duration."""
    rng = np.random.default_rng(seed)
    remove = rng.integers(0, 4, n)
    duration = rng.integers(0, 3600, n)
    score = 1.5 * remove - duration / 1200 + rng.normal(0, 0.5, n)
    label = (score > 0).astype("int32")
    pdf = pd.DataFrame({
        "session_id": [f"s{i}" for i in range(n)],
        LABEL: label,
        **{c: rng.integers(0, 5, n).astype("float64") for c in NUMERIC_INPUTS},
        "first_category": rng.choice(["toys", "home", "audio"], n),
        "first_price_range": rng.choice(["01_bajo_<10", "02_medio_10_49.99"], n),
    })
    pdf["remove_count"] = remove.astype("float64")
    pdf["duration_seconds"] = duration.astype("float64")
    return spark.createDataFrame(pdf)


def test_split_is_stable_and_complete(spark):
    df = planted(spark, n=2000)
    a = df.withColumn("s", features.split_column()).select("session_id", "s")
    b = df.repartition(7).withColumn("s", features.split_column()).select("session_id", "s")
    assert a.exceptAll(b).count() == 0
    share = a.filter("s = 'test'").count() / 2000
    assert abs(share - 0.2) < 4 * (0.16 / 2000) ** 0.5 + 1 / 2000


def test_weights_and_refusals(spark):
    df = planted(spark, n=300)
    w = features.with_class_weights(df)
    sums = {r[LABEL]: r.s for r in w.groupBy(LABEL).agg(F.sum("weight").alias("s")).collect()}
    assert sums[0] == pytest.approx(150.0) and sums[1] == pytest.approx(150.0)
    with pytest.raises(ValueError):
        features.with_class_weights(df.filter(F.col(LABEL) == 1))
    with pytest.raises(ValueError):
        features.select_features(df, numeric=("event_count", "view_count"))
