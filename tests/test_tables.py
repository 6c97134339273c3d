import os

from pyspark.sql import functions as F

from cartlens.plans.refresh import CART_FEATURES, MONTHLY, QUARANTINE, SESSIONS, refresh_all
from cartlens.sources.tables import current_location, ensure_namespace, publish, table_properties, tag_table
from tests.helpers import golden_raw


def test_publish_switches_location_atomically(spark, workdir):
    name = "t_" + os.path.basename(workdir).replace("-", "_")
    first = publish(spark.range(3), name, workdir)
    assert spark.read.table(name).count() == 3
    second = publish(spark.range(5), name, workdir)
    assert first != second and current_location(spark, name).endswith(second.split("/")[-1])
    assert spark.read.table(name).count() == 5
    # The previous version is left in place for readers still holding it.
    assert spark.read.parquet(first).count() == 3


def test_tags_and_namespace(spark, workdir):
    catalog, schema = ensure_namespace(spark, "shop_analytics", "Shop analytics tables")
    try:
        assert schema == "shop_analytics"
        name = "shop_analytics.tagged_" + os.path.basename(workdir).replace("-", "_")
        publish(spark.range(1), name, workdir)
        tag_table(spark, name, "A test table", {"layer": "gold", "target": "label_abandonment"})
        props = table_properties(spark, name)
        assert props["layer"] == "gold" and props["target"] == "label_abandonment"
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_refresh_all_publishes_every_table(spark, workdir):
    tables = refresh_all(golden_raw(spark), workdir)
    assert tables[QUARANTINE].count() == 7
    assert tables[SESSIONS].count() == 4
    assert tables[CART_FEATURES].count() == 3
    assert [r.cohort_month for r in tables[MONTHLY].collect()] == ["2024-01", "2024-02"]
    assert table_properties(spark, CART_FEATURES)["target"] == "label_abandonment"
    # Rerunning replaces the tables rather than appending to them.
    again = refresh_all(golden_raw(spark), workdir)
    assert again[SESSIONS].count() == 4
    assert again[SESSIONS].filter(F.col("has_cart")).count() == 3


def test_cluster_settings_scale_with_input():
    from cartlens.session import cluster_settings

    small = cluster_settings(10 * 2**20, cores=16)
    large = cluster_settings(100 * 2**40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.enabled"] == "true"
