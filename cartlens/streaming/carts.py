"""Keeps a table of what every shopper's cart holds now, batch by batch.

Each micro-batch is reduced to one row per user and product that it touches: the
latest cart event and the latest removal or purchase.  Such rows merge in any
order, so a late event corrects the cart whenever it comes, and no older
event is read again.  The table is a view that merges the rows of all finished
batches and leaves out products past their lifetime.

A replayed batch is found by its completion record and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlens.operators.baskets import CART_LIFETIME_DAYS, cart_marks, open_carts_sql
from cartlens.operators.cleaning import clean_events
from cartlens.streaming.ingest import BATCH, raw_stream, write_batch_partition
from cartlens.streaming.sessions import last_batch_shown, view_properties


def keep_open_carts(
    spark: SparkSession,
    raw_path: str,
    table: str,
    root: str,
    checkpoint: str,
    lifetime_days: int = CART_LIFETIME_DAYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream that keeps ``table`` (user_id, product_id, added_ts, price) current."""
    path = f"{root.rstrip('/')}/{table.replace('.', '/')}"
    last_batch_shown(spark, table, checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch_shown(spark, table, checkpoint):
            return
        write_batch_partition(cart_marks(clean_events(batch)), path, batch_id)
        marks = f"(SELECT * FROM parquet.`{path.replace('`', '``')}` WHERE {BATCH} <= {batch_id})"
        spark.sql(f"CREATE OR REPLACE VIEW {table} {view_properties(batch_id, checkpoint)} AS {open_carts_sql(marks, lifetime_days)}")

    writer = raw_stream(spark, raw_path, max_files_per_trigger).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
