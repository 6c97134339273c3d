"""Typing, quality rules and quarantine of raw event rows.

Typing and rules are row-wise (``select`` / ``filter``), need no shuffle and
work unchanged on a streaming DataFrame.  ``rule_violation_counts`` is a single
global aggregate whose partial sums are combined map-side.  Only
``split_repeated`` and ``without_redeliveries`` compare rows with each other.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import (
    category_levels,
    normalize_event_type,
    normalize_label,
    normalize_token,
    parse_event_time,
    parse_id,
    parse_price,
    price_band,
    session_key,
    utc_date,
    utc_hour,
)
from cartlens.schemas import CLEAN_COLUMNS, EVENT_TYPES, RAW_FIELDS, RULE_NAMES
from cartlens.sources.tables import checkpointed

RAW_PREFIX = "raw_"
# Size of the table that picks repeated rows; it has at most a 64th of 2 ** FILTER_BITS rows.
FILTER_BITS = 26


def quality_rules() -> dict[str, Column]:
    """The six named rules over typed columns; a NULL result counts as a failure."""
    conditions = {
        "valid_time": F.col("event_ts").isNotNull(),
        "valid_event_type": F.col("event_type").isin(*EVENT_TYPES),
        "valid_product": F.col("product_id").isNotNull(),
        "valid_user": F.col("user_id").isNotNull(),
        "session_present": F.col("user_session").isNotNull(),
        "valid_price": F.col("price").isNotNull() & (F.col("price") > 0),
    }
    return {name: F.coalesce(conditions[name], F.lit(False)) for name in RULE_NAMES}


def _lineage(raw: DataFrame) -> list[Column]:
    cols = set(raw.columns)
    path = F.col("source_file_path") if "source_file_path" in cols else F.lit(None).cast("string")
    processed = (
        F.col("processing_timestamp") if "processing_timestamp" in cols else F.current_timestamp()
    )
    extra = [F.col("source_file"), path.alias("source_file_path"), processed.alias("processing_timestamp")]
    if "file_modified_at" in cols:
        extra.append(F.col("file_modified_at"))
    elif "source_file_modification_time" in cols:
        extra.append(F.col("source_file_modification_time").alias("file_modified_at"))
    return extra


def typed_events(raw: DataFrame) -> DataFrame:
    """Adds typed, normalised and derived columns; keeps the raw text as ``raw_*``.

    The raw table carries the nine text fields plus ``source_file``; lineage
    columns that it lacks (file path, processing time) are filled in.
    """
    renamed = raw.select(
        *[F.col(name).alias(RAW_PREFIX + name) for name in RAW_FIELDS], *_lineage(raw)
    )
    r = {name: F.col(RAW_PREFIX + name) for name in RAW_FIELDS}
    code = normalize_label(r["category_code"])
    level_1, level_2 = category_levels(code)
    typed = renamed.select(
        "*",
        parse_event_time(r["event_time"]).alias("event_ts"),
        normalize_event_type(r["event_type"]).alias("event_type"),
        parse_id(r["product_id"]).alias("product_id"),
        parse_id(r["category_id"]).alias("category_id"),
        code.alias("category_code"),
        level_1.alias("category_level_1"),
        level_2.alias("category_level_2"),
        normalize_label(r["brand"]).alias("brand"),
        parse_price(r["price"]).alias("price"),
        parse_id(r["user_id"]).alias("user_id"),
        normalize_token(r["user_session"]).alias("user_session"),
        session_key(r["user_id"], r["user_session"]).alias("session_id"),
    )
    ts = F.col("event_ts")
    return typed.select(
        "*",
        price_band(F.col("price")).alias("price_band"),
        utc_date(ts).alias("event_date"),
        F.year(utc_date(ts)).alias("event_year"),
        F.month(utc_date(ts)).alias("event_month"),
        utc_hour(ts).alias("event_hour"),
    )


def passes_all(rules: Mapping[str, Column] | None = None) -> Column:
    """Conjunction of the rules."""
    rules = quality_rules() if rules is None else rules
    condition = F.lit(True)
    for rule in rules.values():
        condition = condition & rule
    return condition


def enforce_rules(typed: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Keeps rows passing every rule; works on batch and streaming input."""
    return typed.filter(passes_all(rules))


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw rows to clean events: typed, rule-checked, repeats kept."""
    return enforce_rules(typed_events(raw)).select(*CLEAN_COLUMNS)


def split_repeated(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``raw`` in two parts: rows that share all raw text fields with another row, and rows that don't.

    Only hashes are shuffled to find them.  A table of fixed size then picks the
    rows, so a few others can get into the first part by chance, but no repeated
    row gets into the second.
    """
    hashed = F.xxhash64(*RAW_FIELDS)
    place = hashed.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    block, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    again = raw.select(hashed.alias("hash"), block.alias("block"), bit.alias("bit")).repartition("hash").groupBy("hash", "block", "bit").count().filter("count > 1")
    marks = checkpointed(again.groupBy("block").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    marked = raw.join(F.broadcast(marks), block == F.col("block"), "left")
    repeated = F.coalesce(F.getbit("bits", bit), F.lit(0)) == 1
    return marked.filter(repeated).select(*raw.columns), marked.filter(~repeated).select(*raw.columns)


def without_redeliveries(raw: DataFrame) -> DataFrame:
    """Clean events without the copies that re-delivered files bring in.

    Rows are copies when all their raw text fields are equal.  The file that
    holds most copies keeps its rows, since repeats within a file may be real
    events; the copies in other files go.
    """
    repeated, single = split_repeated(raw)
    repeated = checkpointed(repeated)
    per_file = repeated.groupBy(*RAW_FIELDS, "source_file").agg(F.count(F.lit(1)).alias("copies"))
    # One row per file that holds the event.
    ranked = Window.partitionBy(*RAW_FIELDS).orderBy(F.desc("copies"), "source_file")
    extra = per_file.withColumn("place", F.row_number().over(ranked)).filter("place > 1").drop("copies", "place")
    again = extra.select(*[F.col(c).alias(f"again_{c}") for c in extra.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"again_{c}")) for c in extra.columns])
    return clean_events(single).unionByName(clean_events(repeated.join(again.hint("merge"), same, "left_anti")))


def rejected_events(raw: DataFrame) -> DataFrame:
    """Raw rows failing at least one rule, with the names of every failed rule.

    Together with ``clean_events`` it holds each raw row exactly once.
    """
    rules = quality_rules()
    failed = F.filter(
        F.array(*[F.when(~cond, F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    typed = typed_events(raw)
    return typed.filter(~passes_all(rules)).select(
        *[F.col(RAW_PREFIX + name).alias(name) for name in RAW_FIELDS],
        "source_file",
        failed.alias("failed_rules"),
    )


def rule_violation_counts(raw: DataFrame) -> DataFrame:
    """Failing and passing raw-row counts per rule, six rows in rule order."""
    rules = quality_rules()
    typed = typed_events(raw)
    totals = typed.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~cond).alias(name) for name, cond in rules.items()],
    )
    stacked = totals.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.lit(name).alias("rule"), F.col(name).alias("failing_rows"))
                    for i, name in enumerate(rules)
                ]
            )
        ).alias("r"),
    )
    return stacked.select(
        F.col("r.rule").alias("rule"),
        F.col("r.failing_rows").alias("failing_rows"),
        (F.col("_rows") - F.col("r.failing_rows")).alias("passing_rows"),
    )
