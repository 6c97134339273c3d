"""Reading and publishing stored datasets.

A published table is a catalog table over a versioned Parquet folder.  Each
publish writes a complete new version next to the old ones and then switches
the table's location in one catalog call, so a reader of the table sees either
the previous or the new version, never a half-written folder.  Old versions
are left for readers still holding them.
"""

from __future__ import annotations

import math
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# A task that takes this many rows in a shuffle sorts them in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw events table: nine text fields plus file lineage columns."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """A catalog table by name, or a Parquet dataset by path."""
    if _NAME.match(source):
        return spark.read.table(source)
    return spark.read.parquet(source)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put checkpoints and published tables here; the folder must be visible
    to every executor.  When the session names none, a ``_checkpoints`` folder
    in the session's warehouse directory (shared storage by design) is set as
    the checkpoint directory; no machine-local default is taken.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(warehouse + "/_checkpoints")
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut.

    Used where several later passes read the same intermediate result, so an
    executor lost later re-reads the checkpoint instead of recomputing.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_tasks(stored: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """How many tasks should share a shuffle of all rows of a stored table; None where the session's own number is enough.

    A fixed number of tasks would need more memory each as the table grows.
    Parquet files know their number of rows, so counting them reads no data.
    """
    needed = math.ceil(stored.count() / rows_per_task)
    return needed if needed > int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def new_version() -> str:
    """A sortable, unique folder name for one published version."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(_check_name(name))


def publish(df: DataFrame, name: str, root: str, version: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Writes ``df`` as a new version under ``root/name`` and points table ``name`` at it.

    Returns the version's path.  ``version`` must be new for the table; the
    default is a fresh unique name.
    """
    spark = df.sparkSession
    _check_name(name)
    path = f"{root.rstrip('/')}/{name.replace('.', '/')}/v={version or new_version()}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return path


def current_location(spark: SparkSession, name: str) -> str | None:
    """Folder the table currently reads, or None when it does not exist."""
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_check_name(name)}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def ensure_namespace(spark: SparkSession, schema: str, comment: str | None = None) -> tuple[str, str]:
    """Creates the schema if needed, makes it current, and returns (catalog, schema)."""
    _check_name(schema)
    statement = f"CREATE SCHEMA IF NOT EXISTS {schema}"
    if comment:
        statement += " COMMENT '" + comment.replace("'", "\\'") + "'"
    spark.sql(statement)
    spark.catalog.setCurrentDatabase(schema)
    return spark.catalog.currentCatalog(), spark.catalog.currentDatabase()


def tag_table(spark: SparkSession, name: str, comment: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Records a description and properties (layer, quality, grain, target column) on a table."""
    _check_name(name)
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS '" + comment.replace("'", "\\'") + "'")
    if properties:
        pairs = ", ".join(
            "'" + k.replace("'", "\\'") + "' = '" + str(v).replace("'", "\\'") + "'" for k, v in properties.items()
        )
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_check_name(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


__all__ = [
    "current_location",
    "ensure_namespace",
    "new_version",
    "publish",
    "read_raw_events",
    "read_table",
    "shared_folder",
    "shuffle_tasks",
    "table_exists",
    "table_properties",
    "tag_table",
]
