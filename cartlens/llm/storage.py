"""Intermediate results as Parquet in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cartlens.sources.tables import shared_folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read back.

    This cuts the lineage as a checkpoint does.  Unlike one, it lets later steps
    read only the columns that they need, and tells the planner how large the
    table is, so that it broadcasts what is small and nothing else.
    """
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
