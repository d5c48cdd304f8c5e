"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from wildedge.session import checkpoint_root


def new_folder(spark, name: str) -> str:
    """A path in the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/wildedge-{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, or to a new place in the shared folder, and read it back.

    This cuts the lineage: work that follows reads the files, so losing an
    executor does not repeat what came before. The files stay until the
    checkpoint folder is emptied.
    """
    path = path or new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
