"""Atomic storage of a set of products.

A run writes every product into a folder of its own, ``runs/<run_id>/``,
and only then appends a commit record to ``_commits/``. Readers resolve the
latest commit, so they never see products of two runs mixed, and a run that
stops part way leaves no commit: the earlier products stay current and a
rerun starts clean. Earlier run folders are kept (nothing written by another
run is ever deleted).
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
RUNS = "runs"


class NoStoredRun(LookupError):
    """The target holds no committed run."""


def new_run_id() -> str:
    """Sortable run id: UTC time to the microsecond plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_dir(target: str, run_id: str) -> str:
    return f"{target.rstrip('/')}/{RUNS}/{run_id}"


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments as field metadata (kept in the Parquet schema)."""
    for name, text in comments.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


def write_product(df: DataFrame, path: str, sort_by: list[str] | None = None,
                  range_by: list[str] | None = None) -> None:
    """Write one product; ``range_by`` clusters files by lookup columns.

    The last of those should be a key, so that equal or null values of the others
    still spread over several files.
    """
    if range_by:
        df = df.repartitionByRange(*range_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("errorifexists").parquet(path)


def commit(spark: SparkSession, target: str, run_id: str, record: dict) -> None:
    """Publish a finished run by writing its one-row commit record."""
    body = json.dumps({"run_id": run_id, **record}, sort_keys=True, default=str)
    (spark.createDataFrame([(run_id, body)], "run_id string, record string")
     .coalesce(1).write.mode("errorifexists").json(f"{target.rstrip('/')}/{COMMITS}/{run_id}"))


def latest_commit(spark: SparkSession, target: str) -> dict:
    """The record of the most recent committed run (the commit log is tiny)."""
    try:
        log = spark.read.schema("run_id string, record string").json(f"{target.rstrip('/')}/{COMMITS}/*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise NoStoredRun(target) from exc
    rows = log.orderBy(F.col("run_id").desc()).limit(1).collect()
    if not rows:
        raise NoStoredRun(target)
    return json.loads(rows[0].record)


def read_product(spark: SparkSession, target: str, product: str, record: dict | None = None) -> DataFrame:
    """A stored product of the latest (or the given) committed run."""
    record = record or latest_commit(spark, target)
    return spark.read.parquet(f"{run_dir(target, record['run_id'])}/{product}")


def read_keyed(spark: SparkSession, target: str, product: str, record: dict) -> DataFrame:
    """A stored product with its edition as a column, which files of one edition leave out."""
    df = read_product(spark, target, product, record)
    return df if "edition" in df.columns else df.withColumn("edition", F.lit(record["edition"]))
