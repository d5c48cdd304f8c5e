"""Relational jobs against their reference SQL run by DuckDB."""

import math
import os

import duckdb
import pytest

from wildedge.operators.polygons import DuplicateOutlineError
from wildedge.plans import jobs
from wildedge.plans.oracles import oracle_queries


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _folders(root):
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, data_root, name):
    sql = oracle_queries()[name]
    for folder in _folders(os.path.dirname(f"{data_root}/x")):
        con = duckdb.connect()
        for t in ("cover_values", "polygon_geoms", "wui_config"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        try:
            got_df = getattr(jobs, name)(spark, folder)
        except DuplicateOutlineError:
            # right only if outlines of this very product repeat; then SQL has no answer
            repeated = {r["product"] for r in jobs.duplicate_keys(spark, folder).collect()}
            assert name.removeprefix("dense_") in repeated
            continue
        rel = con.sql(sql)
        assert got_df.columns == rel.columns
        assert _rows(tuple(r) for r in got_df.collect()) == _rows(rel.fetchall())
