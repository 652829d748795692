"""Shared fixtures: one local Spark session, test-data folders and DuckDB views."""

from __future__ import annotations

import math
import os

import pandas as pd

import duckdb
import pytest

from frothguard.session import build_session

NaT_TYPE = type(pd.NaT)

TABLES = [
    "flotation_readings", "risk_scores", "circuits", "signal_catalog",
    "experiment_settings", "refinement_variants",
]


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        spark_sql_shuffle_partitions="8",
        spark_driver_memory="8g",
        **{"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, NaT_TYPE):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def assert_same_rows(spark_df, duck_rel, key, *, rel_tol=1e-9, abs_tol=1e-9):
    """Spark result equals the DuckDB result as a bag of rows, by key order."""
    columns = spark_df.columns
    duck_df = duck_rel.df()
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    order = lambda r: (tuple(str(x) for x in _pick(r, columns, key)), tuple(str(x) for x in r))
    got = sorted(rows_of(spark_df, columns), key=order)
    exp = [tuple(_norm(v) for v in row) for row in duck_df.astype(object).itertuples(index=False, name=None)]
    exp = sorted(exp, key=order)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None), (c, g, e)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (c, a, b, g)
            else:
                assert a == b, (c, a, b, g)


def _pick(row, columns, key):
    return [row[columns.index(k)] for k in key]
