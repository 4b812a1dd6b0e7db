"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

EXPORT_TABLES = ["procesos", "ofertas", "entregas", "eventos_contrato", "camara_comercio", "pep_registro",
                 "puestos_sensibles", "contratos_cancelados", "multas", "obras_inconclusas", "responsables_fiscales",
                 "proveedores", "pae_processes", "umbrales_modalidad", "store_orders"]


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, columns=None):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert sorted(spark_df.columns) == sorted(cols), f"columns {spark_df.columns} != {cols}"
    got_df = spark_df.select(*cols)
    got = got_df.collect()
    a, b = normalise(got), normalise(expected)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")


def same_rows(first, second) -> bool:
    """True when two lists of rows are equal as multisets (NULLs allowed)."""
    return normalise(first) == normalise(second)
