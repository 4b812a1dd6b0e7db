"""Jobs store what they return, and storage copes with empty tables and broken input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from veeduria import queries as q
from veeduria.plans import jobs
from veeduria.sources import lake
from veeduria.sources.exports import read_export

DAY = dt.date(2024, 3, 5)


@pytest.mark.parametrize("job, table, partition", [
    (q.normalize_pae_processes, "pae_processes", "tipo_fase"), (q.normalize_store_orders, "store_orders", "tipo_estado_orden"),
    (q.normalize_suppliers, "proveedores", "fecha_anio_creacion"), (q.normalize_offers, "ofertas", "tipo_contratacion")])
def test_snapshots_are_stored_whole(spark, tiny_dir, job, table, partition):
    rows = job(spark, tiny_dir)
    assert rows.count() == read_export(spark, tiny_dir, table).count()
    assert all(f"/{partition}=" in name for name in rows.inputFiles())


def test_store_orders_default_missing_status(spark, small_dir):
    missing = read_export(spark, small_dir, "store_orders").where("estado is null").count()
    assert missing and q.normalize_store_orders(spark, small_dir).where("tipo_estado_orden = 'NoDefinido'").count() == missing


def test_indicator_rows_are_read_from_stored_results(spark, tiny_dir):
    rows = q.pep_suppliers(spark, tiny_dir)
    assert rows.count() == 1 and all("fecha_ejecucion=" in name for name in rows.inputFiles())


def test_rewritten_snapshot_drops_old_categories_in_a_dynamic_session(spark, tmp_path):
    rows = spark.createDataFrame([("a", "x"), ("b", "y")], "id_oferta string, tipo_contratacion string")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        lake.write_snapshot(rows, str(tmp_path), "offers", DAY)
        lake.write_snapshot(rows.where("id_oferta = 'a'"), str(tmp_path), "offers", DAY)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    assert [r["id_oferta"] for r in lake.read_snapshot(spark, str(tmp_path), "offers", DAY).collect()] == ["a"]


def test_empty_snapshot_is_read_and_counted(spark, tmp_path):
    empty = spark.createDataFrame([], "id_oferta string, tipo_contratacion string")
    lake.write_snapshot(empty, str(tmp_path), "offers", DAY)
    assert lake.read_snapshot(spark, str(tmp_path), "offers").count() == 0
    assert [tuple(r) for r in lake.snapshot_rowcounts(spark, str(tmp_path), {"offers": "ofertas"}).collect()] == [("ofertas", DAY, 0)]


def test_broken_event_lines_are_kept(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # invented events; the second line is broken on purpose
    lines = ['{"id_no_contrato": "1", "event_date": "2024-02-01"}', '{"id_no_contrato": "2", ', '{"id_no_contrato": "3"}']
    (tmp_path / "in" / "events.json").write_text("\n".join(lines))
    routed = jobs.route_events(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "errors"))
    assert {r["event_date"]: r["filas"] for r in routed.collect()} == {dt.date(2024, 2, 1): 1, None: 2}
    kept = spark.read.json(str(tmp_path / "errors")).where(F.col("raw_line").isNotNull())
    assert [r["raw_line"] for r in kept.collect()] == [lines[1]]


def test_blank_categories_stay_apart_from_missing_ones(spark, tmp_path):
    values = ["", None, " ", "x", "0"]
    rows = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id_oferta string, tipo_contratacion string")
    lake.write_snapshot(rows, str(tmp_path), "offers", DAY)
    stored = lake.read_snapshot(spark, str(tmp_path), "offers", DAY)
    assert {r["id_oferta"]: r["tipo_contratacion"] for r in stored.collect()} == {str(i): v for i, v in enumerate(values)}
    plan = stored.where("tipo_contratacion = 'x'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and stored.where("tipo_contratacion = ''").count() == 1


def test_daily_alert_run_keeps_every_line(spark, tiny_dir, tmp_path):
    jobs.load_snapshots(spark, tiny_dir, f"{tmp_path}/lake", DAY, jobs.ALERT_REGISTRIES)
    (tmp_path / "in").mkdir()
    # invented events; two lines are broken on purpose
    sound = [f'{{"id_no_contrato": "{i}", "event_date": "2024-02-0{d}", "event_time": "{t}"}}' for i, d, t in
             ((1, 1, "101500"), (1, 1, "101500"), (1, 2, "090000"), (2, 3, "101560"))]
    rejected = ['{"id_no_contrato": "3", "event_date": "2024-02-01"', "no event", '{"id_no_contrato": "4"}']
    (tmp_path / "in" / "events.json").write_text("\n".join(sound + rejected + [""]))
    runs = [jobs.daily_alert_run(spark, f"{tmp_path}/in", f"{tmp_path}/lake", f"{tmp_path}/out").collect() for _ in range(2)]
    assert sorted(runs[0]) == sorted(runs[1])
    assert {(str(r["dia"]), r["id_no_contrato"]) for r in runs[0]} == {("2024-02-01", "1"), ("2024-02-02", "1")} and len(runs[0]) == 14
    assert sorted(r["value"] for r in spark.read.text(f"{tmp_path}/out/rejected").collect()) == sorted(rejected)
    assert spark.read.parquet(f"{tmp_path}/out/events").count() == len(sound)


def test_days_of_events_without_dates_are_empty(spark, tmp_path):
    events = spark.createDataFrame([], jobs.EVENT_SCHEMA)
    assert jobs.newest_event_day(events) is None
    assert jobs.rewrite_event_day(spark, events, f"{tmp_path}/typed", None).count() == 0
