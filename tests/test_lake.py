"""Snapshot, result and serving-table writes are idempotent and never touch what they
do not own. Hand-written rows in these tests are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from veeduria.sources import exports
from veeduria.plans import indicators as ind
from veeduria.plans import jobs
from veeduria.sources import lake
from veeduria.sources.exports import typed_exports

from compare import same_rows
from rows import AS_OF, offers


@pytest.fixture()
def lake_root():
    return tempfile.mkdtemp(prefix="run-lake-")


def test_snapshot_rewrite_leaves_no_stale_sub_partition(spark, lake_root):
    first = offers(spark, [("P1", "b1", "1", "A", "2022-01-01", "5", "1")]).withColumn("tipo_contratacion",
                                                                                     F.lit("vieja"))
    lake.write_snapshot(first, lake_root, "offers", AS_OF)
    other_day = AS_OF - dt.timedelta(days=7)
    lake.write_snapshot(first, lake_root, "offers", other_day)
    second = offers(spark, [("P2", "b2", "2", "B", "2022-01-01", "6", "1")])
    lake.write_snapshot(second, lake_root, "offers", AS_OF)
    folder = os.path.join(lake_root, "snapshots", "offers", f"fecha_corte_datos={AS_OF}")
    assert not any("vieja" in name for name in os.listdir(folder))
    assert [r.id_oferta for r in lake.read_snapshot(spark, lake_root, "offers", AS_OF).collect()] == ["b2"]
    assert [r.id_oferta for r in lake.read_snapshot(spark, lake_root, "offers", other_day).collect()] == ["b1"]


def test_each_dataset_read_at_its_own_newest_date(spark, lake_root, tiny_dir):
    jobs.load_snapshots(spark, tiny_dir, lake_root, AS_OF, ["processes", "pep"])
    later = AS_OF + dt.timedelta(days=7)
    jobs.load_snapshots(spark, tiny_dir, lake_root, later, ["processes"])
    got = {r.tabla: r.fecha_corte_datos for r in
           lake.snapshot_rowcounts(spark, lake_root, {"processes": "procesos", "pep": "pep_registro"}).collect()}
    assert got == {"procesos": later, "pep_registro": AS_OF}


def test_results_rerun_replaces_and_publish_serves_newest(spark, lake_root, tiny_dir):
    d1, d2 = AS_OF, AS_OF + dt.timedelta(days=7)
    for day in (d1, d2, d2):
        lake.write_results(ind.indicator_report(typed_exports(spark, tiny_dir, day), day), lake_root)
    assert lake.read_results(spark, lake_root).count() == 20
    served = lake.publish(spark, lake_root)
    again = lake.publish(spark, lake_root)
    assert same_rows(served.collect(), again.collect())
    assert {r.fecha_ejecucion for r in again.collect()} == {d2} and again.count() == 10


def test_weekly_run_twice_gives_ten_rows(spark, lake_root, tiny_dir):
    jobs.weekly_run(spark, tiny_dir, lake_root, AS_OF)
    rows = jobs.weekly_run(spark, tiny_dir, lake_root, AS_OF).collect()
    assert len(rows) == 10
    assert lake.read_results(spark, lake_root).count() == 10
    assert lake.read_serving(spark, lake_root).count() == 10


def test_event_day_rewrite_is_idempotent_and_local(spark, lake_root, tiny_dir):
    from veeduria.sources.exports import read_export
    events = read_export(spark, tiny_dir, "eventos_contrato")
    days = sorted({r.event_date for r in events.select("event_date").distinct().collect() if r.event_date})
    jobs.rewrite_event_day(spark, events, lake_root, days[0])
    once = jobs.rewrite_event_day(spark, events, lake_root, days[1]).count()
    twice = jobs.rewrite_event_day(spark, events, lake_root, days[1]).count()
    assert once == twice == events.where(events.event_date == days[1]).count()
    first_day = spark.read.parquet(lake_root).where(f"event_date = '{days[0]}'").count()
    assert first_day == events.where(events.event_date == days[0]).count()


def test_weekly_run_reads_delivered_csv_and_json_exports(spark, lake_root, tiny_dir):
    from veeduria.plans.datasets import PROCESSES_FIELDS, key_form
    from veeduria.sources.exports import EXPORT_TABLES, read_export
    raw_root = tempfile.mkdtemp(prefix="run-exports-")
    headers = {key_form(f.key or f.header): f.header for f in PROCESSES_FIELDS}
    for dataset, table in EXPORT_TABLES.items():
        df = read_export(spark, tiny_dir, table)
        if dataset == "processes":
            cols = [(F.col(c).getField("url") if c == "urlproceso" else F.col(c)).alias(headers.get(key_form(c), c))
                    for c in df.columns]
            df.select(*cols).coalesce(1).write.option("header", True).csv(os.path.join(raw_root, f"{table}.csv"))
        else:
            df.write.parquet(os.path.join(raw_root, f"{table}.parquet"))
    via_csv = {r.nombre_indicador: r for r in jobs.weekly_run(spark, raw_root, lake_root, AS_OF).collect()}
    other = tempfile.mkdtemp(prefix="run-lake-")
    direct = {r.nombre_indicador: r for r in jobs.weekly_run(spark, tiny_dir, other, AS_OF).collect()}
    assert via_csv == direct and len(direct) == 10


def test_launcher_runs_the_weekly_job(spark, lake_root, tiny_dir, capsys):
    from veeduria.__main__ import main
    main(["weekly", "--exports", tiny_dir, "--lake", lake_root, "--as-of", AS_OF.isoformat()])
    assert "abuso de la contrataci" in capsys.readouterr().out
    assert lake.read_results(spark, lake_root, AS_OF).count() == 10


def test_rescreen_day_is_idempotent_and_local(spark, lake_root, tiny_dir):
    from veeduria.plans import alerts as al
    from veeduria.sources.exports import read_export
    jobs.load_snapshots(spark, tiny_dir, lake_root, AS_OF, jobs.ALERT_REGISTRIES)
    events = read_export(spark, tiny_dir, "eventos_contrato")
    days = sorted({r.event_date for r in events.select("event_date").distinct().collect() if r.event_date})
    alerts_root = os.path.join(lake_root, "alerts")
    first = jobs.rescreen_day(spark, events, lake_root, days[0], alerts_root).collect()
    once = jobs.rescreen_day(spark, events, lake_root, days[1], alerts_root).collect()
    twice = jobs.rescreen_day(spark, events, lake_root, days[1], alerts_root).collect()
    assert same_rows(once, twice) and once
    registries = lake.latest_snapshots(spark, lake_root, jobs.ALERT_REGISTRIES)
    expected = al.alert_feed(events.where(events.event_date == days[1]), registries).collect()
    assert same_rows(once, expected)
    table = lake.read_days(spark, alerts_root, jobs.DAILY_ALERT_SCHEMA)
    assert same_rows(table.where(table.dia == days[0]).select(*al.ALERT_COLUMNS).collect(), first)
    assert table.count() == len(first) + len(once)
    # a day that has lost its events loses its alerts; without a day nothing changes
    assert jobs.rescreen_day(spark, events.limit(0), lake_root, days[1], alerts_root).count() == 0
    assert jobs.rescreen_day(spark, events, lake_root, None, alerts_root).count() == 0
    assert same_rows(lake.read_days(spark, alerts_root, jobs.DAILY_ALERT_SCHEMA).select(*al.ALERT_COLUMNS).collect(), first)


def test_routing_rerun_replaces_instead_of_appending(spark, lake_root, tiny_dir):
    from veeduria.sources.exports import read_export
    landing = os.path.join(lake_root, "landing")
    events = read_export(spark, tiny_dir, "eventos_contrato")
    events.write.json(landing)
    out, errors = os.path.join(lake_root, "by_day"), os.path.join(lake_root, "errors")
    first = {r.event_date: r.filas for r in jobs.route_events(spark, landing, out, errors).collect()}
    again = {r.event_date: r.filas for r in jobs.route_events(spark, landing, out, errors).collect()}
    assert first == again and sum(first.values()) == events.count()


def test_csv_rows_are_spread_over_tasks(spark):
    root = tempfile.mkdtemp(prefix="run-csv-")
    with open(f"{root}/fines.csv", "w", encoding="utf-8") as file:
        file.write('name,note\n' + "".join(f'n{i},"two\nlines"\n' for i in range(100)))
    rows = exports.read_export(spark, root, "fines")
    assert sorted(r["name"] for r in rows.where("note = 'two\\nlines'").collect()) == sorted(f"n{i}" for i in range(100))
    assert rows.select(F.spark_partition_id()).distinct().count() > 1
