"""Streams end with the batch answer and survive a restart from their checkpoint.

Hand-written events and ids in these tests are made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from veeduria import queries as q
from veeduria.plans import alerts as al
from veeduria.sources.exports import EVENT_SCHEMA, read_export
from veeduria.streaming import events as ev

from compare import same_rows
from rows import event, events


def _land(df, folder, part):
    df.write.mode("append").json(f"{folder}/part={part}")


def _split(spark, root, folder):
    """Lands the events in two files split by contract id, so every copy of an id
    arrives in the same file."""
    raw = read_export(spark, root, "eventos_contrato").select(*al.EVENT_COLUMNS)
    half = F.abs(F.hash("id_no_contrato")) % 2
    raw.where(half == 0).write.json(f"{folder}/a")
    return raw, raw.where(half == 1)


def test_ingest_restart_neither_loses_nor_repeats(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-ingest-")
    raw, rest = _split(spark, small_dir, f"{base}/landing")
    stream = ev.read_event_stream(spark, f"{base}/landing", "json", recursiveFileLookup="true")
    ev.run_to_end(ev.start_ingest(stream, f"{base}/out", f"{base}/ck"))
    rest.write.json(f"{base}/landing/b")
    stream = ev.read_event_stream(spark, f"{base}/landing", "json", recursiveFileLookup="true")
    ev.run_to_end(ev.start_ingest(stream, f"{base}/out", f"{base}/ck"))
    got = spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/out")
    assert same_rows(got.collect(), raw.collect())


def test_alert_stream_in_two_batches_equals_batch_feed(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-alerts-")
    raw, rest = _split(spark, small_dir, f"{base}/landing")
    registries = q._typed(spark, small_dir, "processes", *q.REGISTRIES)
    for _ in range(2):
        stream = ev.read_event_stream(spark, f"{base}/landing", "json", recursiveFileLookup="true")
        ev.run_to_end(ev.start_alerts(stream, registries, f"{base}/out", f"{base}/ck"))
        rest.write.mode("ignore").json(f"{base}/landing/b")
    got = ev.read_alerts(spark, f"{base}/out", f"{base}/ck")
    expected = al.alert_feed(raw, registries).collect()
    assert same_rows(got.collect(), expected)
    served = ev.publish_alerts(spark, f"{base}/out", f"{base}/ck", f"{base}/serving")
    assert same_rows(served.collect(), expected)
    again = ev.publish_alerts(spark, f"{base}/out", f"{base}/ck", f"{base}/serving")
    assert same_rows(again.collect(), expected)


def test_a_better_later_copy_replaces_the_emitted_one(spark):
    base = tempfile.mkdtemp(prefix="run-dedup-")

    def run():
        stream = ev.read_event_stream(spark, f"{base}/landing", "json", recursiveFileLookup="true")
        ev.run_to_end(ev.start_dedup(stream, f"{base}/out", f"{base}/ck"))

    def current():
        return [(r.id_no_contrato, str(r.monto_contrato))
                for r in ev.read_first_events(spark, f"{base}/out").collect()]

    events(spark, [event("CO1.REQ.1", time="101500", amount="5")]).write.json(f"{base}/landing/a")
    run()
    assert current() == [("CO1.REQ.1", "5.000")]
    # a later, worse copy changes nothing; an earlier-timed copy arriving late wins
    events(spark, [event("CO1.REQ.1", time="102000", amount="8")]).write.json(f"{base}/landing/b")
    run()
    assert current() == [("CO1.REQ.1", "5.000")]
    events(spark, [event("CO1.REQ.1", time="101000", amount="9")]).write.json(f"{base}/landing/c")
    run()
    assert current() == [("CO1.REQ.1", "9.000")]
    # a copy from weeks later changes nothing, and one from weeks before still wins
    events(spark, [event("CO1.REQ.1", day=dt.date(2024, 12, 1), amount="7")]).write.json(f"{base}/landing/d")
    run()
    assert current() == [("CO1.REQ.1", "9.000")]
    events(spark, [event("CO1.REQ.1", day=dt.date(2020, 1, 1), amount="3")]).write.json(f"{base}/landing/e")
    run()
    assert current() == [("CO1.REQ.1", "3.000")]


def test_alert_stream_is_exact_whatever_the_arrival_order(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-order-")
    raw = read_export(spark, small_dir, "eventos_contrato").select(*al.EVENT_COLUMNS)
    registries = q._typed(spark, small_dir, "processes", *q.REGISTRIES)
    # three landings in an order unrelated to contract ids, so copies of one contract
    # arrive in different micro-batches
    third = F.abs(F.hash("id_nit_proveedor", "event_time")) % 3
    for i in range(3):
        raw.where(third == i).write.json(f"{base}/landing/{i}")
        stream = ev.read_event_stream(spark, f"{base}/landing", "json", recursiveFileLookup="true")
        ev.run_to_end(ev.start_alerts(stream, registries, f"{base}/out", f"{base}/ck"))
    got = ev.read_alerts(spark, f"{base}/out", f"{base}/ck")
    assert same_rows(got.collect(), al.alert_feed(raw, registries).collect())


def test_window_totals_stream_emits_windows_once_the_watermark_passes(spark):
    base = tempfile.mkdtemp(prefix="run-windows-")
    day = dt.date(2024, 2, 5)
    rows = [event("CO1.REQ.1", time="000100", day=day), event("CO1.REQ.1", time="000700", day=day),
            event("CO1.REQ.1", time="003000", day=day)]
    events(spark, rows).write.json(f"{base}/landing/a")
    stream = ev.read_event_stream(spark, f"{base}/landing", "json", recursiveFileLookup="true")
    ev.run_to_end(ev.start_window_totals(stream, f"{base}/out", f"{base}/ck"))
    # a made-up later event moves the watermark past the last window
    events(spark, [event("CO1.REQ.2", time="010000", day=day)]).write.json(f"{base}/landing/b")
    stream = ev.read_event_stream(spark, f"{base}/landing", "json", recursiveFileLookup="true")
    ev.run_to_end(ev.start_window_totals(stream, f"{base}/out", f"{base}/ck"))
    got = spark.read.parquet(f"{base}/out").where("id_no_contrato = 'CO1.REQ.1'")
    starts = sorted(r.window.start.time().isoformat() for r in got.collect())
    assert starts == ["00:00:00", "00:05:00", "00:30:00"]
    batch = ev.window_totals(events(spark, rows)).where("id_no_contrato = 'CO1.REQ.1'")
    assert same_rows(got.select("window", "eventos", "monto_total", "ultima_hora").collect(), batch.select("window", "eventos", "monto_total", "ultima_hora").collect())


def test_window_totals_count_late_events_in_any_time_zone(spark):
    base = tempfile.mkdtemp(prefix="run-late-windows-")
    zone = spark.conf.get("spark.sql.session.timeZone")
    day = dt.date(2024, 3, 10)  # clocks in New York skip the hour after 02:00
    landed = [event("CO1.REQ.1", time="021000", day=day), event("CO1.REQ.1", time="090000", day=day),
              event("CO1.REQ.1", time="021100", day=day)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for i, row in enumerate(landed):
            events(spark, [row]).write.json(f"{base}/landing/{i}")
            stream = ev.read_event_stream(spark, f"{base}/landing", "json", recursiveFileLookup="true")
            ev.run_to_end(ev.start_window_updates(stream, f"{base}/out", f"{base}/ck"))
            ev.run_to_end(ev.start_window_totals(stream, f"{base}/closed", f"{base}/ck-closed"))
        got = ev.read_window_totals(spark, f"{base}/out").collect()
        assert same_rows(got, ev.window_totals(events(spark, landed)).collect())
        assert sorted((r.window.start.hour, r.eventos) for r in got) == [(2, 2), (9, 1)]
        assert [(r.window.start.hour, r.eventos) for r in spark.read.parquet(f"{base}/closed").collect()] == [(2, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_late_events_follow_the_order_of_arrival(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-arrival-")
    raw = read_export(spark, small_dir, "eventos_contrato").select(*al.EVENT_COLUMNS)
    few = F.abs(F.hash("id_nit_proveedor")) % 10 == 0
    raw.where(few).coalesce(1).write.parquet(f"{base}/landing/z")  # the small file arrives first
    time.sleep(0.05)
    raw.where(~few).coalesce(1).write.parquet(f"{base}/landing/a")
    landed = spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/landing/*")
    got = {r.id_no_contrato + str(r.hora_evento) for r in ev.late_events(landed).collect()}
    newest, expected = None, set()
    for part in ("z", "a"):
        for r in al.timed_events(spark.read.parquet(f"{base}/landing/{part}")).collect():
            if newest is not None and r.hora_evento < newest - dt.timedelta(minutes=5):
                expected.add(r.id_no_contrato + str(r.hora_evento))
            newest = r.hora_evento if newest is None else max(newest, r.hora_evento)
    assert got == expected and expected


def test_rules_run_as_stream_static_joins(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-static-")
    raw = read_export(spark, small_dir, "eventos_contrato").select(*al.EVENT_COLUMNS)
    raw.write.json(f"{base}/landing")
    registries = q._typed(spark, small_dir, "processes", *q.REGISTRIES)
    stream = al.timed_events(ev.read_event_stream(spark, f"{base}/landing", "json"))
    alerts = al.screen(stream, registries, deduplicate=False)
    assert alerts.isStreaming
    query = alerts.writeStream.format("memory").queryName("static_join_alerts").trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.table("static_join_alerts")
    expected = al.screen(al.timed_events(raw), registries, deduplicate=False)
    assert same_rows(got.collect(), expected.collect())


def test_continuous_and_one_shot_ingest_agree(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-triggers-")
    raw = read_export(spark, small_dir, "eventos_contrato").select(*al.EVENT_COLUMNS)
    raw.write.json(f"{base}/landing")
    stream = ev.read_event_stream(spark, f"{base}/landing", "json")
    ev.run_to_end(ev.start_ingest(stream, f"{base}/once", f"{base}/ck-once"))
    query = ev.start_ingest(stream, f"{base}/cont", f"{base}/ck-cont", once=False, interval="1 second")
    query.processAllAvailable()
    query.stop()
    once = spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/once").collect()
    cont = spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/cont").collect()
    assert same_rows(once, cont) and len(once) == raw.count()


def test_routing_stream_separates_undated_events(spark):
    base = tempfile.mkdtemp(prefix="run-route-")
    rows = [event("CO1.REQ.1", day=dt.date(2024, 2, 5)), event("CO1.REQ.2", day=dt.date(2024, 2, 6)),
            event("CO1.REQ.3", day=None)]
    events(spark, rows).write.json(f"{base}/landing")
    # a line made up to be broken
    spark.createDataFrame([('{"event_date": "2024-02',)], "value string").write.mode("append").text(f"{base}/landing")
    stream = ev.read_event_stream(spark, f"{base}/landing", "json")
    ev.run_to_end(ev.start_routing(stream, f"{base}/by_day", f"{base}/errors", f"{base}/ck"))
    dated = spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/by_day")
    assert sorted((r.event_date, r.id_no_contrato) for r in dated.collect()) == [
        (dt.date(2024, 2, 5), "CO1.REQ.1"), (dt.date(2024, 2, 6), "CO1.REQ.2")]
    errors = spark.read.schema("id_no_contrato string, raw_line string").json(f"{base}/errors").collect()
    assert {(r.id_no_contrato, r.raw_line) for r in errors} == {("CO1.REQ.3", None), (None, '{"event_date": "2024-02')}


def test_new_registry_snapshot_is_used_by_the_next_batch(spark, tiny_dir):
    from veeduria.plans import jobs
    from veeduria.plans.datasets import normalize
    from veeduria.sources import lake
    from rows import AS_OF
    base = tempfile.mkdtemp(prefix="run-fresh-")
    lake_root = f"{base}/lake"
    jobs.load_snapshots(spark, tiny_dir, lake_root, AS_OF, jobs.ALERT_REGISTRIES)

    def newest():
        return lake.latest_snapshots(spark, lake_root, jobs.ALERT_REGISTRIES)

    def run():
        stream = ev.read_event_stream(spark, f"{base}/landing", "json", recursiveFileLookup="true")
        ev.run_to_end(ev.start_alerts_with_fresh_registries(stream, newest, f"{base}/out", f"{base}/ck"))

    # made-up supplier id that no registry lists yet
    events(spark, [event("CO1.REQ.1", supplier="111222333")]).write.json(f"{base}/landing/a")
    run()
    later = AS_OF + dt.timedelta(days=7)
    pep = spark.createDataFrame([("111222333",)], "numero_documento string")
    lake.write_snapshot(normalize(pep, "pep", later), lake_root, "pep", later)
    events(spark, [event("CO1.REQ.2", supplier="111222333")]).write.json(f"{base}/landing/b")
    run()
    got = ev.read_alerts(spark, f"{base}/out", f"{base}/ck").where(
        "nombre_indicador = 'contratos con proveedores PEP'").collect()
    assert {(r.id_no_contrato, r.tipo_alerta_irregularidad) for r in got} == {("CO1.REQ.1", "No"), ("CO1.REQ.2", "Si")}


@pytest.fixture(scope="module")
def events_in_files(spark, tiny_dir):
    """The tiny exports, with the event table as a folder of several files."""
    root = tempfile.mkdtemp(prefix="run-event-files-")
    for name in os.listdir(tiny_dir):
        if name != "eventos_contrato.parquet":
            os.symlink(f"{tiny_dir}/{name}", f"{root}/{name}")
    read_export(spark, tiny_dir, "eventos_contrato").repartition(3).write.parquet(f"{root}/eventos_contrato.parquet")
    return root


def test_alert_stream_reads_an_event_table_of_several_files(spark, tiny_dir, events_in_files):
    expected = q.alert_feed(spark, tiny_dir).collect()
    assert expected and same_rows(q.stream_alerts(spark, events_in_files).collect(), expected)


def test_ingest_reads_an_event_table_of_several_files(spark, tiny_dir, events_in_files):
    expected = read_export(spark, tiny_dir, "eventos_contrato").select(*al.EVENT_COLUMNS).collect()
    assert expected and same_rows(q.stream_ingest(spark, events_in_files).collect(), expected)


def test_alerts_with_fresh_registries_read_an_event_table_of_several_files(spark, tiny_dir, events_in_files):
    expected = q.alert_feed(spark, tiny_dir).collect()
    assert expected and same_rows(q.alerts_with_fresh_registries(spark, events_in_files).collect(), expected)


def test_dedup_reads_an_event_table_of_several_files(spark, tiny_dir, events_in_files):
    expected = al.dedup_events(read_export(spark, tiny_dir, "eventos_contrato").select(*al.EVENT_COLUMNS)).collect()
    assert expected and same_rows(q.stream_dedup_events(spark, events_in_files).collect(), expected)


def test_window_totals_read_an_event_table_of_several_files(spark, tiny_dir, events_in_files):
    expected = ev.window_totals(read_export(spark, tiny_dir, "eventos_contrato")).collect()
    assert expected and same_rows(q.stream_window_totals(spark, events_in_files).collect(), expected)


def test_window_totals_are_empty_without_a_dated_event(spark):
    root = tempfile.mkdtemp(prefix="run-undated-")
    events(spark, [event("CO1.REQ.1", time=None)]).write.parquet(f"{root}/eventos_contrato.parquet")
    assert q.stream_window_totals(spark, root).collect() == []


@pytest.fixture(scope="module")
def events_by_day(spark, tiny_dir):
    """The tiny exports, with the event table in one folder per day."""
    root = tempfile.mkdtemp(prefix="run-event-days-")
    for name in os.listdir(tiny_dir):
        if name != "eventos_contrato.parquet":
            os.symlink(f"{tiny_dir}/{name}", f"{root}/{name}")
    read_export(spark, tiny_dir, "eventos_contrato").write.partitionBy("event_date").parquet(f"{root}/eventos_contrato.parquet")
    return root


def test_alerts_with_fresh_registries_read_events_by_day(spark, tiny_dir, events_by_day):
    expected = q.alert_feed(spark, tiny_dir).collect()
    assert expected and same_rows(q.alerts_with_fresh_registries(spark, events_by_day).collect(), expected)


def test_dedup_reads_events_by_day(spark, tiny_dir, events_by_day):
    expected = al.dedup_events(read_export(spark, tiny_dir, "eventos_contrato").select(*al.EVENT_COLUMNS)).collect()
    assert expected and same_rows(q.stream_dedup_events(spark, events_by_day).collect(), expected)


def test_dedup_reads_amounts_stored_with_more_digits(spark):
    root = tempfile.mkdtemp(prefix="run-wide-amounts-")
    rows = events(spark, [event("CO1.REQ.1", amount="50"), event("CO1.REQ.1", amount="70"), event("CO1.REQ.2", amount=None)])
    rows.withColumn("monto_contrato", F.col("monto_contrato").cast("decimal(38,6)")).write.parquet(f"{root}/eventos_contrato.parquet")
    got = q.stream_dedup_events(spark, root)
    assert got.schema["monto_contrato"].dataType.simpleString() == "decimal(30,3)"
    assert same_rows(got.collect(), al.dedup_events(rows.where("monto_contrato IS NULL OR monto_contrato = 70")).collect())
