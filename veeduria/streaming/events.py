"""Structured Streaming pipelines over landed contract events.

* :func:`start_ingest` converts landed events to typed Parquet (exactly once through a
  checkpointed file sink; a restart resumes from the checkpoint).
* :func:`start_routing` writes events into one folder per ``event_date``, and events
  without a date and broken lines into a separate error output (two checkpointed sinks).
* :func:`start_dedup` keeps one event per contract id: every micro-batch writes the best
  copies it holds, and :func:`read_first_events` picks the best one over all batches. A
  batch never looks at earlier ones, so its cost does not grow with the history, and a copy
  may arrive at any time.
* :func:`start_alerts` runs all eight alert rules in one checkpointed query in the same way
  and writes alert rows as JSON partitioned by indicator; read them with :func:`read_alerts`.
* :func:`start_window_updates` sums events per contract and 5-minute event-time window.
  Batches write partial totals, which :func:`read_window_totals` adds up, so late events
  count. :func:`start_window_totals` instead emits each window once, when the 5-minute
  watermark has passed it, and drops later events.
* :func:`start_alerts_with_fresh_registries` screens every micro-batch against the newest
  registry snapshots.

Each batch writes into its own ``lote=<batch id>`` partitions, so a replayed batch replaces
itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veeduria.plans import alerts as al
from veeduria.operators.matching import keep_first
from veeduria.plans.alerts import EVENT_COLUMNS, WINDOW
from veeduria.sources.exports import EVENT_SCHEMA

WATERMARK = "5 minutes"
# The raw text of a landed line that is not a valid event.
RAW_LINE = "raw_line"

TIMED_EVENT_SCHEMA_FIELDS = EVENT_SCHEMA.fields + [T.StructField("hora_evento", T.TimestampNTZType())]
BATCH_EVENT_SCHEMA = T.StructType(TIMED_EVENT_SCHEMA_FIELDS + [T.StructField("lote", T.LongType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("id_no_contrato", T.StringType()),
    T.StructField("nombre_grupo_indicador", T.StringType()),
    T.StructField("nombre_indicador", T.StringType()),
    T.StructField("tipo_alerta_irregularidad", T.StringType()),
    T.StructField("monto_contrato", T.DecimalType(30, 3)),
    T.StructField("window", T.StructType([T.StructField("start", T.TimestampNTZType()),
                                          T.StructField("end", T.TimestampNTZType())])),
    T.StructField("fecha_ejecucion", T.TimestampNTZType()),
])
WINDOW_TOTALS_SCHEMA = T.StructType([
    T.StructField("id_no_contrato", T.StringType()),
    T.StructField("window", ALERT_SCHEMA["window"].dataType),
    T.StructField("eventos", T.LongType()),
    T.StructField("monto_total", T.DecimalType(38, 3)),
    T.StructField("ultima_hora", T.TimestampNTZType()),
])


def read_event_stream(spark: SparkSession, path: str, fmt: str = "json", stored: T.StructType | None = None, **options) -> DataFrame:
    """Landed events as a stream under the fixed event schema. From JSON, a line that is not
    a valid event keeps its text in ``raw_line``, which is null for all others. Files whose
    columns have other types, such as wider amounts, are read by their own schema ``stored``."""
    schema = EVENT_SCHEMA
    if fmt == "json":
        schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField(RAW_LINE, T.StringType())])
        options = {"columnNameOfCorruptRecord": RAW_LINE} | options
    types = {f.name: f.dataType for f in stored or []}
    as_stored = T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in schema])
    rows = spark.readStream.schema(as_stored).format(fmt).options(**options).load(path)
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def start_ingest(events: DataFrame, out_dir: str, checkpoint: str, once: bool = True, interval: str = "30 seconds"):
    """Typed events appended as Parquet; every input row kept, none dropped for lateness."""
    writer = (events.select(*EVENT_COLUMNS).writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return _trigger(writer, once, interval).start()


def start_routing(events: DataFrame, out_dir: str, error_dir: str, checkpoint: str, once: bool = True,
                  interval: str = "30 seconds"):
    """Events under ``event_date=<date>`` folders; undatable events and broken lines, with
    their text, to ``error_dir``."""
    dated = (events.where(F.col("event_date").isNotNull()).drop(RAW_LINE).writeStream.format("parquet").outputMode("append")
             .partitionBy("event_date").option("path", out_dir).option("checkpointLocation", f"{checkpoint}/dated"))
    errors = (events.where(F.col("event_date").isNull()).writeStream.format("json").outputMode("append")
              .option("path", error_dir).option("checkpointLocation", f"{checkpoint}/errors"))
    return [_trigger(dated, once, interval).start(), _trigger(errors, once, interval).start()]


def _write_batch(rows: DataFrame, path: str, batch_id: int, fmt: str = "parquet", by: tuple[str, ...] = ()) -> None:
    """Writes one micro-batch's rows under its own ``lote`` partitions of ``path``."""
    (rows.withColumn("lote", F.lit(batch_id).cast("long")).write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by, "lote").save(path))


def _best_copies(spark: SparkSession, path: str) -> DataFrame:
    """Of the copies that all batches wrote to ``path``, the one that counts for each contract;
    of equal copies the one that came first."""
    return keep_first(spark.read.schema(BATCH_EVENT_SCHEMA).parquet(path), ["id_no_contrato"], [*al.event_order(), F.col("lote")])


def start_dedup(events: DataFrame, out_dir: str, checkpoint: str, once: bool = True, interval: str = "30 seconds"):
    """Writes each micro-batch's best copy per contract id as Parquet."""

    def process(batch: DataFrame, batch_id: int):
        _write_batch(al.dedup_events(batch), out_dir, batch_id)

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, once, interval).start()


def read_first_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current output of :func:`start_dedup`: one event per contract id."""
    return _best_copies(spark, out_dir).drop("lote")


def _start_screening(events: DataFrame, keys: Callable[[], dict], out_dir: str, checkpoint: str, once: bool, interval: str):
    """Screens each micro-batch's best copies against ``keys()``."""

    def process(batch: DataFrame, batch_id: int):
        best = al.dedup_events(batch).cache()
        alerts = al.alert_rows(al.flag_events(best, keys()), list(al.RULES))
        _write_batch(alerts, out_dir, batch_id, "json", ("nombre_indicador",))
        # last, so that readers never choose a copy whose alerts are not there yet
        _write_batch(best, screened_dir(checkpoint), batch_id)
        best.unpersist()

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, once, interval).start()


def start_alerts(events: DataFrame, registries: dict, out_dir: str, checkpoint: str, once: bool = True,
                 interval: str = "30 seconds"):
    """All eight alert rules over the event stream in one checkpointed query. The registries
    are read once; micro-batches read the stored key sets."""
    keys = al.registry_keys(registries, keep=True)
    return _start_screening(events, lambda: keys, out_dir, checkpoint, once, interval)


def start_alerts_with_fresh_registries(events: DataFrame, load_registries: Callable[[], dict], out_dir: str, checkpoint: str,
                                       once: bool = True, interval: str = "30 seconds"):
    """As :func:`start_alerts`, but every micro-batch screens against the registries that
    ``load_registries()`` returns at that moment (e.g. the newest snapshots), so a new
    snapshot is picked up without restarting. Registries are read again only when their
    files have changed."""
    latest: dict = {"files": None, "keys": None}

    def keys() -> dict:
        registries = load_registries()
        files = {name: sorted(df.inputFiles()) for name, df in registries.items()}
        if files != latest["files"]:
            latest.update(files=files, keys=al.registry_keys(registries, keep=True))
        return latest["keys"]

    return _start_screening(events, keys, out_dir, checkpoint, once, interval)


def screened_dir(checkpoint: str) -> str:
    """Where an alert stream started with ``checkpoint`` keeps the events it screened."""
    return f"{checkpoint.rstrip('/')}_screened"


def read_alerts(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """The current alerts of an alert stream: those of each contract's best copy."""
    rows = spark.read.schema(T.StructType(ALERT_SCHEMA.fields + [T.StructField("lote", T.LongType())])).json(out_dir)
    best = _best_copies(spark, screened_dir(checkpoint)).select(F.col("id_no_contrato").alias("_id"), F.col("lote").alias("_lote"))
    chosen = rows["id_no_contrato"].eqNullSafe(best["_id"]) & (rows["lote"] == best["_lote"])
    return rows.join(best, chosen, "left_semi").select(*al.ALERT_COLUMNS)


def publish_alerts(spark: SparkSession, out_dir: str, checkpoint: str, serving_dir: str) -> DataFrame:
    """Materialises the current alerts as a serving table partitioned by event day
    (``dia``); each run replaces exactly the days it carries, in one write."""
    current = read_alerts(spark, out_dir, checkpoint).withColumn("dia", F.to_date("fecha_ejecucion"))
    (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dia")
     .parquet(serving_dir))
    return spark.read.parquet(serving_dir).select(*al.ALERT_COLUMNS)


def _as_instant(wall_clock: str) -> Column:
    """A wall-clock time as the instant at which UTC clocks show it. Watermarks need instants;
    these do not depend on the session's time zone or its daylight saving."""
    t = F.col(wall_clock)
    seconds = F.unix_date(F.to_date(t)) * F.lit(86400).cast("long") + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.timestamp_seconds(seconds)


def _as_wall_clock(instant: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({instant}))")


def window_totals(events: DataFrame) -> DataFrame:
    """Events per contract and 5-minute event-time window (repeats included): count,
    summed amount and latest event time. On a stream the 5-minute watermark closes windows."""
    timed = al.timed_events(events.select(*EVENT_COLUMNS))
    measures = [F.count(F.lit(1)).alias("eventos"),
                F.sum("monto_contrato").cast("decimal(38,3)").alias("monto_total"),
                F.max("hora_evento").alias("ultima_hora")]
    if not timed.isStreaming:
        return timed.groupBy("id_no_contrato", F.window("hora_evento", WINDOW).alias("window")).agg(*measures)
    timed = timed.withColumn("_instant", _as_instant("hora_evento")).withWatermark("_instant", WATERMARK)
    return (timed.groupBy("id_no_contrato", F.window("_instant", WINDOW).alias("_w")).agg(*measures)
            .select("id_no_contrato", F.struct(_as_wall_clock("_w.start").alias("start"), _as_wall_clock("_w.end").alias("end")).alias("window"),
                    "eventos", "monto_total", "ultima_hora"))


def start_window_totals(events: DataFrame, out_dir: str, checkpoint: str, once: bool = True,
                        interval: str = "30 seconds"):
    """Appends each window once, when the watermark has passed it; later events are dropped."""
    writer = (window_totals(events).writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return _trigger(writer, once, interval).start()


def start_window_updates(events: DataFrame, out_dir: str, checkpoint: str, once: bool = True,
                         interval: str = "30 seconds"):
    """Writes the partial totals of each micro-batch's own events. No event is too late, and
    no state is kept. Read the result with :func:`read_window_totals`."""

    def process(batch: DataFrame, batch_id: int):
        _write_batch(window_totals(batch), out_dir, batch_id)

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, once, interval).start()


def read_window_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals of each contract and window over all batches."""
    return (spark.read.schema(WINDOW_TOTALS_SCHEMA).parquet(out_dir).groupBy("id_no_contrato", "window")
            .agg(F.sum("eventos").alias("eventos"), F.sum("monto_total").cast("decimal(38,3)").alias("monto_total"),
                 F.max("ultima_hora").alias("ultima_hora")))


def late_events(events: DataFrame, delay_minutes: int = 5) -> DataFrame:
    """Events that a ``delay_minutes`` event-time watermark discards, in arrival order.

    The watermark at an event's arrival is the latest event time among all earlier
    arrivals minus the delay (a micro-batch per event; real micro-batches only update
    it between batches, so they drop a subset of these). ``events`` must come straight
    from files: older files arrived first (then by path), and within a file the rows are in
    order. The running maximum is computed per read block of a file and combined with the
    maxima of all earlier blocks, so no step gathers the whole table.
    """
    block = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_block_start")
    timed = (al.timed_events(events.select(*EVENT_COLUMNS, block.alias("_block"), F.monotonically_increasing_id().alias("_pos")))
             .select("id_no_contrato", "hora_evento", "event_date", "event_time", "monto_contrato", "_block", "_pos"))
    per_block = timed.groupBy("_block").agg(F.max("hora_evento").alias("_newest"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.withColumn("_prev", F.max("_newest").over(earlier)).select("_block", "_prev")
    running = Window.partitionBy("_block").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("_prev"), F.max("hora_evento").over(running))
    # one row per block of a file
    marked = (timed.join(F.broadcast(before), "_block", "left")
              .withColumn("marca_agua", seen - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")))
    return (marked.where(F.col("hora_evento") < F.col("marca_agua"))
            .select("id_no_contrato", "hora_evento", "marca_agua",
                    ((F.unix_micros(F.col("marca_agua").cast("timestamp"))
                      - F.unix_micros(F.col("hora_evento").cast("timestamp"))) / 1_000_000).cast("bigint")
                    .alias("segundos_tarde"),
                    "event_date", "event_time", "monto_contrato"))


def run_to_end(queries) -> None:
    """Waits for queries started with the one-shot trigger and re-raises failures."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

