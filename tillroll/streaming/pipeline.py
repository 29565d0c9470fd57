"""What the request streams share: on-time requests as a table that grows, and events per key in time order.

A request is late when it is more than two hours older than the newest one before
it in file order. That is a rule per row, so a first query applies it and writes
the on-time requests. A second query makes events of them, and a third reads those as its
stream. Its state, timers and watermark are Spark's own, and so is where it resumes. All write
one folder per micro-batch, which a repeated batch replaces.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import SCHEMAS

LATE_AFTER = dt.timedelta(hours=2)
#: Keys share their state's row with others: calling Python for each of millions of keys would take most of the time.
STATE_GROUPS = 1024


def state_groups(events: DataFrame, *keys: str) -> GroupedData:
    """``events`` by the group whose state holds what is known of a key; their number is fixed for a stream's checkpoint."""
    return events.withColumn("state_group", F.pmod(F.xxhash64(*keys), F.lit(STATE_GROUPS))).groupBy("state_group")


def stream_table(spark: SparkSession, location: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """``location/name.parquet`` (a file or a folder of files) as a stream in file order."""
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{location.rstrip('/')}/{name}.parque[t]"))


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "append",
                timers: bool = False) -> None:
    """Run ``stream`` over all available input with ``handle(batch_df, batch_id)``.

    When the watermark has moved, Spark can add a micro-batch without input, which goes through all
    state again. Only streams with ``timers`` get rows from it; for others it would just drop old
    state, which the next input does as well.
    """
    conf, setting = stream.sparkSession.conf, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = conf.get(setting)
    conf.set(setting, str(timers).lower())
    try:
        query = (stream.writeStream.foreachBatch(handle).outputMode(mode).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        conf.set(setting, before)
    query.awaitTermination()


def _newest_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``_near``, the largest ``ts`` of the rows before in the input partition (null for the first)."""
    newest = None
    for batch in batches:
        ts = batch.column(batch.schema.get_field_index("ts"))
        number = ts.cast(pa.int64())
        before = pc.cumulative_max(pa.concat_arrays([pa.array([newest], pa.int64()), number]), skip_nulls=True)
        newest = pc.max(before).as_py()
        near = pc.fill_null_forward(before.slice(0, len(ts)))
        yield pa.RecordBatch.from_arrays([*batch.columns, near.cast(ts.type)], [*batch.schema.names, "_near"])


def on_time(batch: DataFrame, newest: dt.datetime | None) -> DataFrame:
    """The rows of a batch that aren't late; ``newest`` is the largest ``ts`` of the batches before it.

    The running maximum over file order is taken while each input partition is read
    and carried on by the partitions' maxima, so the rows are neither moved nor sorted for it.
    """
    b = batch.withColumn("_part", F.spark_partition_id())
    parts = b.groupBy("_part").agg(F.max("ts").alias("_most"))  # one row per input partition
    carried = parts.select("_part", F.max("_most").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_far"))
    b = b.mapInArrow(_newest_before, T.StructType([*b.schema.fields, T.StructField("_near", T.TimestampType())]))
    seen = F.greatest("_near", "_far", F.lit(newest).cast("timestamp"))
    late = F.coalesce(F.col("ts") < seen - F.lit(LATE_AFTER), F.lit(False))
    return b.join(F.broadcast(carried), "_part").where(~late).select(*batch.columns)


def _unseen(rows: DataFrame, folder: str, number: int) -> DataFrame:
    """``rows`` without requests that an earlier batch made events of. Copies have equal times, so older events aren't read."""
    oldest = rows.agg(F.min("ts")).first()[0] if number else None
    if oldest is None:
        return rows
    before = rows.sparkSession.read.schema("request_id long, ts timestamp").parquet(*[f"{folder}/events/{i}" for i in range(number)])
    return rows.join(before.where(F.col("ts") >= F.lit(oldest)).select("request_id"), "request_id", "left_anti")


def write_events(spark: SparkSession, location: str, folder: str, events: Callable[[DataFrame, int], DataFrame],
                 kinds: tuple[str, ...] | None = None, columns: tuple[str, ...] | None = None, once: bool = False) -> None:
    """Write ``events(on-time requests, batch number)`` of what is new in the request log to ``folder/events``.

    Which requests are on time is found file by file. ``events`` looks them up in whole tables, so it gets
    those of all new files at once, with the given ``columns`` only. Requests delivered twice in them are one row. Later
    copies are late or fall to the reader, which knows the requests of the last two hours; with ``once`` they are dropped
    here. That needs events with the request_id and ts of their request.
    """
    schema = SCHEMAS["request_log"]
    schema = T.StructType([f for f in schema if columns is None or f.name in columns])
    needed = [*schema.names, *({"ts"} | ({"kind"} if kinds else set())) - set(schema.names)]

    def handle(batch: DataFrame, number: int) -> None:
        newest = spark.read.parquet(f"{folder}/newest/{number - 1}").first()[0] if number else None
        rows = on_time(batch.select(*needed), newest)
        if kinds is not None:
            rows = rows.where(F.col("kind").isin(*kinds))
        rows.select(*schema.names).write.mode("overwrite").parquet(f"{folder}/on-time/{number}")
        batch.agg(F.greatest(F.max("ts"), F.lit(newest).cast("timestamp")).alias("newest")).write.mode("overwrite").parquet(
            f"{folder}/newest/{number}")

    def write(rows: DataFrame, number: int) -> None:
        rows = rows.distinct()
        events(_unseen(rows, folder, number) if once else rows, number).write.mode("overwrite").parquet(f"{folder}/events/{number}")

    run_batches(stream_table(spark, location, "request_log"), f"{folder}/requests-checkpoint", handle)
    run_batches(spark.readStream.schema(schema).parquet(f"{folder}/on-time/*"), f"{folder}/on-time-checkpoint", write)


def event_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The written events as a stream with a watermark on ``ts``."""
    return spark.readStream.schema(schema).parquet(f"{folder}/events/*").withWatermark("ts", "2 hours")


def write_versions(stream: DataFrame, folder: str, mode: str = "update", timers: bool = False) -> None:
    """Write what each micro-batch gives to ``folder/output``, a folder for each."""
    run_batches(stream, f"{folder}/checkpoint",
                lambda rows, number: rows.write.mode("overwrite").parquet(f"{folder}/output/batch={number}"), mode, timers)


def latest(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The last version of every row written to ``folder/output``."""
    rows = spark.read.parquet(f"{folder}/output")
    others = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_last")).select(*keys, "_last.*")


def in_time_order(events: DataFrame, keys: list[str], apply: Callable[[object, dict], tuple[object, dict | None]],
                  summary: Callable[[object], dict] | None, schema: str) -> DataFrame:
    """Apply the events of each key by ``(ts, request_id)``, in whatever order they arrive.

    Two things are kept per key: the state after all events that the watermark
    has passed, and the events after it, which may still be preceded by others. Spark
    keeps them by groups of keys (``STATE_GROUPS``). An empty state is dropped.
    ``apply(state, event)`` gives the next state (any JSON value, None at first) and a result row.
    Every micro-batch gives the rows of the events at hand, or the key's ``summary`` alone, as
    they stand now; a later version replaces them.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(_: tuple, parts: Iterator[pd.DataFrame], held) -> Iterator[pd.DataFrame]:
        # Per key, as JSON text: the settled state and the waiting events.
        known = json.loads(held.get[0]) if held.exists else {}
        arrived: dict[str, list[dict]] = {}
        for part in parts:
            part = part.drop(columns="state_group").assign(ts=part.ts.astype("datetime64[us]").astype("int64"))
            # Pandas reads whole numbers with nulls among them as floats.
            part = part.astype({c: "Int64" for c in part.select_dtypes("float")}).astype(object)
            for event in part.where(part.notna(), None).to_dict("records"):
                arrived.setdefault(json.dumps([event[k] for k in keys]), []).append(event)
        passed, rows = held.getCurrentWatermarkMs() * 1000, []
        for key, events in arrived.items():
            settled, waiting = known.get(key, (None, []))
            seen = {e["request_id"] for e in waiting}
            for event in events:
                if event["request_id"] not in seen:
                    seen.add(event["request_id"])
                    waiting.append(event)
            waiting.sort(key=lambda e: (e["ts"], e["request_id"]))
            state, rest = settled, []
            for event in waiting:
                state, row = apply(state, event)
                if summary is None:
                    rows.append(row)
                if event["ts"] < passed:
                    settled = state
                else:
                    rest.append(event)
            if summary is not None:
                rows.append({**summary(state), **dict(zip(keys, json.loads(key)))})
            if rest or settled not in (None, {}):
                known[key] = settled, rest
            else:
                known.pop(key, None)
        held.update((json.dumps(known),))
        if rows:
            yield pd.DataFrame(rows, columns=names, dtype=object)

    return state_groups(events, *keys).applyInPandasWithState(run, schema, "known string", "update", "NoTimeout")
