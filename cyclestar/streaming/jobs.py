"""Structured Streaming jobs over arriving landing and table files.

Every job declares its source schema (nothing is inferred), keeps its
progress in a checkpoint folder, and writes through a sink that is exactly
once per micro-batch: the file sink (which records committed files), or
``foreachBatch`` writes keyed by the batch id, which a retried batch simply
overwrites. Each run drains what has arrived (``availableNow``) and stops; a
later run resumes from the checkpoint.

Event times are zone-less wall-clock values. Spark's watermarks need
``TIMESTAMP``, so event times are cast under the UTC session (which keeps the
wall clock) and window bounds are cast back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestar import spec
from cyclestar.config import use_utc
from cyclestar.operators import publish
from cyclestar.sources import landing

LANDING_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType())])
TRIPS_READ_COLUMNS = ["file", "line_no"] + spec.TRIPS.columns


def arrivals(spark: SparkSession, folder: str, schema: T.StructType,
             files_per_trigger: int = 1) -> DataFrame:
    """A stream of Parquet files arriving in ``folder``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
                 .parquet(folder))


def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _state_in(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Streams that start in here for the first time deal their state to ``partitions`` (None: as the session says).

    Every micro-batch reads and commits each part of the state, even an empty one, and a stream
    keeps the number of parts that it began with.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions or before)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``foreachBatch`` under ``root/batch_id=N``, with batch_id."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not publish.path_exists(spark, root):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(root)


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder; a retry overwrites it."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


# ---------------------------------------------------------------- trips landing to bronze

def trips_to_bronze(spark: SparkSession, landing_folder: str, bronze_path: str,
                    checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Append every trips landing line, parsed, to an append-only bronze table.

    The file sink commits each micro-batch once (its log names the committed
    files), so however the stream is stopped and restarted every line lands
    exactly once. Returns the bronze table.
    """
    use_utc(spark)
    lines = arrivals(spark, landing_folder, LANDING_SCHEMA, files_per_trigger)
    parsed = landing.read_entity(lines, "trips")
    _drain(parsed.writeStream.format("parquet").outputMode("append")
                 .option("path", bronze_path), checkpoint)
    return spark.read.parquet(bronze_path)


# ---------------------------------------------------------------- hourly departures

HOURLY_SCHEMA = T.StructType([T.StructField("start_station_id", T.StringType()),
                              T.StructField("window_start", T.TimestampNTZType()),
                              T.StructField("departures", T.LongType())])


def hourly_departures(spark: SparkSession, trips_folder: str, out_path: str, checkpoint: str,
                      lateness: str = "73 hours", files_per_trigger: int = 1,
                      state_partitions: int | None = None) -> DataFrame:
    """Departures per start station and hour, counting rides up to ``lateness`` late.

    State is bounded by the event-time watermark: once it passes an hour's end, the hour is
    appended to the table at ``out_path``, once and for all, and leaves the state. Returns these
    final hours together with those that later arrivals could still change (:func:`open_hours`).
    ``state_partitions`` should fit the number of open hours; the first run fixes it.
    """
    use_utc(spark)
    trips = arrivals(spark, trips_folder, spec.TRIPS.schema, files_per_trigger)
    events = (trips.withColumn("event_time", F.col("start_at").cast("timestamp"))
                   .withWatermark("event_time", lateness)
                   .where(F.col("start_at").isNotNull() & F.col("start_station_id").isNotNull()))
    counts = (events.groupBy("start_station_id", F.window("event_time", "1 hour").alias("w"))
                    .agg(F.count(F.lit(1)).alias("departures"))
                    .select("start_station_id",
                            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                            "departures"))
    with _state_in(spark, state_partitions):
        _drain(counts.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint)
    return spark.read.schema(HOURLY_SCHEMA).parquet(out_path).unionByName(open_hours(spark, checkpoint))


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts that a stopped :func:`hourly_departures` holds in its state, as of its last batch."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key").getField(state.schema["key"].dataType.names[0]).alias("start_station_id"),
                        F.col("key").getField(state.schema["key"].dataType.names[1])["start"]
                         .cast("timestamp_ntz").alias("window_start"),
                        F.col("value").getField(state.schema["value"].dataType.names[0]).alias("departures"))


# ---------------------------------------------------------------- first arrival per trip

def dedup_trips(spark: SparkSession, landing_folder: str, out_path: str, checkpoint: str,
                files_per_trigger: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Trips landing rows with repeats and corrections dropped: first arrival per trip_id.

    Seen ids live in the state of a streaming aggregate (checkpointed), so they survive restarts;
    within a micro-batch the earliest file and line wins, which keeps the result independent of
    how files are batched. An id is new if all its rows came in the current micro-batch, whose
    time is the same for all of them. ``state_partitions`` should fit the number of trips to
    come; the first run fixes it.
    """
    use_utc(spark)
    root = out_path.rstrip("/")
    lines = arrivals(spark, landing_folder, LANDING_SCHEMA, files_per_trigger)
    rows = (landing.read_entity(lines, "trips").where(F.col("trip_id").isNotNull())
                   .withColumn("arrived", F.current_timestamp()))
    firsts = (rows.groupBy("trip_id")
                  .agg(F.min(F.struct(*[c for c in TRIPS_READ_COLUMNS if c != "trip_id"])).alias("first"),
                       F.min("arrived").alias("since"), F.max("arrived").alias("until"))
                  .where(F.col("since") == F.col("until"))
                  .select("trip_id", "first.*").select(*TRIPS_READ_COLUMNS))
    with _state_in(spark, state_partitions):
        _drain(firsts.writeStream.outputMode("update").foreachBatch(
            lambda batch, n: _write_batch(batch, root, n)), checkpoint)
    return _batches(spark, root, firsts.schema).drop("batch_id")


# ---------------------------------------------------------------- late rows

LATE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("trip_id", T.StringType()), T.StructField("start_at", T.TimestampNTZType()),
    T.StructField("watermark", T.TimestampNTZType())])
MAX_SCHEMA = T.StructType([T.StructField("file", T.StringType()),
                           T.StructField("max_start", T.TimestampNTZType())])


def _route_late(batch: DataFrame, batch_id: int, root: str, slack_hours: int) -> None:
    spark = batch.sparkSession
    rows = batch.where(F.col("start_at").isNotNull())
    per_file = rows.groupBy("file").agg(F.max("start_at").alias("max_start"))
    # All earlier batches count as one file that comes before the others.
    prior = (_batches(spark, f"{root}/file_max", MAX_SCHEMA).where(F.col("batch_id") < batch_id)
             .agg(F.max("max_start").alias("max_start")).select(F.lit("").alias("file"), "max_start"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file of this micro-batch: a handful, so the global window is small.
    marks = (prior.unionByName(per_file)
                  .select("file", (F.max("max_start").over(earlier)
                                   - F.expr(f"INTERVAL {slack_hours} HOURS")).alias("watermark")))
    late = (rows.join(F.broadcast(marks), "file")
                .where(F.col("start_at") < F.col("watermark"))
                .select("file", "line_no", "trip_id", "start_at", "watermark"))
    _write_batch(late, f"{root}/late", batch_id)
    _write_batch(per_file, f"{root}/file_max", batch_id)


def late_trip_rows(spark: SparkSession, landing_folder: str, out_root: str, checkpoint: str,
                   slack_hours: int = 1, files_per_trigger: int = 1) -> DataFrame:
    """Trips rows that arrive behind the event-time watermark, routed to a side table.

    Before each file the watermark is the latest start seen in earlier files
    minus ``slack_hours``; rows of the file starting before it are late. Late
    rows are written to their own table instead of being dropped silently.
    """
    use_utc(spark)
    root = out_root.rstrip("/")
    lines = arrivals(spark, landing_folder, LANDING_SCHEMA, files_per_trigger)
    rows = landing.read_entity(lines, "trips").select("file", "line_no", "trip_id", "start_at")
    _drain(rows.writeStream.foreachBatch(lambda df, n: _route_late(df, n, root, slack_hours)),
           checkpoint)
    return _batches(spark, f"{root}/late", LATE_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------- running spend

SPEND_SCHEMA = T.StructType([T.StructField("rider_id", T.LongType()),
                             T.StructField("payments", T.LongType()),
                             T.StructField("spend", T.DecimalType(20, 2))])


def _copies(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """The folder of each bucket's last copy in a table written by :func:`_add_payments`.

    Folder names say which it is, so no file is opened. ``before`` leaves out a batch and those after it.
    """
    found = {}
    for path in publish.matching_paths(spark, f"{root}/batch_id=*/bucket=*"):
        batch, bucket = (int(name.split("=")[1]) for name in path.split("/")[-2:])
        if before is None or batch < before:
            found[bucket] = max(found.get(bucket, (-1, "")), (batch, path))
    return {bucket: path for bucket, (_, path) in found.items()}


def _totals(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The totals in some buckets of a table written by :func:`_add_payments`, one row per rider."""
    return spark.read.schema(SPEND_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SPEND_SCHEMA)


def _add_payments(payments: DataFrame, batch_id: int, root: str, buckets: int) -> None:
    """Put totals that include a micro-batch's payments in the place of their riders' earlier ones.

    Riders are dealt to ``buckets``. A batch writes each bucket that it changes anew, into its own
    folder, and the last such copy of a bucket counts. It adds to the copies of earlier batches
    only, so a retried batch gives the same totals.
    """
    spark = payments.sparkSession
    bucket = F.pmod(F.xxhash64("rider_id"), F.lit(buckets)).cast("int").alias("bucket")
    payments = payments.persist()
    changed = payments.agg(F.collect_set(bucket)).first()[0]
    if changed:
        before = [path for number, path in _copies(spark, root, batch_id).items() if number in changed]
        rows = payments.select("rider_id", F.lit(1).cast("long").alias("payments"),
                               F.col("amount").cast("decimal(20,2)").alias("spend"))
        rows = rows.unionByName(_totals(spark, before)) if before else rows
        # Dealt by bucket, all rows of a rider are already together.
        (rows.select("*", bucket).repartition(len(changed), "bucket").groupBy("bucket", "rider_id")
             .agg(F.sum("payments").alias("payments"), F.sum("spend").cast("decimal(20,2)").alias("spend"))
             .write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/batch_id={batch_id}"))
    payments.unpersist()


def rider_spend_totals(spark: SparkSession, payments_folder: str, out_root: str,
                       checkpoint: str, files_per_trigger: int = 1, buckets: int = 16,
                       state_partitions: int | None = None) -> DataFrame:
    """Running payments and spend per rider, each payment_id counted once.

    Repeats are dropped by the streaming de-duplication state (payment ids are the key); each
    micro-batch adds its new payments to a table of totals keyed by rider. A batch rewrites the
    ``buckets`` of the table that it touches, each a file of its own, so their number should fit
    the riders to come and stay the same in later runs. ``state_partitions`` should fit the number
    of payments to come; the first run fixes it.
    """
    use_utc(spark)
    pays = arrivals(spark, payments_folder, spec.PAYMENTS.schema, files_per_trigger)
    valid = pays.where(F.col("payment_id").isNotNull() & F.col("rider_id").isNotNull()
                       & F.col("amount").isNotNull())
    new = valid.dropDuplicates(["payment_id"]).select("rider_id", "amount")
    root = out_root.rstrip("/")
    with _state_in(spark, state_partitions):
        _drain(new.writeStream.foreachBatch(lambda rows, batch: _add_payments(rows, batch, root, buckets)), checkpoint)
    return _totals(spark, list(_copies(spark, root).values()))
