"""Structured Streaming jobs over field workbooks arriving in a landing folder.

The landing folder receives one file per workbook sheet (already converted to Parquet
with the raw field columns). Files are taken in arrival order, many per micro-batch, however
old they are. Every job keeps its progress in a checkpoint folder and resumes from it after a stop, without
loss or double counting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.field import clean_field_orders, clean_field_units
from fleetlens.sources.tables import append_rows, read_table, replace_table

RAW_ORDERS_SCHEMA = T.StructType([
    T.StructField("serial_number", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])
RAW_UNITS_SCHEMA = T.StructType([
    T.StructField("serial_number", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("deployed_date", T.StringType()),
    T.StructField("unit_price_usd", T.DecimalType(12, 2)),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


# Spark by default skips files a week older than the newest one; late workbooks must load too.
ANY_AGE = "100000d"
# Workbooks are small and every micro-batch has a fixed cost, so batches are bounded by what they read.
BATCH_BYTES = 1 << 30
# What a task should read of a batch, as when Spark splits large files.
TASK_BYTES = 1 << 27


def _landing_stream(spark: SparkSession, landing: str, schema: T.StructType, max_file_age: str,
                    files_per_batch: int | None) -> DataFrame:
    """The landed files in arrival order, ``files_per_batch`` or else ``BATCH_BYTES`` of them per micro-batch."""
    limit = ("maxFilesPerTrigger", int(files_per_batch)) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.format("parquet")
        .schema(schema)
        .option(*limit)
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
        .load(landing)
    )


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def load_orders_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
    max_file_age: str = ANY_AGE,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Clean each arriving order file and append it to the cleaned orders table ``table``.

    ``table`` is the managed table that the batch load writes too. Every micro-batch is
    appended whole under its own number, so each file is appended exactly once, also across
    restarts. A file with a malformed non-blank order date fails its batch,
    which stops the stream before any row of that file is committed. ``loaded_at`` is the
    batch's load time. ``available_now`` processes what has landed and stops; otherwise
    the stream keeps running. Files are committed in groups of about a gigabyte, or of
    ``files_per_batch``, and a malformed file holds back the other files of its group; 1 keeps
    them apart. Spark would give every few workbooks a task and a file of the table; a batch of
    about a gigabyte is written by one task for each core or each ``TASK_BYTES``, if that is more.
    """
    raw = _landing_stream(spark, landing, RAW_ORDERS_SCHEMA, max_file_age, files_per_batch)
    clean = clean_field_orders(raw, loaded_at=F.current_timestamp().cast("timestamp_ntz"), strict=True)
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:12]

    def append(batch: DataFrame, batch_id: int) -> None:
        tasks = max(spark.sparkContext.defaultParallelism, BATCH_BYTES // TASK_BYTES)
        append_rows(batch if files_per_batch else batch.coalesce(tasks), table, key=f"{stream}-{batch_id:09d}")

    query = clean.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(append)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    return _run(query.start(), wait and available_now)


def daily_spend_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    lateness_days: int = 30,
    available_now: bool = True,
    wait: bool = True,
    max_file_age: str = ANY_AGE,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep daily consumable spend up to date from arriving order files.

    Rows are cleaned as in the batch load; rows without an order date are dropped. A row
    is late, and never counted, when it arrived after the end of its order day plus
    ``lateness_days``; the rule uses the row's own arrival time, so the result does not
    depend on how files are grouped into batches. The streaming aggregation keeps one
    state row per order day (bounded by the calendar, not by the data volume). Each
    micro-batch writes the complete daily table as a new version of ``table``; a batch
    replayed after a restart writes the same content again.
    """
    raw = _landing_stream(spark, landing, RAW_ORDERS_SCHEMA, max_file_age, files_per_batch)
    clean = clean_field_orders(raw, strict=True).filter(F.col("order_date").isNotNull())
    day = F.to_date("order_date")
    deadline = F.date_add(day, 1 + int(lateness_days)).cast("timestamp_ntz")
    daily = (
        clean.filter(F.col("received_at") <= deadline)
        .groupBy(day.alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("bigint").alias("total_qty"),
            F.sum("total_cost").cast("decimal(38,2)").alias("total_spend"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    query = (
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    return _run(query.start(), wait and available_now)


def read_daily_spend(spark: SparkSession, table: str) -> DataFrame:
    """The latest published daily spend table."""
    return read_table(spark, table)


# Fleet status ----------------------------------------------------------------------------

_CHANGES_SCHEMA = "status string, change long"


def fleet_status_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
    max_file_age: str = ANY_AGE,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Live count of units per status, each serial counted once at its latest report.

    Reports are cleaned as in the batch load. The stream's state is one row per serial, its latest
    report: that with the greatest arrival time, then file, then status. Each micro-batch counts
    these rows and writes what changed since the batches before it, one row per status, to its own
    partition of ``table``. A batch replayed after a restart overwrites its partition with the same
    changes. ``read_fleet_status`` adds them up.
    """
    raw = _landing_stream(spark, landing, RAW_UNITS_SCHEMA, max_file_age, files_per_batch)
    latest = clean_field_units(raw).where("serial_number IS NOT NULL").groupBy("serial_number").agg(
        F.max(F.struct("received_at", "source_file", "status")).alias("latest"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changes = batch.groupBy("latest.status").agg(F.count(F.lit(1)).alias("change"))
        if batch_id:
            before = _status_changes(batch.sparkSession, table).where(F.col("batch") < batch_id)
            changes = changes.unionByName(before.select("status", (-F.col("change")).alias("change")))
        changes = changes.groupBy("status").agg(F.sum("change").alias("change")).where("change <> 0")
        changes.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")

    query = latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    return _run(query.start(), wait and available_now)


def _status_changes(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{_CHANGES_SCHEMA}, batch long").parquet(table)


def read_fleet_status(spark: SparkSession, table: str) -> DataFrame:
    """The latest unit count per status."""
    return _status_changes(spark, table).groupBy("status").agg(F.sum("change").alias("units")).where("units > 0")
