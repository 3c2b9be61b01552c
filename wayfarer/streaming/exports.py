"""Structured Streaming jobs over export files as they land in a folder.

Every job reads the landing folder with the explicit export schema (no
inference, no schema drift between files), all files that have arrived in one
micro-batch unless a limit is given, and keeps its progress in a checkpoint
folder: after a stop, a restart resumes from the last committed batch.

Exactly-once output comes from the sink: the Parquet file sink records each
batch's files in its own log, and ``foreachBatch`` sinks here only write
idempotently (a replayed batch overwrites exactly what it wrote before).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.parsing import parse_date, year_of_source
from wayfarer.operators import cleaning
from wayfarer.schema import EXPORT_COLUMNS, RAW_SCHEMA, SOURCE_FILE, TEXT_SCHEMA
from wayfarer.sources.store import finish_swaps


def read_export_stream(
    spark: SparkSession,
    landing: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Export lines from files arriving in ``landing``, in the standard layout.

    Parquet files carry ``SourceFile`` as a column; CSV files (with header)
    take it from the file name. A stream binds CSV columns by position, so a
    CSV file whose header is not in the standard order fails the batch
    instead of swapping columns silently.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        df = (
            reader.schema(TEXT_SCHEMA).option("header", True).option("enforceSchema", False)
            .option("escape", '"').csv(landing)
            .withColumn(SOURCE_FILE, F.col("_metadata.file_name"))
        )
        return df.select(
            F.col(EXPORT_COLUMNS[0]).cast("bigint").alias(EXPORT_COLUMNS[0]),
            *EXPORT_COLUMNS[1:], SOURCE_FILE,
        )
    return reader.schema(RAW_SCHEMA).format(fmt).load(landing)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_clean(
    spark: SparkSession,
    landing: str,
    centroids: DataFrame,
    sink: str,
    rejected_sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Clean arriving export files into the Year-partitioned cleaned table.

    Two queries share the source: one appends cleaned rows, one appends the
    dropped lines with their reason to the quarantine table. Each has its
    own checkpoint, so either restarts exactly where it stopped. Both tables
    may already hold rows that a batch job wrote; those stay.
    """
    def appended(rows_of: Callable[[DataFrame], DataFrame], path: str, progress: str) -> StreamingQuery:
        def write(batch: DataFrame, batch_id: int) -> None:
            append_years(batch, rows_of, path, f"arrived-{zlib.crc32(progress.encode()):08x}-{batch_id}")

        lines = read_export_stream(spark, landing, fmt)
        return _start(lines.writeStream.foreachBatch(write).option("checkpointLocation", progress), available_now)

    base = checkpoint.rstrip("/")
    return (appended(lambda lines: cleaning.clean(lines, centroids), sink, f"{base}/cleaned"),
            appended(cleaning.rejected, rejected_sink, f"{base}/rejected"))


def append_years(lines: DataFrame, rows_of: Callable[[DataFrame], DataFrame], path: str, name: str) -> None:
    """Add ``rows_of(lines)`` to a Year-partitioned table, as a folder ``name`` in each year's partition.

    Doing it again under the same name replaces what the first attempt wrote,
    so a repeated micro-batch adds nothing twice. Each year reads only its own
    export files' lines; a batch rerun of a year replaces the added rows too.
    """
    finish_swaps(lines.sparkSession, path)
    year = year_of_source(SOURCE_FILE)
    for (value,) in lines.select(year).distinct().collect():  # one row a year
        part = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        own = lines.where(year.eqNullSafe(F.lit(value)))
        rows_of(own).drop("Year").write.mode("overwrite").parquet(f"{path.rstrip('/')}/Year={part}/{name}")


def stream_state_distance(
    spark: SparkSession,
    landing: str,
    centroids: DataFrame,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = False,
) -> StreamingQuery:
    """Running reservations and mean distance per Year and customer state.

    A stateful aggregation without a watermark: lines of old years arriving
    late still update their group. State holds one row per (Year, state),
    a few thousand at most. Each batch writes the complete table over the
    sink, so a replayed batch rewrites the same result.
    """
    kept = cleaning.clean(read_export_stream(spark, landing, fmt), centroids)
    agg = kept.groupBy("Year", "CustomerState").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.avg("DistanceTraveled").alias("AvgDistance"),
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return _start(
        agg.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint),
        available_now,
    )


def stream_daily_bookings(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = False,
) -> StreamingQuery:
    """Lines per order day and reservation id, kept as per-batch partial counts.

    Each batch aggregates its lines to (order_day, id, lines) and writes
    them to its own ``batch=<id>`` folder, replacing whatever an earlier
    attempt of the same batch wrote. :func:`daily_bookings` merges the
    partials into the final counts; no unbounded streaming state is kept,
    and lines arriving long after their day still count.
    """
    lines = read_export_stream(spark, landing, fmt)
    days = lines.select(
        parse_date("OrderDate").alias("order_day"), "HistoricalReservationID"
    ).where(F.col("order_day").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("order_day", "HistoricalReservationID").agg(
            F.count(F.lit(1)).alias("lines")
        )
        part.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    return _start(
        days.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
        available_now,
    )


def daily_bookings(spark: SparkSession, sink: str) -> DataFrame:
    """Final per-day counts from the partials: export lines and distinct reservation ids."""
    parts = spark.read.parquet(sink)
    per_id = parts.groupBy("order_day", "HistoricalReservationID").agg(
        F.sum("lines").alias("lines")
    )
    return per_id.groupBy("order_day").agg(
        F.sum("lines").cast("bigint").alias("Lines"),
        F.count(F.lit(1)).alias("Reservations"),
    )


def stream_dedup(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the first arriving line per reservation id; later lines with that id are dropped.

    Seen ids live in the streaming state store (kept across restarts in the
    checkpoint); with one file per batch and files arriving in year order
    the kept line comes from the id's earliest export year. The state grows
    with the number of distinct ids, so sessions should use the RocksDB
    state store provider (as :func:`wayfarer.session.local_session` does).
    """
    lines = read_export_stream(spark, landing, fmt)
    first = lines.dropDuplicates(["HistoricalReservationID"])
    return _start(
        first.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", sink),
        available_now,
    )
