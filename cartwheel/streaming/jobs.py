"""Streaming jobs over the clickstream and booking tables.

Each job reads its table as a stream, keeps its state in the streaming state store
(checkpointed below the shared folder), and writes an exactly-once result table. Rerunning a
job over the same input resumes from its checkpoint and leaves the result unchanged.

Repeated deliveries are dropped with ``dropDuplicates`` on the id alone, so no event is lost
however late it (or its copy) arrives; the seen ids live in the RocksDB state store, spread
over the state partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.expressions import money
from cartwheel.session import job_dir
from cartwheel.sources.tables import SCHEMAS, table_path
from cartwheel.streaming.io import BatchLog, insert_new_rows, read_stream, run_to_end, use_rocksdb_state

EVENT_NAMES = ("CLICK", "HOMEPAGE", "ADD_TO_CART", "SCROLL", "ITEM_DETAIL", "SEARCH", "BOOKING",
               "PROMO_PAGE", "ADD_PROMO")
SOURCES = ("MOBILE", "WEB")


def unique_event_stream(spark: SparkSession, path: str, files: int | None = None) -> DataFrame:
    return read_stream(spark, path, SCHEMAS["click_stream"], files).dropDuplicates(["event_id"])


def hourly_event_counts(spark: SparkSession, click_stream_path: str, out: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Running distinct-event counts per (hour, event name); late events update their hour."""
    use_rocksdb_state(spark)
    ev = unique_event_stream(spark, click_stream_path, files_per_batch)
    counts = (ev.where(F.col("event_name").isNotNull() & F.col("event_time").isNotNull())
              .groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour_start"), "event_name")
              .agg(F.count(F.lit(1)).alias("n")))
    log = BatchLog(f"{out}/updates")
    run_to_end(counts, f"{out}/checkpoint", log)
    return _publish(spark, log.latest(spark, ["hour_start", "event_name"]), f"{out}/result")


def session_activity(spark: SparkSession, click_stream_path: str, out: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Per session: first and last event time, distinct events, booking events and sources."""
    use_rocksdb_state(spark)
    ev = unique_event_stream(spark, click_stream_path, files_per_batch)
    per = ev.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("event_name") == "BOOKING").alias("n_booking"),
        # the set of traffic sources of one session is tiny, so it is kept as a set in state
        F.size(F.collect_set("traffic_source")).cast("long").alias("n_sources"))
    log = BatchLog(f"{out}/updates")
    run_to_end(per, f"{out}/checkpoint", log)
    return _publish(spark, log.latest(spark, ["session_id"]), f"{out}/result")


def daily_booking_revenue(spark: SparkSession, bookings_path: str, out: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Per day: distinct successful bookings, revenue (decimal) and bookings with a promo code."""
    use_rocksdb_state(spark)
    b = read_stream(spark, bookings_path, SCHEMAS["bookings"], files_per_batch)
    ok = b.where(F.col("payment_status") == "Success").dropDuplicates(["booking_id"])
    per = ok.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.sum(money("total_amount")).cast("decimal(18,2)").alias("revenue"),
        F.count("promo_code").alias("promo_bookings"))
    log = BatchLog(f"{out}/updates")
    run_to_end(per, f"{out}/checkpoint", log)
    return _publish(spark, log.latest(spark, ["day"]), f"{out}/result")


def _publish(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the current result table to a folder of its own and read it back."""
    path = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


# --- ingestion into deduplicated tables ----------------------------------------------------

def event_problem() -> F.Column:
    """Why an event row is invalid, or null when it is valid."""
    return (F.when(F.col("event_id").isNull(), "missing event_id")
            .when(F.col("session_id").isNull(), "missing session_id")
            .when(F.col("event_time").isNull(), "missing event_time")
            .when(F.col("traffic_source").isNull(), "missing traffic_source")
            .when(~F.coalesce(F.col("event_name").isin(*EVENT_NAMES), F.lit(False)), "unknown event_name")
            .when(~F.col("traffic_source").isin(*SOURCES), "unknown traffic_source"))


def ingest_click_stream(spark: SparkSession, click_stream_path: str, out: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Validate raw events, quarantine bad rows with a reason, and insert each valid event
    once into a clean table partitioned by event date. Resumable and replay-safe."""
    raw = read_stream(spark, click_stream_path, SCHEMAS["click_stream"], files_per_batch)
    clean_path, quarantine = f"{out}/events", f"{out}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", event_problem()).cache()
        (checked.where(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
        valid = (checked.where(F.col("reason").isNull()).drop("reason")
                 .withColumn("event_date", F.to_date("event_time")))
        insert_new_rows(valid, clean_path, ["event_id"], ["event_date"])
        checked.unpersist()

    run_to_end(raw, f"{out}/checkpoint", sink, output_mode="append")
    return spark.read.parquet(clean_path).select(*SCHEMAS["click_stream"].names, "event_date")


def merge_bookings(spark: SparkSession, bookings_path: str, out: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Upsert booking batches by booking_id into a booking table.

    Rows sharing a booking_id are identical copies, so the stored row already equals any
    later arrival and an insert-if-absent is the whole upsert. Replays change nothing. The
    table is partitioned by creation date (copies share it), so each batch is checked only
    against the stored dates it touches; the date column is dropped on read.
    """
    raw = read_stream(spark, bookings_path, SCHEMAS["bookings"], files_per_batch)
    table = f"{out}/bookings"

    def sink(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("created_date", F.coalesce(F.to_date("created_at"), F.lit("1970-01-01").cast("date")))
        insert_new_rows(dated, table, ["booking_id"], ["created_date"])

    run_to_end(raw, f"{out}/checkpoint", sink, output_mode="append")
    return spark.read.parquet(table).select(*SCHEMAS["bookings"].names)


# --- jobs over a folder of tables ----------------------------------------------------------

def stream_event_counts_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct-event counts per hour and event name over the clickstream as a stream."""
    src = table_path(root, "click_stream")
    return hourly_event_counts(spark, src, job_dir(spark, "stream_event_counts_hourly", src))


def stream_session_activity_job(spark: SparkSession, root: str) -> DataFrame:
    src = table_path(root, "click_stream")
    return session_activity(spark, src, job_dir(spark, "stream_session_activity", src))


def stream_daily_booking_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    src = table_path(root, "bookings")
    return daily_booking_revenue(spark, src, job_dir(spark, "stream_daily_booking_revenue", src))


def click_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate, quarantine, deduplicate and write the clickstream as a table by event date."""
    src = table_path(root, "click_stream")
    return ingest_click_stream(spark, src, job_dir(spark, "click_stream_ingest", src))


def booking_table_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge booking batches by booking_id into a booking table, replay-safe."""
    src = table_path(root, "bookings")
    return merge_bookings(spark, src, job_dir(spark, "booking_table_merge", src))


# --- the final results stated in SQL over the same tables ----------------------------------

STREAM_EVENT_COUNTS_HOURLY_SQL = """
select date_trunc('hour', event_time) as hour_start, event_name, count(distinct event_id) as n
from click_stream where event_name is not null and event_time is not null group by 1, 2
"""

STREAM_SESSION_ACTIVITY_SQL = """
with e as (select distinct on (event_id) * from click_stream)
select session_id, min(event_time) as first_event_time, max(event_time) as last_event_time,
       count(*) as n_events, count(*) filter (where event_name = 'BOOKING') as n_booking,
       count(distinct traffic_source) as n_sources
from e where session_id is not null group by 1
"""

STREAM_DAILY_BOOKING_REVENUE_SQL = """
with b as (select distinct on (booking_id) * from bookings where payment_status = 'Success')
select cast(created_at as date) as day, count(*) as n_bookings,
       sum(cast(total_amount as decimal(18,2))) as revenue, count(promo_code) as promo_bookings
from b group by 1
"""

CLICK_STREAM_INGEST_SQL = """
select distinct on (event_id) *, cast(event_time as date) as event_date from click_stream
where event_id is not null and session_id is not null and event_time is not null and traffic_source is not null
  and event_name in ('CLICK', 'HOMEPAGE', 'ADD_TO_CART', 'SCROLL', 'ITEM_DETAIL', 'SEARCH', 'BOOKING',
                     'PROMO_PAGE', 'ADD_PROMO')
  and traffic_source in ('MOBILE', 'WEB')
"""

BOOKING_TABLE_MERGE_SQL = "select distinct on (booking_id) * from bookings"
