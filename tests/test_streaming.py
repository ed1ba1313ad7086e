import tempfile

import pytest

from cartwheel.sources.tables import table_path
from cartwheel.streaming import jobs
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.stream_event_counts_hourly_job, jobs.STREAM_EVENT_COUNTS_HOURLY_SQL),
    (jobs.stream_session_activity_job, jobs.STREAM_SESSION_ACTIVITY_SQL),
    (jobs.stream_daily_booking_revenue_job, jobs.STREAM_DAILY_BOOKING_REVENUE_SQL),
    (jobs.click_stream_ingest_job, jobs.CLICK_STREAM_INGEST_SQL),
    (jobs.booking_table_merge_job, jobs.BOOKING_TABLE_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_result_equals_batch(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_rerun_resumes_without_double_counting(spark, odd):
    out = tempfile.mkdtemp(prefix="stream-")
    src = table_path(odd, "bookings")
    first = sorted(jobs.daily_booking_revenue(spark, src, out).collect())
    again = sorted(jobs.daily_booking_revenue(spark, src, out).collect())
    assert first == again


def test_replayed_batch_inserts_nothing(spark, odd):
    from cartwheel.streaming.io import insert_new_rows
    out = tempfile.mkdtemp(prefix="merge-") + "/t"
    batch = spark.read.parquet(table_path(odd, "bookings")).limit(50)
    insert_new_rows(batch, out, ["booking_id"])
    insert_new_rows(batch, out, ["booking_id"])
    stored = spark.read.parquet(out)
    assert stored.count() == stored.select("booking_id").distinct().count()


def _split_copy(spark, src, folder, parts):
    """Copy a table into ``parts`` files in stored row order, repeated rows included."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.read.parquet(src).withColumn("_row", F.monotonically_increasing_id())
    tiled = df.withColumn("_tile", F.ntile(parts).over(Window.orderBy("_row")))
    for i in range(parts):
        (tiled.where(F.col("_tile") == i + 1).drop("_row", "_tile").coalesce(1)
         .write.parquet(f"{folder}/part={i}"))
    return [f"{folder}/part={i}" for i in range(parts)]


@pytest.mark.parametrize("table,run,sql", [
    ("click_stream", jobs.hourly_event_counts, jobs.STREAM_EVENT_COUNTS_HOURLY_SQL),
    ("click_stream", jobs.session_activity, jobs.STREAM_SESSION_ACTIVITY_SQL),
    ("bookings", jobs.daily_booking_revenue, jobs.STREAM_DAILY_BOOKING_REVENUE_SQL),
    ("click_stream", jobs.ingest_click_stream, jobs.CLICK_STREAM_INGEST_SQL),
    ("bookings", jobs.merge_bookings, jobs.BOOKING_TABLE_MERGE_SQL),
], ids=["hourly", "sessions", "revenue", "ingest", "merge"])
def test_many_batches_with_a_restart_equal_one_pass(spark, odd, table, run, sql):
    import os
    import shutil
    scratch = tempfile.mkdtemp(prefix="batches-")
    staged = _split_copy(spark, table_path(odd, table), f"{scratch}/staged", 4)
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    os.makedirs(feed)
    for i, part in enumerate(staged[:2]):  # the first half arrives, then the job stops
        shutil.copytree(part, f"{feed}/{i}")
    run(spark, feed + "/*", out, files_per_batch=1)
    for i, part in enumerate(staged[2:], start=2):  # the rest arrives and the job resumes
        shutil.copytree(part, f"{feed}/{i}")
    got = run(spark, feed + "/*", out, files_per_batch=1)
    assert_matches_sql(got, odd, sql)
