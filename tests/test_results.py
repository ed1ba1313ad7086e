"""Written results: independent of each other and of earlier inputs."""

import shutil
from cartwheel.plans import customer360, fashion
from cartwheel.streaming import jobs


def test_earlier_results_stay_readable(spark, sf0001):
    for first, second in [(customer360.purchase_lifecycle_job, customer360.review_profile_job),
                          (fashion.booking_lines_explode_job, fashion.booking_lines_explode_job)]:
        one, two = first(spark, sf0001), second(spark, sf0001)
        assert one.count() > 0 and two.count() > 0


def test_replaced_file_gives_new_result(spark, sf0001, sf001, tmp_path):
    table = tmp_path / "bookings.parquet"
    counts = []
    for source in (sf0001, sf001):
        shutil.copyfile(f"{source}/bookings.parquet", table)
        result = jobs.stream_daily_booking_revenue_job(spark, str(tmp_path))
        expected = jobs.stream_daily_booking_revenue_job(spark, source)
        counts.append(result.count())
        assert sorted(map(str, result.collect())) == sorted(map(str, expected.collect()))
    assert counts[0] < counts[1]
