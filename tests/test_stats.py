import math

import pytest

from cartwheel.operators import binning, relational
from cartwheel.plans import experiment, rfm
from tests.oracle import assert_matches_sql


def test_quantile_bins_are_right_closed(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 7)], "x double")
    got = [r.b for r in binning.quantile_bins(df, "x", 5, "b").orderBy("x").collect()]
    assert got == [1, 1, 2, 3, 4, 5]


def test_group_mode_is_a_true_mode(spark):
    df = spark.createDataFrame([("a", 2), ("a", 2), ("a", 9), ("b", 3), ("b", 1)], "k string, m int")
    got = {r.k: r.m for r in relational.group_mode(df, ["k"], "m").collect()}
    assert got == {"a": 2, "b": 1}


def test_keep_first_survives_repartitioning(spark):
    df = spark.createDataFrame([(1, 3, "x"), (1, 1, "y"), (2, 5, "z"), (1, 1, "w")], "k int, o int, v string")
    a = sorted(relational.keep_first(df, ["k"], ["o", "v"]).collect())
    b = sorted(relational.keep_first(df.repartition(7), ["k"], ["o", "v"]).collect())
    assert a == b and [r.v for r in a] == ["w", "z"]


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (10.0,)], "x double")
    rows = binning.equal_width_histogram(df, "x", 5).orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 0, 0, 0, 1]
    assert rows[-1].upper == 10.0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rfm_scores_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(rfm.rfm_scores_job(spark, root), root, rfm.RFM_SCORES_SQL)


def test_every_code_has_exactly_one_segment():
    codes = [c for v in rfm.SEGMENTS.values() for c in v.split()]
    assert len(codes) == 125 and len(set(codes)) == 125


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ab_reports_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(experiment.conversion_by_arm_job(spark, root), root, experiment.CONVERSION_BY_ARM_SQL)
    assert_matches_sql(experiment.response_rule_check_job(spark, root), root, experiment.RESPONSE_RULE_CHECK_SQL)


def test_ab_decision_counts_add_up(spark, odd):
    row = experiment.ab_test_decision_job(spark, odd).first()
    assert row.dof == 1 and (row.p_value is None or 0 <= row.p_value <= 1)
    assert row.reject_null == (row.p_value is not None and row.p_value <= 0.05)


def test_response_quality_matches_sql(spark, odd):
    assert_matches_sql(experiment.ab_response_quality_job(spark, odd), odd, experiment.RESPONSE_QUALITY_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rfm_segmentation_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(rfm.rfm_segmentation_job(spark, root), root, rfm.RFM_SEGMENTATION_SQL)


def test_line_frequency_counts_items(spark, odd):
    by_booking = {r.customer_id: r.frequency for r in rfm.rfm_table(rfm.Tables(spark, odd).bookings).collect()}
    by_line = {r.customer_id: r.frequency for r in rfm.rfm_table(rfm.Tables(spark, odd).bookings, "lines").collect()}
    assert set(by_booking) == set(by_line) and all(by_line[k] >= by_booking[k] for k in by_booking)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ab_decision_matches_a_direct_computation(spark, request, which):
    from tests.oracle import duckdb_rows
    root = request.getfixturevalue(which)
    cy, cn, ey, en, noans, contra = duckdb_rows(root, """
        with a as (select distinct on (auction_id) * from ad_responses),
        k as (select * from a where ((yes = 1 and no = 0) or (yes = 0 and no = 1)) and experiment in ('control', 'exposed'))
        select count(*) filter (where experiment = 'control' and yes = 1) as cy,
               count(*) filter (where experiment = 'control' and yes = 0) as cn,
               count(*) filter (where experiment = 'exposed' and yes = 1) as ey,
               count(*) filter (where experiment = 'exposed' and yes = 0) as en,
               (select count(*) from a where yes = 0 and no = 0) as noans,
               (select count(*) from a where yes = 1 and no = 1) as contra from k""",
        ["cy", "cn", "ey", "en", "noans", "contra"])[0]
    obs = [[cy, cn], [ey, en]]
    n = cy + cn + ey + en
    chi2 = 0.0
    for i in range(2):
        for j in range(2):
            e = sum(obs[i]) * (obs[0][j] + obs[1][j]) / n
            chi2 += max(abs(obs[i][j] - e) - 0.5, 0) ** 2 / e
    row = experiment.ab_test_decision_job(spark, root).first()
    assert (row.n_kept, row.n_no_answer, row.n_contradictions) == (n, noans, contra)
    assert math.isclose(row.chi2, chi2, rel_tol=1e-9)
    assert math.isclose(row.p_value, math.erfc(math.sqrt(chi2 / 2)), rel_tol=1e-9)
    assert math.isclose(row.rate_control, cy / (cy + cn)) and math.isclose(row.rate_exposed, ey / (ey + en))


def test_one_answer_beside_a_null_counts(spark):
    # made-up answers: yes beside null, both, neither, no
    rows = [("a", "exposed", 1, None), ("b", "exposed", 1, 1), ("c", "exposed", 0, 0), ("d", "exposed", 0, 1)]
    df = spark.createDataFrame(rows, "auction_id string, experiment string, yes int, no int")
    got = experiment.conversion_by_arm(df).first()
    assert (got.users, got.successes, got.failures, got.rate) == (2, 1, 1, 0.5)


def test_a_no_beside_a_null_yes_counts_in_both_arms(spark):
    rows = [(f"{arm}{i}", arm, 1 if i < 20 else (None if i % 2 else 0), 0 if i < 20 else 1)
            for arm in ("control", "exposed") for i in range(50)]
    result = experiment.ab_test(spark.createDataFrame(rows, "auction_id string, experiment string, yes int, no int")).first()
    assert (result["n_kept"], result["rate_control"], result["rate_exposed"], result["reject_null"]) == (100, 0.4, 0.4, False)
