"""A/B test on ad responses: cleaning, conversion per arm and a corrected chi-square decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.profiling import rule_check
from cartwheel.operators.relational import drop_copies
from cartwheel.operators.stats import chi2_p_value, chi_square_2x2
from cartwheel.sources.tables import Tables


def answered(c_yes: str = "yes", c_no: str = "no"):
    """Exactly one of the two answers is 1; the other may be null."""
    return F.col(c_yes).eqNullSafe(1) != F.col(c_no).eqNullSafe(1)


def response_rules(df: DataFrame) -> DataFrame:
    """Count and percent of rows per answer rule: both, neither, yes only, no only."""
    y, n = F.col("yes"), F.col("no")
    return rule_check(df, {"both": (y == 1) & (n == 1), "neither": (y == 0) & (n == 0),
                           "yes_only": (y == 1) & (n == 0), "no_only": (y == 0) & (n == 1)})


RESPONSE_RULE_CHECK_SQL = """
select * from (
  select 'both' as rule, count(*) filter (where yes = 1 and no = 1) as n from ad_responses
  union all select 'neither', count(*) filter (where yes = 0 and no = 0) from ad_responses
  union all select 'yes_only', count(*) filter (where yes = 1 and no = 0) from ad_responses
  union all select 'no_only', count(*) filter (where yes = 0 and no = 1) from ad_responses)
, (select count(*) as total from ad_responses) t
"""
RESPONSE_RULE_CHECK_SQL = ("select rule, n, 100.0 * n / total as pct from (" + RESPONSE_RULE_CHECK_SQL + ")")


def conversion_by_arm(df: DataFrame) -> DataFrame:
    """Per arm: answering auctions, yes and no answers, and the yes rate."""
    kept = drop_copies(df, ["auction_id"]).where(answered())
    return (kept.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("yes") == 1).alias("successes"),
        F.count_if(F.col("no") == 1).alias("failures"))
        .withColumn("rate", F.col("successes") / F.col("users")))


CONVERSION_BY_ARM_SQL = """
with a as (select distinct on (auction_id) * from ad_responses)
select experiment, count(*) as users, count(*) filter (where yes = 1) as successes,
       count(*) filter (where no = 1) as failures, count(*) filter (where yes = 1) / count(*) as rate
from a where (yes is not distinct from 1) <> (no is not distinct from 1) group by experiment
"""


def ab_test(df: DataFrame, control: str = "control", exposed: str = "exposed", alpha: float = 0.05) -> DataFrame:
    """Drop repeats, contradictions and non-answers, then test yes rates by arm (Yates)."""
    a = drop_copies(df, ["auction_id"])
    arm, y, n = F.col("experiment"), F.col("yes"), F.col("no")
    keep = answered() & arm.isin(control, exposed)
    counts = a.agg(
        F.count_if(keep).alias("n_kept"),
        F.count_if((y == 0) & (n == 0)).alias("n_no_answer"),
        F.count_if((y == 1) & (n == 1)).alias("n_contradictions"),
        F.count_if(keep & (arm == control) & (y == 1)).alias("_cy"),
        F.count_if(keep & (arm == control) & ~y.eqNullSafe(1)).alias("_cn"),
        F.count_if(keep & (arm == exposed) & (y == 1)).alias("_ey"),
        F.count_if(keep & (arm == exposed) & ~y.eqNullSafe(1)).alias("_en"))
    cy, cn, ey, en = [F.col(c).cast("double") for c in ("_cy", "_cn", "_ey", "_en")]
    test = chi_square_2x2(cy, cn, ey, en)
    out = counts.select(
        "n_kept", "n_no_answer", "n_contradictions",
        F.try_divide(cy, cy + cn).alias("rate_control"), F.try_divide(ey, ey + en).alias("rate_exposed"),
        test["chi2"].alias("chi2"), test["dof"].cast("int").alias("dof"))
    out = out.withColumn("p_value", F.when(F.col("chi2").isNotNull(), chi2_p_value(F.col("chi2"), F.col("dof"))))
    return out.withColumn("reject_null", F.coalesce(F.col("p_value") <= alpha, F.lit(False)))


def response_quality(df: DataFrame) -> DataFrame:
    """Repeated auction ids, contradictions and non-answers in the raw responses."""
    y, n = F.col("yes"), F.col("no")
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  (F.count(F.lit(1)) - F.count_distinct("auction_id")).alias("n_repeated_ids"),
                  F.count_if((y == 1) & (n == 1)).alias("n_contradictions"),
                  F.count_if((y == 0) & (n == 0)).alias("n_no_answer"))


def ab_test_decision_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean ad responses and decide by a continuity-corrected chi-square whether the arms' yes rates differ."""
    return ab_test(Tables(spark, root).ad_responses)


def conversion_by_arm_job(spark: SparkSession, root: str) -> DataFrame:
    return conversion_by_arm(Tables(spark, root).ad_responses)


def response_rule_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of raw ad responses per answer rule."""
    return response_rules(Tables(spark, root).ad_responses)


RESPONSE_QUALITY_SQL = """
select count(*) as n_rows, count(*) - count(distinct auction_id) as n_repeated_ids,
       count(*) filter (where yes = 1 and no = 1) as n_contradictions,
       count(*) filter (where yes = 0 and no = 0) as n_no_answer
from ad_responses
"""
AB_RESPONSE_QUALITY_SQL = RESPONSE_QUALITY_SQL


def ab_response_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw-response checks before the test: repeated ids, contradictions, non-answers."""
    return response_quality(Tables(spark, root).ad_responses)
