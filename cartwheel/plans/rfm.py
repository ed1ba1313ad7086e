"""Recency-frequency-monetary scoring and segmentation of shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.expressions import floor_days
from cartwheel.operators.binning import right_closed_bin
from cartwheel.operators.ranking import exact_quantiles
from cartwheel.operators.relational import scalar
from cartwheel.functions.literals import booking_items
from cartwheel.plans.fashion import is_success, unique_bookings
from cartwheel.sources.tables import Tables

# Segment of every three-digit R-F-M code (each of the 125 codes appears exactly once).
SEGMENTS = {
    "Lost Customers": "111 112 121 131 141 151",
    "Hibernating Customers": "122 123 132 211 212 222 223 232 233 322 332",
    "Can't Lose Them": "113 114 115 144 154 155 214 215",
    "At Risk": "124 125 133 134 135 142 143 145 152 153 224 225 234 235 242 243 244 245 252 253 254 255",
    "About To Sleep": "213 221 231 241 251 312 321 331",
    "Need Attention": "324 325 334 343 434 443 534 535",
    "Promising": "313 314 315 413 414 415 424 425 513 514 515 521 522 523 524 525",
    "New Customers": "311 411 412 421 422 511 512",
    "Potential Loyalist": "323 333 341 342 351 352 353 423 431 432 433 441 442 451 452 453 531 532 533 541 542 551 552 553",
    "Loyal": "335 344 345 354 355 435 444 543",
    "Champions": "445 454 455 544 545 554 555",
}


MEASURES = ("recency", "frequency", "monetary")


def rfm_table(bookings: DataFrame, frequency: str = "bookings") -> DataFrame:
    """Per shopper with a success: recency (days), frequency, monetary (amount).

    ``frequency="bookings"`` counts successful bookings; ``"lines"`` counts their listed items
    instead (exploded booking lines), while monetary still sums booking amounts.
    """
    b = unique_bookings(bookings, F.col("customer_id").isNotNull())
    latest = scalar(b, F.max("created_at"))
    count = (F.count(F.lit(1)) if frequency == "bookings"
             else F.sum(F.size(F.coalesce(booking_items("product_metadata"), F.array()))).cast("long"))
    per = (b.where(is_success()).groupBy("customer_id")
           .agg(F.max("created_at").alias("_last"), count.alias("frequency"),
                F.sum("total_amount").alias("monetary")))
    return per.select("customer_id", floor_days("_last", latest).alias("recency"), "frequency", "monetary")


def _measures(rfm: DataFrame, *keep: str) -> DataFrame:
    """One row per shopper and measure (``measure``: its name, ``value``)."""
    return rfm.select(*keep, F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                                for m in MEASURES])))


def rfm_scores(bookings: DataFrame, frequency: str = "bookings") -> DataFrame:
    """Quintile scores (recency reversed) and the three-digit code."""
    rfm = rfm_table(bookings, frequency)
    names = ["e1", "e2", "e3", "e4"]
    found = exact_quantiles(_measures(rfm), ["measure"], "value", [0.2, 0.4, 0.6, 0.8], names)
    # three rows of edges, read as one value
    edges = scalar(found, F.struct(*[F.max(F.when(F.col("measure") == m, F.array(*names))).alias(m[0]) for m in MEASURES]))
    scored = (rfm.withColumn("_e", edges)
              .select("customer_id", "recency", "frequency", "monetary",
                      (F.lit(6) - right_closed_bin("recency", F.col("_e.r"))).cast("int").alias("r_score"),
                      right_closed_bin("frequency", F.col("_e.f")).alias("f_score"),
                      right_closed_bin("monetary", F.col("_e.m")).alias("m_score")))
    return scored.withColumn("rfm_code", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))


RFM_SCORES_SQL = """
with b as (select * from (select distinct on (booking_id) * from bookings) where customer_id is not null),
r as (select customer_id, cast(floor(epoch_us((select max(created_at) from b) - max(created_at)) / 86400000000.0)
             as bigint) as recency, count(*) as frequency, sum(total_amount) as monetary
      from b where payment_status = 'Success' group by 1),
e as (select quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) as er, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) as ef,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) as em from r),
s as (select r.*, cast(6 - (1 + len(list_filter(er, lambda x: x < recency))) as integer) as r_score,
             cast(1 + len(list_filter(ef, lambda x: x < frequency)) as integer) as f_score,
             cast(1 + len(list_filter(em, lambda x: x < monetary)) as integer) as m_score from r, e)
select *, cast(r_score as varchar) || cast(f_score as varchar) || cast(m_score as varchar) as rfm_code from s
"""


def segment_of(code_col: str = "rfm_code"):
    pairs = []
    for segment, codes in SEGMENTS.items():
        for code in codes.split():
            pairs += [F.lit(code), F.lit(segment)]
    return F.try_element_at(F.create_map(*pairs), F.col(code_col))


def rfm_segmentation(bookings: DataFrame) -> DataFrame:
    """Per shopper: R, F, M, scores, code and named segment."""
    return rfm_scores(bookings).withColumn("segment", segment_of())


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Mean, median, min, max and count of R, F, M per segment, and percent of shoppers."""
    aggs, medians = [], []
    for m in MEASURES:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
        medians.append(F.max(F.when(F.col("measure") == m, F.col("median"))).alias(f"{m}_median"))
    middle = (exact_quantiles(_measures(segments, "segment"), ["segment", "measure"], "value", [0.5], ["median"])
              .groupBy(F.col("segment").alias("_segment")).agg(*medians))
    per = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("n_shoppers"), *aggs)
    per = per.join(middle, F.col("segment").eqNullSafe(F.col("_segment"))).select("segment", "n_shoppers", *[
        f"{m}_{x}" for m in MEASURES for x in ("mean", "median", "min", "max")])
    total = scalar(segments, F.count(F.lit(1)))
    return per.withColumn("pct_shoppers", F.round(F.lit(100.0) * F.col("n_shoppers") / total, 3))


def rfm_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm_scores(Tables(spark, root).bookings)


def rfm_segmentation_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm_segmentation(Tables(spark, root).bookings)


def rfm_segment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm_segment_summary(rfm_segmentation(Tables(spark, root).bookings))


RFM_SEGMENTATION_SQL = ("select *, case " + " ".join(
    f"when rfm_code in ({', '.join(repr(c) for c in codes.split())}) then '{seg.replace(chr(39), chr(39) * 2)}'"
    for seg, codes in SEGMENTS.items()) + " end as segment from (" + RFM_SCORES_SQL + ")")
