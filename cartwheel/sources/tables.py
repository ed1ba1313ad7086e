"""Declared schemas for every input table and a reader that applies them.

Reading with a declared schema keeps types stable across files and lets the Parquet reader
prune columns and push filters from the first job on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    # fashion store
    "click_stream": _schema(("event_id", S), ("session_id", S), ("event_name", S),
                            ("event_time", TS), ("traffic_source", S), ("event_metadata", S)),
    "shoppers": _schema(("customer_id", L), ("first_name", S), ("last_name", S), ("username", S),
                        ("email", S), ("gender", S), ("birthdate", DT), ("device_type", S),
                        ("device_id", S), ("device_version", S), ("home_location_lat", D),
                        ("home_location_long", D), ("home_location", S), ("first_join_date", DT)),
    "bookings": _schema(("booking_id", S), ("customer_id", L), ("session_id", S),
                        ("created_at", TS), ("shipment_date_limit", TS), ("payment_method", S),
                        ("payment_status", S), ("promo_code", S), ("promo_amount", D),
                        ("shipment_fee", D), ("total_amount", D), ("product_metadata", S)),
    "styles": _schema(("id", I), ("gender", S), ("master_category", S), ("sub_category", S),
                      ("article_type", S), ("base_colour", S), ("season", S), ("year", I),
                      ("usage", S), ("product_display_name", S)),
    # marketplace
    "mp_orders": _schema(("order_id", S), ("customer_id", S), ("customer_unique_id", S),
                         ("customer_zip_code_prefix", S), ("customer_city", S),
                         ("customer_state", S), ("order_status", S),
                         ("order_purchase_timestamp", TS), ("order_approved_at", TS),
                         ("order_delivered_carrier_date", TS),
                         ("order_delivered_customer_date", TS),
                         ("order_estimated_delivery_date", TS)),
    "mp_order_items": _schema(("order_id", S), ("order_item_id", I), ("product_id", S),
                              ("seller_id", S), ("shipping_limit_date", TS), ("price", D),
                              ("freight_value", D)),
    "mp_payments": _schema(("order_id", S), ("payment_sequential", I), ("payment_type", S),
                           ("payment_installments", I), ("payment_value", D)),
    "mp_reviews": _schema(("review_id", S), ("order_id", S), ("review_score", I),
                          ("review_comment_title", S), ("review_comment_message", S),
                          ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "mp_products": _schema(("product_id", S), ("product_category_name", S),
                           ("product_category_name_english", S), ("product_name_lenght", I),
                           ("product_description_lenght", I), ("product_photos_qty", I),
                           ("product_weight_g", D), ("product_length_cm", D),
                           ("product_height_cm", D), ("product_width_cm", D)),
    # single-table inputs
    "ad_responses": _schema(("auction_id", S), ("experiment", S), ("date", DT), ("hour", I),
                            ("device_make", S), ("platform_os", I), ("browser", S),
                            ("yes", I), ("no", I)),
    "households": _schema(("id", L), ("year_birth", I), ("education", S), ("marital_status", S),
                          ("income", D), ("kidhome", I), ("teenhome", I), ("dt_customer", S),
                          ("recency", I), ("mnt_wines", I), ("mnt_fruits", I),
                          ("mnt_meat_products", I), ("mnt_fish_products", I),
                          ("mnt_sweet_products", I), ("mnt_gold_prods", I),
                          ("num_deals_purchases", I), ("num_web_purchases", I),
                          ("num_catalog_purchases", I), ("num_store_purchases", I),
                          ("num_web_visits_month", I), ("accepted_cmp1", I), ("accepted_cmp2", I),
                          ("accepted_cmp3", I), ("accepted_cmp4", I), ("accepted_cmp5", I),
                          ("complain", I), ("z_cost_contact", I), ("z_revenue", I),
                          ("response", I)),
    "flight_fares": _schema(("row_index", L), ("airline", S), ("flight", S), ("source_city", S),
                            ("departure_time", S), ("stops", S), ("arrival_time", S),
                            ("destination_city", S), ("class", S), ("duration", D),
                            ("days_left", I), ("price", L)),
    # invoice star schema used by the sales reports
    "region": _schema(("r_regionkey", I), ("r_name", S)),
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D),
                        ("c_mktsegment", S)),
    "supplier": _schema(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D)),
    "part": _schema(("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I),
                    ("p_retailprice", D)),
    "orders": _schema(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S),
                      ("o_totalprice", D), ("o_orderdate", TS), ("o_orderpriority", S)),
    "lineitem": _schema(("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L),
                        ("l_linenumber", I), ("l_quantity", D), ("l_extendedprice", D),
                        ("l_discount", D), ("l_tax", D), ("l_returnflag", S),
                        ("l_linestatus", S), ("l_shipdate", TS)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).bookings`` reads ``<root>/bookings.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
