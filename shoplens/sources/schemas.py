"""Fixed schemas of the input tables.

Reading with an explicit schema keeps types stable across file formats
(Parquet, headered CSV) and stops type inference from drifting when a
column happens to be all-null in one file.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(4, 2)

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment_true", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount_pct", RATE),
        T.StructField("revenue", MONEY),
        T.StructField("margin_pct", RATE),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CATEGORY_TERMS = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("price_min", MONEY),
        T.StructField("price_max", MONEY),
        T.StructField("margin_pct", RATE),
    ]
)

RISK_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("model_run", T.StringType()),
        T.StructField("scored_on", T.DateType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
)

# A second shop's sales as its system exports them: most values are text.
SHOP_EXPORT = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("invoice_no", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("client_no", T.LongType()),
        T.StructField("sold_on", T.StringType()),
        T.StructField("store_region", T.StringType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("list_price", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("rebate", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

TABLES = {
    "shoppers": SHOPPERS,
    "order_lines": ORDER_LINES,
    "category_terms": CATEGORY_TERMS,
    "risk_scores": RISK_SCORES,
    "shop_export": SHOP_EXPORT,
}
