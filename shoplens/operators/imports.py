"""Another shop's sales export as order lines.

Exports name their columns in their own way, write numbers and days as text and
deliver some lines again.  A mapping names their columns; each value is read in
the form its column should have, and text that cannot be read becomes null
instead of stopping the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.labels import format_id
from shoplens.operators.joins import checked_broadcast_join
from shoplens.operators.orders import with_line_revenue
from shoplens.operators.repair import stripped

#: The export's column for each thing that an order line is made of.
COLUMNS = {
    "order": "invoice_no", "line": "line_no", "buyer": "client_no", "day": "sold_on", "region": "store_region", "category": "product_group",
    "price": "list_price", "quantity": "units", "discount": "rebate", "delivered": "exported_at", "row": "row_no",
}
CUSTOMER_DIGITS = 5


def read_day(text: Column) -> Column:
    """DD.MM.YYYY as a date; null if there is no such day."""
    iso = F.regexp_replace(stripped(text), r"^(\d{2})\.(\d{2})\.(\d{4})$", "$3-$2-$1")
    return F.when(iso.rlike(r"^\d{4}-\d{2}-\d{2}$") & stripped(text).contains("."), iso).try_cast("date")


def read_number(text: Column, kind: str) -> Column:
    """A number with commas between thousands; null for other text."""
    digits = F.replace(stripped(text), F.lit(","), F.lit(""))
    return F.when(digits.rlike(r"^[+-]?\d+(\.\d+)?$"), digits).try_cast(kind)


def read_whole(text: Column) -> Column:
    """A whole number; null for other text."""
    digits = stripped(text)
    return F.when(digits.rlike(r"^[+-]?\d+$"), digits).try_cast("int")


def read_percentage(text: Column) -> Column:
    """A whole percentage such as 15% as a fraction; null for other text."""
    digits = stripped(text)
    share = F.when(digits.rlike(r"^\d+%$"), F.rtrim(digits, F.lit("%"))).try_cast("decimal(10,0)") / 100
    return share.try_cast("decimal(4,2)")


def latest_deliveries(export: DataFrame, columns: Mapping[str, str] = COLUMNS) -> DataFrame:
    """The newest row of each line of an order; the greatest row number on a tie."""
    newest = Window.partitionBy(columns["order"], columns["line"]).orderBy(F.desc(columns["delivered"]), F.desc(columns["row"]))
    return export.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")


def to_order_lines(export: DataFrame, terms: DataFrame, columns: Mapping[str, str] = COLUMNS) -> DataFrame:
    """The export's current lines with the columns of order lines and line_no; nothing is left out yet."""
    own = {name: F.col(f"`{column}`") for name, column in columns.items()}
    lines = latest_deliveries(export, columns).select(
        format_id("ORD", own["order"]).alias("order_id"),
        own["line"].cast("int").alias("line_no"),
        F.when(own["buyer"].isNotNull(), format_id("CUST", own["buyer"], CUSTOMER_DIGITS)).alias("customer_id"),
        read_day(own["day"]).alias("order_date"),
        stripped(own["region"]).alias("region"),
        stripped(own["category"]).alias("category"),
        read_number(own["price"], "decimal(18,2)").alias("unit_price"),
        read_whole(own["quantity"]).alias("quantity"),
        read_percentage(own["discount"]).alias("discount_pct"),
        own["delivered"].alias("ingested_at"),
    )
    return checked_broadcast_join(with_line_revenue(lines, "revenue"), terms.select("category", "margin_pct"), "category", "left")
