"""Articles under one code, however a plan line, an edit or the catalogue spells it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planrollup.functions.dates import plan_date_or_null
from planrollup.functions.numbers import typed_number
from planrollup.functions.text import fold_sku
from planrollup.schema import NUMERIC_MEASURES


def article_code(sku: Column | str) -> Column:
    """The folded spelling of an article code; NULL where it is NULL or blank."""
    return F.nullif(fold_sku(sku), F.lit(""))


def article_master(plan: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per article of the plan or the catalogue, with its catalogue facts, barcodes and planned span.

    Category, brand and card come from the article's newest catalogue row under
    any spelling; ties go to the greatest card id, then to the least category
    and brand, NULL last.  Days that are no real dates are left out of the span.

    Plan lines are reduced to distinct (code, barcode) pairs before codes are
    folded, so the text work grows with the assortment and not with the plan.
    """
    day = plan_date_or_null("date_text")
    planned = plan.groupBy("sku", "barcode").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    # the least struct is the newest row: its times and card ids are turned around
    newest_first = F.struct(
        (-F.unix_micros("updated_at")).alias("age"),
        F.col("nm_id").isNull().alias("no_card"),
        F.bitwise_not("nm_id").alias("card"),
        F.col("category").isNull().alias("no_category"),
        "category",
        F.col("brand").isNull().alias("no_brand"),
        "brand",
    )
    listed = catalog.select("sku", newest_first.alias("entry"))
    spelled = planned.unionByName(listed, allowMissingColumns=True).withColumn("article", article_code("sku"))
    articles = spelled.where(F.col("article").isNotNull()).groupBy("article").agg(
        F.min("entry").alias("entry"),
        F.countDistinct("sku").alias("spellings"),
        F.countDistinct("barcode").alias("barcodes"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return articles.select(
        "article",
        "entry.category",
        "entry.brand",
        F.bitwise_not("entry.card").alias("nm_id"),
        F.col("entry").isNotNull().alias("in_catalog"),
        "spellings",
        "barcodes",
        "first_day",
        "last_day",
    )


#: Measures of the clean daily table.
DAILY_MEASURES = (
    "margin_plan",
    "margin_forecast",
    "revenue_plan",
    "orders_fact",
    "revenue_fact",
    "sales_units",
    "ads_plan",
    "ads_fact",
    "stock",
    "stock_value",
    "cash_in_plan",
)


def clean_article_days(plan: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per article and day: current lines only, manual edits applied, all spellings together.

    A line is one article, barcode and day, however code and day are written.
    Its latest import counts, and each cell takes its newest edit, whenever made.
    A cleared cell is 0; an edit without a readable number leaves the cell as
    imported; an imported text without one counts 0.  Lines and edits without an
    article or a real day are left out.
    """
    key = ["article", "barcode", "date"]
    identity = [article_code("sku").alias("article"), "barcode", plan_date_or_null("date_text").alias("date")]
    placed = "article is not null and date is not null"

    amounts = [F.col(c).cast("double") if c in NUMERIC_MEASURES else typed_number(c) for c in DAILY_MEASURES]
    imported = plan.select(*identity, "loaded_at", "line_id", *[a.alias(c) for a, c in zip(amounts, DAILY_MEASURES)]).where(placed)
    lines = imported.groupBy(*key).agg(F.max_by(F.struct(*DAILY_MEASURES), F.struct("loaded_at", "line_id")).alias("line"))

    field = F.lower(F.trim("field"))
    amount = F.when(F.col("value").isNull(), F.lit(0.0)).otherwise(typed_number("value"))
    edit = F.struct("edited_at", "edit_id", amount.alias("amount"))
    typed = edits.where(field.isin(*DAILY_MEASURES)).select(*identity, field.alias("field"), edit.alias("edit")).where(placed)
    newest = [F.max(F.when(F.col("field") == c, F.col("edit")))["amount"].alias(f"new_{c}") for c in DAILY_MEASURES]
    cells = typed.groupBy(*[F.col(c).alias(f"_e_{c}") for c in key]).agg(*newest)

    same = [lines[c].eqNullSafe(cells[f"_e_{c}"]) for c in key]
    totals = [F.sum(F.coalesce(f"new_{c}", f"line.{c}", F.lit(0.0))).alias(c) for c in DAILY_MEASURES]
    return lines.join(cells, same, "left").groupBy("article", "date").agg(F.count(F.lit(1)).alias("lines"), *totals)
