"""Why results differ from the plan: buyout rates, margin drivers and the return on advertising."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planrollup.functions.dates import plan_date
from planrollup.functions.numbers import MEASURE_TYPE, comma_reading
from planrollup.functions.ratios import as_double, ratio
from planrollup.operators.joins import broadcast_if_small
from planrollup.operators.prepare import filter_year, monthly_scope
from planrollup.schema import LINE_KEY


def buyout_rate_accuracy(plan: DataFrame, year: int) -> DataFrame:
    """The planned buyout rate next to the one reached in roubles, per article and stored month.

    Only lines with orders, a known result and a planned rate count.  Rates of
    at most 1 were typed as shares (``0,85`` means 85 percent).  Both rates are
    weighted by order value, so their gap is what the plan misjudged in roubles.
    """
    typed = comma_reading("buyout_pct")
    rate = F.when(typed <= 1, typed * 100).otherwise(typed).cast(MEASURE_TYPE)
    lines = monthly_scope(plan, year).where("orders_fact > 0 and revenue_fact is not null")
    rated = lines.select("sku", "month", "orders_fact", "revenue_fact", rate.alias("rate")).where("rate > 0")
    months = rated.groupBy("sku", "month").agg(
        as_double(F.sum("orders_fact")).alias("orders"),
        (as_double(F.sum(F.col("orders_fact") * F.col("rate"))) / 100).alias("expected_revenue"),
        as_double(F.sum("revenue_fact")).alias("actual_revenue"),
    )
    return months.withColumns(
        {"planned_pct": 100 * F.col("expected_revenue") / F.col("orders"), "actual_pct": 100 * F.col("actual_revenue") / F.col("orders")}
    ).withColumn("gap_points", F.col("actual_pct") - F.col("planned_pct"))


def margin_gap_drivers(plan: DataFrame, year: int) -> DataFrame:
    """Forecast minus planned margin per article and stored month, split into three causes that add up to it.

    ``revenue_effect`` is the missing or extra revenue at the planned margin
    rate before advertising, ``ads_effect`` the advertising saved or overspent,
    and ``rate_effect`` what the changed margin rate explains.
    """
    scoped = monthly_scope(plan, year).select(
        "sku",
        "month",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("margin_plan", "margin_forecast", "revenue_plan")],
        comma_reading("ads_plan").alias("ads_plan"),
        comma_reading("ads_fact").alias("ads_fact"),
        (F.coalesce("orders_fact", F.lit(0).cast("decimal(18,2)")) * comma_reading("buyout_pct")).alias("bought"),
    )
    exact = ["margin_plan", "margin_forecast", "revenue_plan", "ads_plan", "ads_fact"]
    months = scoped.groupBy("sku", "month").agg(
        *[F.sum(c).alias(c) for c in exact], (as_double(F.sum("bought")) / 100).alias("revenue_forecast")
    )
    planned_rate = ratio(F.col("margin_plan") + F.col("ads_plan"), F.col("revenue_plan"))
    before_ads = as_double(F.col("margin_forecast") + F.col("ads_fact") - F.col("margin_plan") - F.col("ads_plan"))
    return months.withColumn("revenue_effect", (F.col("revenue_forecast") - as_double("revenue_plan")) * planned_rate).select(
        "sku",
        "month",
        as_double("margin_plan").alias("margin_plan"),
        as_double("margin_forecast").alias("margin_forecast"),
        as_double(F.col("margin_forecast") - F.col("margin_plan")).alias("gap"),
        "revenue_effect",
        (before_ads - F.col("revenue_effect")).alias("rate_effect"),
        as_double(F.col("ads_plan") - F.col("ads_fact")).alias("ads_effect"),
    )


def ad_spend_response(plan: DataFrame, latest_category: DataFrame, year: int) -> DataFrame:
    """Actual revenue per further rouble of advertising, per catalogue category.

    Each article is compared only with itself: its daily spend and revenue are
    taken as differences from its own means, so large articles that both spend
    and earn more do not count as a response.  ``explained`` is the share of the
    daily ups and downs of revenue that spending accounts for.  Both are NULL
    where spending, or revenue, never changes.

    Differences are exact decimals, multiplied by the number of days rather than
    divided, so a constant series has none.  Articles are reduced to five sums
    before they meet their category.
    """
    versions = plan.where("sku is not null and date_text is not null").groupBy(*LINE_KEY)
    current = versions.agg(F.max_by(F.struct("year", "ads_fact", "revenue_fact"), F.struct("loaded_at", "line_id")).alias("line"))
    days = (
        filter_year(current.select("sku", "date_text", "line.*"), year)
        .groupBy("sku", plan_date("date_text").alias("date"))
        .agg(
            F.sum(comma_reading("ads_fact")).cast("decimal(20,6)").alias("ads"),
            F.sum(F.coalesce("revenue_fact", F.lit(0))).cast("decimal(20,6)").alias("revenue"),
        )
    )
    article = Window.partitionBy("sku")
    count = F.count(F.lit(1)).over(article)
    moved = days.select("sku", *[(as_double(F.col(c) * count - F.sum(c).over(article)) / count).alias(c) for c in ("ads", "revenue")])
    products = {"aa": ("ads", "ads"), "ar": ("ads", "revenue"), "rr": ("revenue", "revenue")}
    articles = moved.groupBy("sku").agg(
        F.count(F.lit(1)).alias("days"), *[F.sum(F.col(x) * F.col(y)).alias(name) for name, (x, y) in products.items()]
    )
    known = broadcast_if_small(latest_category.where("sku is not null").select("sku", "category"))
    categories = articles.join(known, "sku", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("days").alias("article_days"), *[F.sum(name).alias(name) for name in products]
    )
    return categories.select(
        "category",
        "articles",
        "article_days",
        F.when(F.col("aa") > 0, F.col("ar") / F.col("aa")).alias("revenue_per_ad_rouble"),
        F.when((F.col("aa") > 0) & (F.col("rr") > 0), F.col("ar") / F.col("aa") * F.col("ar") / F.col("rr")).alias("explained"),
    )
