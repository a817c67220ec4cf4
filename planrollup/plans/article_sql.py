"""Reference SQL for article tables and for what drives their results; tests compare the jobs with it."""

from __future__ import annotations

from planrollup.functions.text import CYRILLIC_LOOKALIKES, LATIN_LOOKALIKES
from planrollup.operators.articles import DAILY_MEASURES
from planrollup.plans.change_sql import typed
from planrollup.plans.sql_parts import comma, plan_date_or_null
from planrollup.schema import NUMERIC_MEASURES


def article(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^[\\s\\x{{A0}}]+|[\\s\\x{{A0}}]+$', '', 'g')"
    return f"nullif(upper(translate({trimmed}, '{CYRILLIC_LOOKALIKES}', '{LATIN_LOOKALIKES}')), '')"


ARTICLE_MASTER_SQL = f"""
WITH lines AS (SELECT {article("sku")} AS article, sku, barcode, {plan_date_or_null("date_text")} AS day FROM sales_plan),
listed AS (SELECT {article("sku")} AS article, * FROM catalog),
newest AS (
    SELECT DISTINCT ON (article) article, category, brand, nm_id FROM listed
    ORDER BY article, updated_at DESC, nm_id DESC NULLS LAST, category NULLS LAST, brand NULLS LAST
),
spelled AS (
    SELECT article, sku, barcode, day FROM lines UNION ALL SELECT article, sku, NULL, NULL FROM listed
)
SELECT s.article, any_value(n.category) AS category, any_value(n.brand) AS brand, any_value(n.nm_id) AS nm_id,
    count(n.article) > 0 AS in_catalog, count(DISTINCT s.sku) AS spellings, count(DISTINCT s.barcode) AS barcodes,
    min(day) AS first_day, max(day) AS last_day
FROM spelled s LEFT JOIN newest n ON n.article = s.article
WHERE s.article IS NOT NULL GROUP BY s.article
"""

_CELLS = " UNION ALL ".join(
    f"SELECT article, barcode, date, '{c}' AS field, coalesce({f'CAST({c} AS DOUBLE)' if c in NUMERIC_MEASURES else typed(c)}, 0) AS number FROM current"
    for c in DAILY_MEASURES
)

CLEAN_ARTICLE_DAYS_SQL = f"""
WITH current AS (
    SELECT DISTINCT ON (article, barcode, date) * FROM (
        SELECT {article("sku")} AS article, {plan_date_or_null("date_text")} AS date, * FROM sales_plan)
    WHERE article IS NOT NULL AND date IS NOT NULL
    ORDER BY article, barcode, date, loaded_at DESC, line_id DESC
),
newest AS (
    SELECT DISTINCT ON (article, barcode, date, field) article, barcode, date, field, value IS NULL AS cleared, {typed("value")} AS number FROM (
        SELECT {article("sku")} AS article, barcode, {plan_date_or_null("date_text")} AS date, lower(trim(field)) AS field, value, edited_at, edit_id
        FROM plan_edits)
    WHERE article IS NOT NULL AND date IS NOT NULL
    ORDER BY article, barcode, date, field, edited_at DESC, edit_id DESC
),
cells AS (
    SELECT l.article, l.date, l.field, CASE WHEN e.cleared THEN 0 ELSE coalesce(e.number, l.number) END AS number
    FROM ({_CELLS}) l LEFT JOIN newest e ON e.article = l.article AND e.date = l.date AND e.field = l.field
        AND e.barcode IS NOT DISTINCT FROM l.barcode
)
SELECT article, date, count(*) FILTER (field = 'stock') AS lines,
    {", ".join(f"sum(number) FILTER (field = '{c}') AS {c}" for c in DAILY_MEASURES)}
FROM cells GROUP BY article, date
"""

_SCOPE = "FROM sales_plan WHERE year = 2025 AND month BETWEEN 1 AND 12"

BUYOUT_RATE_ACCURACY_SQL = f"""
WITH typed AS (SELECT sku, month, orders_fact, revenue_fact, {comma("buyout_pct")} AS rate {_SCOPE}),
months AS (
    SELECT sku, month, CAST(sum(orders_fact) AS DOUBLE) AS orders,
        sum(CAST(orders_fact AS DOUBLE) * CASE WHEN rate <= 1 THEN rate ELSE rate / 100 END) AS expected_revenue,
        CAST(sum(revenue_fact) AS DOUBLE) AS actual_revenue
    FROM typed WHERE orders_fact > 0 AND revenue_fact IS NOT NULL AND rate > 0 GROUP BY sku, month
)
SELECT *, 100 * expected_revenue / orders AS planned_pct, 100 * actual_revenue / orders AS actual_pct,
    100 * (actual_revenue - expected_revenue) / orders AS gap_points
FROM months
"""

MARGIN_GAP_DRIVERS_SQL = f"""
WITH m AS (
    SELECT sku, month, {", ".join(f"CAST(sum(coalesce({c}, 0)) AS DOUBLE) AS {c}" for c in ("margin_plan", "margin_forecast", "revenue_plan"))},
        CAST(sum({comma("ads_plan")}) AS DOUBLE) AS ads_plan, CAST(sum({comma("ads_fact")}) AS DOUBLE) AS ads_fact,
        sum(coalesce(CAST(orders_fact AS DOUBLE), 0) * CAST({comma("buyout_pct")} AS DOUBLE) / 100) AS forecast
    {_SCOPE} GROUP BY sku, month
),
e AS (SELECT *, CASE WHEN revenue_plan > 0 THEN (forecast - revenue_plan) * (margin_plan + ads_plan) / revenue_plan ELSE 0 END AS effect FROM m)
SELECT sku, month, margin_plan, margin_forecast, margin_forecast - margin_plan AS gap, effect AS revenue_effect,
    margin_forecast + ads_fact - margin_plan - ads_plan - effect AS rate_effect, ads_plan - ads_fact AS ads_effect
FROM e
"""

AD_SPEND_RESPONSE_SQL = f"""
WITH current AS (
    SELECT DISTINCT ON (sku, barcode, date_text) * FROM sales_plan WHERE sku IS NOT NULL AND date_text IS NOT NULL
    ORDER BY sku, barcode, date_text, loaded_at DESC, line_id DESC
),
days AS (
    SELECT sku, {plan_date_or_null("date_text")} AS date, CAST(sum({comma("ads_fact")}) AS DOUBLE) AS a,
        CAST(sum(coalesce(revenue_fact, 0)) AS DOUBLE) AS r
    FROM current WHERE year = 2025 GROUP BY ALL
),
moved AS (SELECT sku, a - avg(a) OVER (PARTITION BY sku) AS da, r - avg(r) OVER (PARTITION BY sku) AS dr FROM days),
latest AS (
    SELECT DISTINCT ON (sku) sku, category FROM catalog WHERE sku IS NOT NULL
    ORDER BY sku, updated_at DESC, nm_id DESC NULLS LAST, category NULLS LAST
)
SELECT category, count(DISTINCT m.sku) AS articles, count(*) AS article_days, sum(da * dr) / nullif(sum(da * da), 0) AS revenue_per_ad_rouble,
    sum(da * dr) ^ 2 / nullif(sum(da * da) * sum(dr * dr), 0) AS explained
FROM moved m LEFT JOIN latest l ON l.sku = m.sku GROUP BY category
"""
