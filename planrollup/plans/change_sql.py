"""Reference SQL for edit sizes, restated totals and other jobs on plan versions; tests compare the jobs with it."""

from __future__ import annotations

from planrollup.schema import MEASURES, NUMERIC_MEASURES


def typed(x: str) -> str:
    """The number in a typed cell, NULL where there is none."""
    size = f"TRY_CAST(regexp_replace(regexp_replace(replace({x}, ',', '.'), '[^0-9.]', '', 'g'), '\\.+$', '') AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({x}, '^[\\s\\p{{Z}}]*-') THEN -{size} ELSE {size} END)"


_IMPORTED = " UNION ALL ".join(
    f"SELECT sku, barcode, date_text, '{c}' AS field, loaded_at AS moment, 0 AS kind, line_id AS id, "
    + (f"CAST({c} AS DOUBLE)" if c in NUMERIC_MEASURES else typed(c))
    + " AS number FROM sales_plan"
    for c in MEASURES
)

EDIT_VALUE_CHANGES_SQL = f"""
WITH edits AS (
    SELECT DISTINCT ON (edit_id) edit_id, edited_at, editor, sku, barcode, date_text, lower(trim(field)) AS field,
        {typed("value")} AS new_number
    FROM plan_edits
    WHERE sku IS NOT NULL AND date_text IS NOT NULL AND lower(trim(field)) IN {tuple(MEASURES)}
),
events AS (
    {_IMPORTED}
    UNION ALL SELECT sku, barcode, date_text, field, edited_at, 1, edit_id, new_number FROM edits
),
seen AS (
    SELECT *, lag(kind) OVER w AS last_kind, lag(number) OVER w AS last_number
    FROM events WINDOW w AS (PARTITION BY sku, barcode, date_text, field ORDER BY moment, kind, id)
)
SELECT e.*  EXCLUDE (new_number), CASE s.last_kind WHEN 1 THEN 'edit' WHEN 0 THEN 'import' ELSE 'none' END AS source,
    s.last_number AS old_number, e.new_number, e.new_number - s.last_number AS change
FROM edits e JOIN seen s ON s.kind = 1 AND s.id = e.edit_id
"""

_RESTATED = ("margin_plan", "margin_forecast", "revenue_plan", "revenue_fact", "sales_units")

REPORT_RESTATEMENT_SQL = f"""
WITH wide AS (
    SELECT line_id, any_value(loaded_at) AS loaded_at, any_value(sku) AS sku, any_value(barcode) AS barcode,
        any_value(date_text) AS date_text, any_value(year) AS year, any_value(month) AS month, count(*) AS copies,
        {", ".join(f"coalesce(any_value({c}), 0) AS {c}" for c in _RESTATED)}
    FROM sales_plan WHERE sku IS NOT NULL GROUP BY line_id
),
ranked AS (
    SELECT *, date_text IS NULL OR row_number() OVER (
        PARTITION BY sku, barcode, date_text ORDER BY loaded_at DESC, line_id DESC) = 1 AS kept
    FROM wide
),
long AS (
    {" UNION ALL ".join(f"SELECT sku, barcode, date_text, month, copies, kept, '{c}' AS measure, CAST({c} AS DOUBLE) AS amount FROM ranked WHERE year = 2025 AND month BETWEEN 1 AND 12" for c in _RESTATED)}
),
newest AS (
    SELECT DISTINCT ON (sku, barcode, date_text, lower(trim(field))) sku, barcode, date_text, lower(trim(field)) AS field,
        CASE WHEN value IS NULL THEN 0.0 ELSE {typed("value")} END AS number
    FROM plan_edits WHERE sku IS NOT NULL AND date_text IS NOT NULL
    ORDER BY sku, barcode, date_text, lower(trim(field)), edited_at DESC, edit_id DESC
),
parts AS (
    SELECT l.sku, l.month, l.measure, sum(amount * copies) AS published, sum(amount * (1 - copies)) AS repeats,
        sum(CASE WHEN kept THEN 0 ELSE -amount END) AS superseded, coalesce(sum(CASE WHEN kept THEN number - amount END), 0) AS edits
    FROM long l LEFT JOIN newest e ON e.sku = l.sku AND e.date_text = l.date_text AND e.field = l.measure
        AND e.barcode IS NOT DISTINCT FROM l.barcode
    GROUP BY l.sku, l.month, l.measure
)
SELECT *, published + repeats + superseded + edits AS restated FROM parts
"""

NIGHTLY_TOTALS_REFRESH_SQL = """
WITH won AS (
    SELECT sku, barcode, date_text, CAST(loaded_at AS DATE) AS night, max(struct_pack(loaded_at, line_id)) AS won
    FROM sales_plan WHERE sku IS NOT NULL AND date_text IS NOT NULL GROUP BY ALL
),
lines AS (
    SELECT DISTINCT ON (line_id) line_id, year, month, coalesce(margin_plan, 0) AS margin_plan,
        coalesce(revenue_plan, 0) AS revenue_plan, coalesce(revenue_fact, 0) AS revenue_fact, coalesce(sales_units, 0) AS sales_units
    FROM sales_plan
),
spans AS (
    SELECT sku, night, lead(night) OVER (PARTITION BY sku, barcode, date_text ORDER BY night) AS lost, l.*
    FROM won JOIN lines l ON l.line_id = won.won.line_id
),
scoped AS (SELECT * FROM spans WHERE year = 2025 AND month BETWEEN 1 AND 12),
moved AS (
    SELECT night, sku, month, 1 AS sign, margin_plan, revenue_plan, revenue_fact, sales_units FROM scoped
    UNION ALL SELECT lost, sku, month, -1, margin_plan, revenue_plan, revenue_fact, sales_units FROM scoped WHERE lost IS NOT NULL
),
nightly AS (
    SELECT night, sku, month, count(*) FILTER (sign = 1) AS added, count(*) FILTER (sign = -1) AS removed, sum(sign) AS lines,
        sum(sign * margin_plan) AS margin_plan, sum(sign * revenue_plan) AS revenue_plan,
        sum(sign * revenue_fact) AS revenue_fact, sum(sign * sales_units) AS sales_units
    FROM moved GROUP BY night, sku, month
)
SELECT night, sku, month, added, removed, sum(lines) OVER w AS lines, sum(margin_plan) OVER w AS margin_plan,
    sum(revenue_plan) OVER w AS revenue_plan, sum(revenue_fact) OVER w AS revenue_fact, sum(sales_units) OVER w AS sales_units
FROM nightly WINDOW w AS (PARTITION BY sku, month ORDER BY night)
"""

STREAM_EDIT_SESSIONS_SQL = """
WITH edits AS (SELECT DISTINCT ON (edit_id) editor, edited_at, value FROM plan_edits),
marked AS (
    SELECT *, coalesce(edited_at > lag(edited_at) OVER w + INTERVAL 30 MINUTE, true) AS starts
    FROM edits WINDOW w AS (PARTITION BY editor ORDER BY edited_at)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY editor ORDER BY edited_at) AS session FROM marked)
SELECT editor, min(edited_at) AS session_start, max(edited_at) AS session_end, count(*) AS edits,
    count(*) FILTER (value IS NULL) AS cleared
FROM numbered GROUP BY editor, session
"""
