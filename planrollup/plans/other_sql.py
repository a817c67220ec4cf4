"""Reference queries (DuckDB SQL) for the data-quality, versioning, calendar,
ranking, streaming and publishing jobs.

Each constant states what one job returns for the default reporting period,
over views named like the tables.  They favour plain statements over speed:
the alias-group query, for one, closes reachability with a recursive CTE.
"""

from __future__ import annotations

from planrollup.config import REPORT_AS_OF, REPORT_YEAR
from planrollup.functions.text import CYRILLIC_LOOKALIKES, LATIN_LOOKALIKES
from planrollup.plans.sql_parts import comma, date_lit, dbl, digit, plan_date, plan_date_or_null, ratio
from planrollup.plans.weekly_sql import weekly_lines_cte
from planrollup.schema import MEASURES, SALES_PLAN_SCHEMA, TEXT_MEASURES

Y = REPORT_YEAR
KEY_MATCH = "{a}.sku = {b}.sku AND {a}.barcode IS NOT DISTINCT FROM {b}.barcode AND {a}.date_text = {b}.date_text"


def _key(a: str, b: str) -> str:
    return KEY_MATCH.format(a=a, b=b)


def _unreadable(c: str) -> str:
    kept = f"regexp_replace(CAST({c} AS VARCHAR), '[^0-9,.]', '', 'g')"
    trimmed = f"regexp_replace({kept}, '[,.]+$', '')"
    no_commas = f"replace({kept}, ',', '')"
    seps = f"(length({trimmed}) - length(replace(replace({trimmed}, ',', ''), '.', '')))"
    dots = f"(length({no_commas}) - length(replace({no_commas}, '.', '')))"
    return f"COALESCE({seps} >= 2 OR {dots} >= 2 OR regexp_full_match({no_commas}, '\\.+'), false)"


def _fold(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')"
    return f"upper(translate({trimmed}, '{CYRILLIC_LOOKALIKES}', '{LATIN_LOOKALIKES}'))"


_D = plan_date_or_null("date_text")
_REASON = f"""CASE
  WHEN sku IS NULL OR regexp_full_match(sku, '[\\s\\x{{00A0}}]*') THEN 'no_sku'
  WHEN date_text IS NULL THEN 'no_date'
  WHEN {_D} IS NULL THEN 'bad_date'
  WHEN year IS NULL OR month IS NULL THEN 'no_period'
  WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month'
  WHEN year <> year({_D}) OR month <> month({_D}) THEN 'period_mismatch'
  WHEN {' OR '.join(_unreadable(c) for c in TEXT_MEASURES)} THEN 'bad_number'
END"""

VALIDATE_SALES_PLAN_SQL = f"""
SELECT DISTINCT line_id, reason FROM (SELECT line_id, {_REASON} AS reason FROM sales_plan)
WHERE reason IS NOT NULL"""

_COLS = SALES_PLAN_SCHEMA.fieldNames()
INGEST_SALES_PLAN_SQL = f"""
SELECT DISTINCT {', '.join(_COLS[:6])}, {_D} AS date, weekofyear({_D}) AS week, {', '.join(_COLS[6:])}
FROM (SELECT *, {_REASON} AS reason FROM sales_plan) WHERE reason IS NULL"""

INCREMENTAL_PLAN_INGEST_SQL = "SELECT DISTINCT line_id, load_id, loaded_at FROM sales_plan"

_KEYED = "SELECT * FROM sales_plan WHERE sku IS NOT NULL AND date_text IS NOT NULL"

CURRENT_PLAN_SNAPSHOT_SQL = f"""
WITH k AS ({_KEYED}),
r AS (SELECT sku, barcode, date_text, line_id, loaded_at,
             row_number() OVER (PARTITION BY sku, barcode, date_text ORDER BY loaded_at DESC, line_id DESC) AS rn
      FROM k),
v AS (SELECT sku, barcode, date_text, count(DISTINCT line_id) AS versions FROM k GROUP BY ALL)
SELECT r.sku, r.barcode, r.date_text, r.line_id, r.loaded_at, v.versions
FROM r JOIN v ON {_key('r', 'v')} WHERE rn = 1"""

_FIELDS = ", ".join(f"'{c}'" for c in MEASURES)
_NEWEST_EDITS = """
e AS (SELECT *, lower(trim(field)) AS f FROM plan_edits WHERE sku IS NOT NULL AND date_text IS NOT NULL{extra}),
w AS (SELECT sku, barcode, date_text, f AS field, value, edit_id, edited_at,
             row_number() OVER (PARTITION BY sku, barcode, date_text, f ORDER BY edited_at DESC, edit_id DESC) AS rn
      FROM e)"""

APPLY_PLAN_EDITS_SQL = f"""
WITH {_NEWEST_EDITS.format(extra=f" AND lower(trim(field)) IN ({_FIELDS})")},
cur AS (SELECT DISTINCT sku, barcode, date_text FROM sales_plan WHERE sku IS NOT NULL AND date_text IS NOT NULL)
SELECT sku, barcode, date_text, field, value, edit_id, edited_at FROM w
WHERE rn = 1 AND EXISTS (SELECT 1 FROM cur WHERE {_key('cur', 'w')})"""

STREAM_LATEST_CELL_VALUES_SQL = f"""
WITH {_NEWEST_EDITS.format(extra="")}
SELECT sku, barcode, date_text, field, value, edit_id, edited_at FROM w WHERE rn = 1"""

PLAN_VERSION_CHANGES_SQL = f"""
WITH k AS ({_KEYED}),
g AS (SELECT sku, barcode, date_text, count(DISTINCT load_id) AS loads, count(DISTINCT line_id) AS versions
      FROM k GROUP BY ALL),
f AS (SELECT *,
             row_number() OVER (PARTITION BY sku, barcode, date_text ORDER BY loaded_at, line_id) AS rf,
             row_number() OVER (PARTITION BY sku, barcode, date_text ORDER BY loaded_at DESC, line_id DESC) AS rl
      FROM k)
SELECT g.sku, g.barcode, g.date_text, g.versions,
       a.revenue_plan AS first_revenue_plan, b.revenue_plan AS last_revenue_plan,
       CAST(b.revenue_plan - a.revenue_plan AS DECIMAL(18,2)) AS delta,
       a.loaded_at AS first_loaded_at, b.loaded_at AS last_loaded_at
FROM g JOIN f a ON {_key('a', 'g')} AND a.rf = 1
       JOIN f b ON {_key('b', 'g')} AND b.rl = 1
WHERE g.loads >= 2"""

PLAN_REVISION_DRIFT_SQL = f"""
WITH k AS (SELECT *, {plan_date_or_null('date_text')} AS dt FROM sales_plan WHERE sku IS NOT NULL),
v AS (SELECT sku, dt, loaded_at, COALESCE(margin_plan, 0) AS m, COALESCE(revenue_plan, 0) AS r,
             row_number() OVER (PARTITION BY sku, barcode, dt ORDER BY loaded_at, line_id DESC) AS rf,
             row_number() OVER (PARTITION BY sku, barcode, dt ORDER BY loaded_at DESC, line_id DESC) AS rl,
             max(loaded_at) OVER (PARTITION BY sku, barcode, dt) AS latest
      FROM k WHERE dt IS NOT NULL),
s AS (SELECT sku, CAST(date_trunc('month', dt) AS DATE) AS month,
             count(*) FILTER (WHERE rf = 1) AS cells,
             count(*) FILTER (WHERE rf = 1 AND loaded_at < latest) AS revised_cells,
             sum(CASE WHEN rf = 1 THEN m ELSE 0 END) AS fm, sum(CASE WHEN rl = 1 THEN m ELSE 0 END) AS lm,
             sum(CASE WHEN rf = 1 THEN r ELSE 0 END) AS fr, sum(CASE WHEN rl = 1 THEN r ELSE 0 END) AS lr
      FROM v GROUP BY ALL)
SELECT sku, month, cells, revised_cells,
       fm AS first_margin_plan, lm AS last_margin_plan, lm - fm AS margin_drift,
       fr AS first_revenue_plan, lr AS last_revenue_plan, lr - fr AS revenue_drift
FROM s"""

LOAD_SUMMARY_SQL = f"""
WITH p AS (SELECT load_id, line_id, {_D} AS d, CAST(timezone('UTC', loaded_at) AS DATE) AS ld FROM sales_plan),
a AS (SELECT load_id, count(*) AS n, count(DISTINCT line_id) AS lines,
             count(DISTINCT CASE WHEN d <= ld - 7 THEN line_id END) AS late_lines,
             min(d) AS first_day, max(d) AS last_day
      FROM p GROUP BY load_id)
SELECT l.load_id, l.loaded_at, COALESCE(a.n, 0) AS "rows", COALESCE(a.lines, 0) AS lines,
       COALESCE(a.late_lines, 0) AS late_lines, a.first_day, a.last_day
FROM plan_loads l LEFT JOIN a ON a.load_id = l.load_id"""

DUPLICATE_PLAN_LINES_SQL = f"""
SELECT sku, barcode, date_text, count(*) AS "rows", count(DISTINCT line_id) AS distinct_lines,
       count(DISTINCT load_id) AS loads
FROM ({_KEYED}) GROUP BY sku, barcode, date_text HAVING count(*) > 1"""

CATALOG_KEY_CONFLICTS_SQL = """
SELECT sku, count(*) AS "rows", list_sort(list_distinct(list(category))) AS categories,
       CAST(len(list_distinct(list(category))) AS INTEGER) AS distinct_categories
FROM catalog GROUP BY sku HAVING count(*) > 1"""

CATALOG_LATEST_CATEGORY_SQL = """
SELECT sku, category, brand, nm_id, updated_at, n AS "rows"
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC, nm_id DESC NULLS LAST,
                                   category ASC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY sku) AS n
      FROM catalog)
WHERE rn = 1"""

UNMATCHED_PLAN_SKUS_SQL = f"""
WITH p AS (SELECT sku, count(*) AS lines FROM sales_plan WHERE year = {Y} AND sku IS NOT NULL GROUP BY sku),
u AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.sku = p.sku)),
f AS (SELECT DISTINCT {_fold('sku')} AS fs FROM catalog WHERE sku IS NOT NULL)
SELECT sku, lines, EXISTS (SELECT 1 FROM f WHERE f.fs = {_fold('u.sku')}) AS fold_match FROM u"""

EDIT_AUDIT_BY_EDITOR_SQL = """
WITH e AS (SELECT DISTINCT * FROM plan_edits),
k AS (SELECT DISTINCT sku FROM sales_plan WHERE sku IS NOT NULL)
SELECT editor, CAST(date_trunc('month', timezone('UTC', edited_at)) AS DATE) AS month,
       count(*) AS edits, count(*) FILTER (WHERE value IS NULL) AS cleared,
       count(*) FILTER (WHERE k.sku IS NULL) AS orphan,
       count(DISTINCT lower(trim(field))) AS fields
FROM e LEFT JOIN k ON k.sku = e.sku
GROUP BY editor, CAST(date_trunc('month', timezone('UTC', edited_at)) AS DATE)"""

_DATED = f"""SELECT *, {plan_date('date_text')} AS dt FROM sales_plan
WHERE year = {Y} AND sku IS NOT NULL AND date_text IS NOT NULL"""

PLAN_COVERAGE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT sku, dt FROM ({_DATED})),
s AS (SELECT sku, min(dt) AS f, max(dt) AS l FROM d GROUP BY sku),
m AS (SELECT sku, f, l,
             CAST(unnest(generate_series(CAST(date_trunc('month', f) AS TIMESTAMP),
                                         CAST(date_trunc('month', l) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS ms
      FROM s),
c AS (SELECT sku, CAST(date_trunc('month', dt) AS DATE) AS ms, count(*) AS n FROM d GROUP BY ALL)
SELECT m.sku, m.ms AS month_start,
       CAST(least(l, last_day(m.ms)) - greatest(f, m.ms) + 1 AS INTEGER) AS span_days,
       CAST(COALESCE(c.n, 0) AS INTEGER) AS days_with_lines,
       CAST(least(l, last_day(m.ms)) - greatest(f, m.ms) + 1 - COALESCE(c.n, 0) AS INTEGER) AS missing_days
FROM m LEFT JOIN c ON c.sku = m.sku AND c.ms = m.ms"""

STOCK_OUT_DAYS_SQL = f"""
WITH d AS (SELECT sku, dt, sum({comma('stock')}) AS st FROM ({_DATED}) GROUP BY sku, dt)
SELECT sku, month(dt) AS month, count(*) AS days, count(*) FILTER (WHERE st = 0) AS out_days
FROM d GROUP BY sku, month(dt)"""

STOCK_COVER_ALERTS_SQL = f"""
WITH d AS (SELECT sku, {plan_date('date_text')} AS dt, stock_ff, stock_mp, sales_units, cash_in_plan
           FROM sales_plan WHERE year = {Y} AND sku IS NOT NULL),
s AS (SELECT sku, {dbl(f"sum({comma('stock_ff')} + {comma('stock_mp')})")} AS stock
      FROM d WHERE dt = {date_lit(REPORT_AS_OF)} - 1 GROUP BY sku),
u AS (SELECT sku, CAST(sum(COALESCE(sales_units, 0)) AS BIGINT) AS units, count(DISTINCT dt) AS sales_days
      FROM d WHERE dt >= {date_lit(REPORT_AS_OF)} - 28 AND dt < {date_lit(REPORT_AS_OF)} GROUP BY sku),
r AS (SELECT sku, {dbl(f"sum({comma('cash_in_plan')})")} AS planned_receipts
      FROM d WHERE dt = last_day({date_lit(REPORT_AS_OF)}) GROUP BY sku)
SELECT s.sku, stock, units, sales_days, stock * sales_days / units AS days_of_cover, planned_receipts
FROM s JOIN u ON s.sku = u.sku LEFT JOIN r ON s.sku = r.sku
WHERE units > 0 AND stock * sales_days / units < 14"""

CASH_RECEIPTS_CALENDAR_SQL = f"""
WITH d AS (SELECT {plan_date('date_text')} AS dt, cash_in_plan FROM sales_plan WHERE year = {Y})
SELECT dt AS month_end, {dbl(f"sum({digit('cash_in_plan')})")} AS receipts, count(*) AS lines
FROM d WHERE dt = last_day(dt) GROUP BY dt"""

DAILY_INVENTORY_VALUE_SQL = f"""
WITH d AS (SELECT {plan_date('date_text')} AS dt, stock_value, stock FROM sales_plan
           WHERE year = {Y} AND date_text IS NOT NULL)
SELECT dt AS date, {dbl(f"sum({comma('stock_value')})")} AS stock_value,
       {dbl(f"sum({comma('stock')})")} AS stock_units, count(*) AS lines
FROM d GROUP BY dt"""

YEAR_END_WEEK_COLLISION_SQL = f"""
WITH d AS (SELECT sku, {plan_date('date_text')} AS dt FROM sales_plan WHERE year = {Y} AND sku IS NOT NULL),
w AS (SELECT * FROM d WHERE weekofyear(dt) = 1)
SELECT sku, count(*) FILTER (WHERE month(dt) = 12) AS december_lines,
       count(*) FILTER (WHERE month(dt) = 1) AS january_lines,
       list_sort(list_distinct(list(CASE WHEN month(dt) = 12 THEN CAST(year(dt) AS INTEGER) END))) AS december_years
FROM w GROUP BY sku
HAVING count(*) FILTER (WHERE month(dt) = 12) > 0 AND count(*) FILTER (WHERE month(dt) = 1) > 0"""

WEEK_MONTH_SPLITS_SQL = f"""
WITH d AS ({_DATED}),
c AS (SELECT weekofyear(dt) AS week, sku, month(dt) AS m, count(*) AS n FROM d GROUP BY ALL),
g AS (SELECT week, sku, min(m) AS lo, max(m) AS hi FROM c GROUP BY ALL)
SELECT g.week, g.sku, g.lo AS owning_month, g.hi AS other_month, a.n AS owning_lines, b.n AS other_lines
FROM g JOIN c a ON a.week = g.week AND a.sku = g.sku AND a.m = g.lo
       JOIN c b ON b.week = g.week AND b.sku = g.sku AND b.m = g.hi
WHERE g.lo <> g.hi"""

YTD_MARGIN_RUNNING_SQL = f"""
WITH g AS (SELECT sku, dt, sum(COALESCE(margin_forecast, 0)) AS m FROM ({_DATED})
           WHERE dt BETWEEN DATE '{Y}-01-01' AND DATE '{Y}-12-31' GROUP BY sku, dt)
SELECT sku, dt AS date, {dbl('m')} AS day_margin,
       {dbl('sum(m) OVER (PARTITION BY sku ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS ytd_margin
FROM g"""

ROLLING_7DAY_REVENUE_SQL = f"""
WITH g AS (SELECT sku, dt, sum(COALESCE(revenue_fact, 0)) AS r, count(*) AS n FROM ({_DATED}) GROUP BY sku, dt)
SELECT sku, dt AS date, {dbl('sum(r) OVER w')} AS revenue_7d, CAST(sum(n) OVER w AS BIGINT) AS lines_7d
FROM g WINDOW w AS (PARTITION BY sku ORDER BY dt RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

_SKU_MONTHS = f"SELECT * FROM sales_plan WHERE year = {Y} AND month BETWEEN 1 AND 12 AND sku IS NOT NULL"

MONTH_OVER_MONTH_REVENUE_SQL = f"""
WITH g AS (SELECT sku, month, sum(COALESCE(revenue_fact, 0)) AS r FROM ({_SKU_MONTHS}) GROUP BY sku, month)
SELECT a.sku, a.month, {dbl('a.r')} AS revenue, {dbl('b.r')} AS prev_revenue, {dbl('a.r - b.r')} AS change
FROM g a LEFT JOIN g b ON b.sku = a.sku AND b.month = a.month - 1"""

_SKU_MARGIN = f"SELECT sku, sum(COALESCE(margin_forecast, 0)) AS m FROM ({_SKU_MONTHS}) GROUP BY sku"

ABC_MARGIN_CLASSES_SQL = f"""
WITH g AS ({_SKU_MARGIN}),
r AS (SELECT sku, m, CAST(row_number() OVER (ORDER BY m DESC, sku ASC) AS INTEGER) AS rk,
             sum(greatest(m, 0)) OVER (ORDER BY m DESC, sku ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(greatest(m, 0)) OVER () AS tot
      FROM g),
s AS (SELECT *, CASE WHEN {dbl('tot')} > 0 THEN {dbl('cum')} / {dbl('tot')} ELSE 0.0 END AS cs FROM r)
SELECT sku, {dbl('m')} AS margin, rk AS rank, cs AS cum_share,
       CASE WHEN m > 0 AND cs <= 0.8 THEN 'A' WHEN m > 0 AND cs <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM s"""

TOP_SKUS_BY_MARGIN_SQL = f"""
WITH g AS ({_SKU_MARGIN}),
c AS (SELECT DISTINCT sku, category FROM catalog WHERE sku IS NOT NULL AND category IS NOT NULL),
r AS (SELECT c.category, g.sku, g.m, row_number() OVER (PARTITION BY c.category ORDER BY g.m DESC, g.sku) AS rk
      FROM g JOIN c ON c.sku = g.sku)
SELECT category, CAST(rk AS INTEGER) AS rank, sku, {dbl('m')} AS margin FROM r WHERE rk <= 10"""

HEAVY_HITTER_SKUS_SQL = f"""
WITH s AS (SELECT * FROM sales_plan WHERE year = {Y}), n AS (SELECT count(*) AS n FROM s)
SELECT sku, count(*) / (SELECT n FROM n) AS share FROM s WHERE sku IS NOT NULL
GROUP BY sku HAVING count(*) / (SELECT n FROM n) > 0.01"""

STREAM_MONTHLY_TOTALS_SQL = f"""
SELECT sku, month, {dbl('sum(margin_plan)')} AS margin_plan, {dbl('sum(revenue_plan)')} AS revenue_plan,
       count(*) AS lines
FROM sales_plan WHERE year = {Y} AND month BETWEEN 1 AND 12 GROUP BY sku, month"""

STREAM_DAILY_PLAN_TOTALS_SQL = f"""
WITH d AS (SELECT {plan_date('date_text')} AS dt, revenue_plan, revenue_fact FROM sales_plan
           WHERE year = {Y} AND date_text IS NOT NULL)
SELECT dt AS date, {dbl('sum(revenue_plan)')} AS revenue_plan, {dbl('sum(revenue_fact)')} AS revenue_fact,
       count(*) AS lines
FROM d GROUP BY dt"""

STREAM_EDIT_COUNTS_HOURLY_SQL = """
SELECT editor, date_trunc('hour', timezone('UTC', edited_at)) AS window_start, count(DISTINCT edit_id) AS edits
FROM plan_edits GROUP BY editor, date_trunc('hour', timezone('UTC', edited_at))"""

CATEGORY_MONTHLY_ROLLUP_SQL = f"""
WITH g AS (SELECT sku, month, sum(margin_plan) AS mp, sum(margin_forecast) AS mf, sum(revenue_plan) AS rp,
                  sum(CAST(orders_fact AS DECIMAL(30,2)) * {comma('buyout_pct')}) AS f100,
                  sum({comma('ads_plan')}) AS ap
           FROM sales_plan WHERE year = {Y} AND month BETWEEN 1 AND 12 GROUP BY sku, month)
SELECT c.category, g.month, {dbl('sum(mp)')} AS margin_plan, {dbl('sum(mf)')} AS margin_forecast,
       {dbl('sum(rp)')} AS revenue_plan, {dbl('sum(f100)')} / 100.0 AS revenue_forecast,
       {dbl('sum(ap)')} AS ads_plan, {ratio('sum(ap)', 'sum(rp)')} AS drr_plan
FROM g LEFT JOIN catalog c ON c.sku = g.sku GROUP BY c.category, g.month"""

WEEKLY_MONTHLY_RECONCILIATION_SQL = f"""
WITH {weekly_lines_cte()},
w AS (SELECT sku, sum(rp) AS t FROM (SELECT week, sku, sum(revenue_plan) AS rp FROM prepared GROUP BY week, sku)
      GROUP BY sku),
m AS (SELECT sku, sum(rp) AS t FROM (SELECT sku, month, sum(revenue_plan) AS rp FROM prepared GROUP BY sku, month)
      GROUP BY sku)
SELECT COALESCE(w.sku, m.sku) AS sku, {dbl('w.t')} AS weekly_total, {dbl('m.t')} AS monthly_total,
       COALESCE(w.t = m.t, false) AS matches
FROM w FULL JOIN m ON w.sku IS NOT DISTINCT FROM m.sku"""

REPORT_REBUILD_SQL = f"""
SELECT 'monthly_summary' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT sku, month FROM sales_plan WHERE year = {Y} AND month BETWEEN 1 AND 12) g
LEFT JOIN catalog c ON c.sku = g.sku
UNION ALL
SELECT 'weekly_summary', count(*)
FROM (SELECT DISTINCT weekofyear({plan_date('date_text')}) AS week, sku FROM sales_plan WHERE year = {Y})"""

SKU_ALIAS_GROUPS_SQL = """
WITH RECURSIVE
codes AS (SELECT sku, barcode FROM sales_plan UNION ALL SELECT sku, barcode FROM plan_edits),
links AS (SELECT DISTINCT sku, barcode FROM codes WHERE sku IS NOT NULL AND barcode IS NOT NULL),
edges AS (SELECT DISTINCT a.sku AS s, b.sku AS t FROM links a JOIN links b ON a.barcode = b.barcode),
nodes AS (SELECT DISTINCT sku FROM codes WHERE sku IS NOT NULL),
reach(s, t) AS (SELECT sku, sku FROM nodes UNION SELECT r.s, e.t FROM reach r JOIN edges e ON e.s = r.t),
g AS (SELECT s AS sku, min(t) AS group_sku FROM reach GROUP BY s)
SELECT sku, group_sku, count(*) OVER (PARTITION BY group_sku) AS group_size FROM g"""

_ANOMALY_MEASURES = ("revenue_plan", "margin_plan", "orders_fact", "revenue_fact", "sales_units")

ANOMALY_DAYS_SQL = f"""
WITH lines AS (SELECT sku, {plan_date_or_null('date_text')} AS dt, {', '.join(_ANOMALY_MEASURES)}
               FROM sales_plan WHERE year = {Y} AND sku IS NOT NULL),
d AS (SELECT sku, dt, {', '.join(f'CAST(sum(COALESCE({m}, 0)) AS DOUBLE) AS {m}' for m in _ANOMALY_MEASURES)}
      FROM lines WHERE dt IS NOT NULL GROUP BY sku, dt),
u AS (UNPIVOT d ON {', '.join(_ANOMALY_MEASURES)} INTO NAME measure VALUE value),
r AS (SELECT *, cbrt(value) AS root FROM u),
c AS (SELECT *, median(root) OVER (PARTITION BY sku, measure) AS usual, count(*) OVER (PARTITION BY sku, measure) AS days FROM r),
o AS (SELECT *, median(abs(root - usual)) OVER w / 0.6745 AS mad, avg(abs(root - usual)) OVER w * 1.253314 AS mean_ad
      FROM c WINDOW w AS (PARTITION BY sku, measure)),
s AS (SELECT *, CASE WHEN mad > 0 THEN mad ELSE mean_ad END AS own FROM o),
shared AS (SELECT measure, quantile_disc(own / abs(usual), 0.5) AS relative FROM s WHERE days >= 14 AND usual <> 0 GROUP BY measure),
t AS (SELECT s.*, days >= 14 OR own >= coalesce(relative, 0) * abs(usual) AS by_own, coalesce(relative, 0) * abs(usual) AS common
      FROM s LEFT JOIN shared USING (measure)),
z AS (SELECT *, CASE WHEN by_own THEN own ELSE common END AS spread, coalesce((root - usual) / nullif(spread, 0), 0) AS score FROM t),
g AS (SELECT measure, month(dt) AS m, isodow(dt) AS d, quantile_disc(score, 0.5) AS general FROM z GROUP BY ALL)
SELECT sku, dt AS date, z.measure, value, (usual + general * spread) ^ 3 AS typical_value, days,
       CASE WHEN by_own THEN 'own days' ELSE 'all articles' END AS judged_by, score - general AS robust_z,
       CASE WHEN score > general THEN 'high' ELSE 'low' END AS direction
FROM z JOIN g ON g.measure = z.measure AND g.m = month(dt) AND g.d = isodow(dt)
WHERE abs(score - general) > 3.5"""
