"""Versions of plan lines across imports, and manual cell edits on top of them.

A plan line is identified by (sku, barcode, day) as written; a NULL barcode
equals a NULL barcode.  Later imports may deliver corrected versions of a line
with a new ``line_id``, and planners edit single cells after import.  Winners
are chosen with ``max`` over ordered structs, a mergeable aggregate, so each
key is resolved by partial aggregation without collecting its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planrollup.functions.dates import plan_date_or_null, utc_date
from planrollup.functions.numbers import signed_number
from planrollup.schema import LINE_KEY, MEASURES, NUMERIC_MEASURES, SALES_PLAN_SCHEMA


def _keyed(plan: DataFrame) -> DataFrame:
    return plan.where(F.col("sku").isNotNull() & F.col("date_text").isNotNull())


def current_plan_lines(plan: DataFrame) -> DataFrame:
    """The latest imported version of every line key, all columns of the winning line.

    The winner has the greatest ``loaded_at``, ties the greatest ``line_id``;
    ``versions`` counts the key's distinct line ids.
    """
    others = [c for c in SALES_PLAN_SCHEMA.fieldNames() if c not in ("loaded_at", "line_id")]
    latest = F.max(F.struct("loaded_at", "line_id", *others)).alias("_win")
    grouped = _keyed(plan).groupBy(*[F.col(c).alias(f"_k_{c}") for c in LINE_KEY]).agg(
        latest, F.countDistinct("line_id").alias("versions")
    )
    return grouped.select(
        *[F.col(f"_win.{c}").alias(c) for c in SALES_PLAN_SCHEMA.fieldNames()], "versions"
    )


def renewed_plan_lines(stored: DataFrame, imported: DataFrame) -> DataFrame:
    """The stored plan lines brought up to date with the imported ones, both as ``current_plan_lines`` gives them.

    New line keys are added and newer versions replace older ones; a stored
    line of the same version stays as it is, with its edits.
    """
    others = [c for c in SALES_PLAN_SCHEMA.fieldNames() if c not in ("loaded_at", "line_id")]
    both = stored.withColumn("_stored", F.lit(True)).unionByName(imported.withColumn("_stored", F.lit(False)))
    latest = F.max(F.struct("loaded_at", "line_id", "_stored", *others)).alias("_win")
    grouped = both.groupBy(*[F.col(c).alias(f"_k_{c}") for c in LINE_KEY]).agg(latest, F.max("versions").alias("versions"))
    return grouped.select(*[F.col(f"_win.{c}").alias(c) for c in SALES_PLAN_SCHEMA.fieldNames()], "versions")


def current_plan_snapshot(plan: DataFrame) -> DataFrame:
    """One row per line key: the winning line's id and import time, and the version count."""
    return current_plan_lines(plan).select(*LINE_KEY, "line_id", "loaded_at", "versions")


def plan_version_changes(plan: DataFrame) -> DataFrame:
    """Line keys delivered by two or more imports, with the first and last revenue plan."""
    version = F.struct("loaded_at", "line_id", "revenue_plan")
    grouped = _keyed(plan).groupBy(*LINE_KEY).agg(
        F.countDistinct("load_id").alias("_loads"),
        F.countDistinct("line_id").alias("versions"),
        F.min(version).alias("_first"),
        F.max(version).alias("_last"),
    )
    changed = grouped.where(F.col("_loads") >= 2)
    return changed.select(
        *LINE_KEY,
        "versions",
        F.col("_first.revenue_plan").alias("first_revenue_plan"),
        F.col("_last.revenue_plan").alias("last_revenue_plan"),
        (F.col("_last.revenue_plan") - F.col("_first.revenue_plan"))
        .cast("decimal(18,2)")
        .alias("delta"),
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_last.loaded_at").alias("last_loaded_at"),
    )


def plan_revision_drift(plan: DataFrame) -> DataFrame:
    """Per article and calendar month: the plan as first and as last imported, and how far it moved.

    A cell is an article's barcode and day, however the day is written.  Its
    first and last version are the lines of its earliest and latest import;
    where one import delivers several, the greatest ``line_id`` counts.  Lines
    without an article or a real day are left out, NULL figures count as 0.
    """
    figures = ["margin_plan", "revenue_plan"]
    values = F.struct(*[F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in figures])
    cells = (
        plan.withColumn("_date", plan_date_or_null("date_text"))
        .where("sku is not null and _date is not null")
        .groupBy("sku", "barcode", "_date")
        .agg(
            F.min_by(values, F.struct("loaded_at", -F.col("line_id"))).alias("first"),
            F.max_by(values, F.struct("loaded_at", "line_id")).alias("last"),
            (F.min("loaded_at") < F.max("loaded_at")).alias("_revised"),
        )
    )
    months = cells.groupBy("sku", F.trunc("_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if("_revised").alias("revised_cells"),
        *[F.sum(f"{v}.{c}").alias(f"{v}_{c}") for c in figures for v in ("first", "last")],
    )
    columns = []
    for c in figures:
        moved = (F.col(f"last_{c}") - F.col(f"first_{c}")).cast("decimal(28,2)")
        columns += [f"first_{c}", f"last_{c}", moved.alias(c.replace("_plan", "_drift"))]
    return months.select("sku", "month", "cells", "revised_cells", *columns)


def latest_cell_edits(edits: DataFrame) -> DataFrame:
    """The newest edit of every plan cell (sku, barcode, day, field).

    Edits without sku or day are ignored, the field name is trimmed and
    lower-cased, and only measure columns can be edited.  The newest edit has
    the greatest ``edited_at``, ties the greatest ``edit_id``; replayed copies
    share both and so change nothing.
    """
    field = F.lower(F.trim(F.col("field")))
    usable = edits.where(
        F.col("sku").isNotNull() & F.col("date_text").isNotNull() & field.isin(*MEASURES)
    ).withColumn("field", field)
    newest = F.max(F.struct("edited_at", "edit_id", "value")).alias("_win")
    grouped = usable.groupBy(*LINE_KEY, "field").agg(newest)
    return grouped.select(
        *LINE_KEY,
        "field",
        F.col("_win.value").alias("value"),
        F.col("_win.edit_id").alias("edit_id"),
        F.col("_win.edited_at").alias("edited_at"),
    )


def _null_safe_key_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    keys = right.select(*[F.col(c).alias(f"_r_{c}") for c in LINE_KEY]).distinct()
    on = [left[c].eqNullSafe(keys[f"_r_{c}"]) for c in LINE_KEY]
    return left.join(keys, on, how)


def apply_plan_edits(edits: DataFrame, current: DataFrame) -> DataFrame:
    """The newest edit of every cell whose line exists in the current plan.

    Edits to lines that are not in the current plan are skipped, never inserted.
    """
    return _null_safe_key_join(latest_cell_edits(edits), current, "left_semi")


def merge_edits_into_plan(current_lines: DataFrame, applied: DataFrame) -> DataFrame:
    """The current plan lines with the applied cell edits written into them.

    Text measures take the edited text as typed.  Numeric measures take the
    number in the edited text, read with a decimal comma and its sign
    (``'-1 234,5 ₽'`` is -1234.5); text without a readable number leaves the old
    value.  A cleared cell is NULL.
    """
    pivoted = applied.groupBy(*[F.col(c).alias(f"_e_{c}") for c in LINE_KEY]).pivot(
        "field", list(MEASURES)
    ).agg(F.first(F.struct("value")))
    on = [current_lines[c].eqNullSafe(pivoted[f"_e_{c}"]) for c in LINE_KEY]
    joined = current_lines.join(pivoted, on, "left")
    types = {f.name: f.dataType for f in SALES_PLAN_SCHEMA.fields}
    out = []
    for c in current_lines.columns:
        if c in MEASURES:
            edited = pivoted[c]
            new = edited["value"]
            if c in NUMERIC_MEASURES:
                number = signed_number(new).try_cast(types[c])
                new = F.when(new.isNotNull(), F.coalesce(number, current_lines[c]))
            out.append(F.when(edited.isNotNull(), new).otherwise(current_lines[c]).alias(c))
        else:
            out.append(current_lines[c])
    return joined.select(*out)


def load_summary(loads: DataFrame, plan: DataFrame) -> DataFrame:
    """Per import: rows delivered, distinct lines, lines arriving a week or more late, day range.

    A line is late when its day is at least seven days before the UTC calendar
    date of its import; unreadable or missing days are never late.
    """
    day = plan_date_or_null("date_text")
    late = day <= F.date_sub(utc_date("loaded_at"), 7)
    per_load = plan.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_id").alias("lines"),
        F.countDistinct(F.when(late, F.col("line_id"))).alias("late_lines"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    joined = loads.select("load_id", "loaded_at").join(per_load, on="load_id", how="left")
    return joined.select(
        "load_id",
        "loaded_at",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        "first_day",
        "last_day",
    )
