"""What changed in the plan: the size of every manual edit, and what corrections and edits do to the totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planrollup.functions.numbers import typed_number
from planrollup.functions.ratios import as_double
from planrollup.operators.prepare import monthly_scope
from planrollup.operators.versions import latest_cell_edits
from planrollup.schema import LINE_KEY, MEASURES, NUMERIC_MEASURES, TEXT_MEASURES


def _field_of(line: str, field: str) -> Column:
    """The number that the column named by ``field`` holds in a struct of measures."""
    numbers, texts = F.lit(None).cast("double"), F.lit(None).cast("string")
    for name in NUMERIC_MEASURES:
        numbers = F.when(F.col(field) == name, F.col(f"{line}.{name}").cast("double")).otherwise(numbers)
    for name in TEXT_MEASURES:
        texts = F.when(F.col(field) == name, F.col(f"{line}.{name}")).otherwise(texts)
    return F.when(F.col(field).isin(*NUMERIC_MEASURES), numbers).otherwise(typed_number(texts))


def edit_value_changes(edits: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per manual edit: what its cell held before, what it holds after, and the change.

    A cell is a plan line's key and a measure.  Before an edit it holds whatever
    came last: an earlier edit of the same cell, or the line as imported not
    later than the edit (``source`` is ``edit``, ``import`` or ``none``).  At
    equal times edits follow imports, and ids settle the rest.

    Both histories of a line key are laid out in one order of time.  Only lines
    that were ever edited are read into it.
    """
    field = F.lower(F.trim("field"))
    typed = edits.where(F.col("sku").isNotNull() & F.col("date_text").isNotNull() & field.isin(*MEASURES))
    typed = typed.dropDuplicates(["edit_id"]).select(
        *LINE_KEY, F.col("edited_at").alias("at"), F.lit(1).alias("kind"), F.col("edit_id").alias("id"), field.alias("field"), "editor", "value"
    )
    keys = typed.select(*[F.col(c).alias(f"_e_{c}") for c in LINE_KEY]).distinct()
    edited = [plan[c].eqNullSafe(keys[f"_e_{c}"]) for c in LINE_KEY]
    imported = plan.join(keys, edited, "left_semi").select(
        *LINE_KEY, F.col("loaded_at").alias("at"), F.lit(0).alias("kind"), F.col("line_id").alias("id"), F.struct("loaded_at", *MEASURES).alias("line")
    )
    history = typed.unionByName(imported, allowMissingColumns=True)
    order = ["at", "kind", "id"]
    of_line = Window.partitionBy(*LINE_KEY).orderBy(*order)
    of_cell = Window.partitionBy(*LINE_KEY, "field").orderBy(*order)
    found = (
        history.withColumn("line", F.last("line", ignorenulls=True).over(of_line))
        .where(F.col("kind") == 1)
        .withColumn("before", F.lag(F.struct("at", "value")).over(of_cell))
    )
    by_edit = F.coalesce(F.col("before.at") >= F.col("line.loaded_at"), F.col("before").isNotNull())
    source = F.when(by_edit, "edit").when(F.col("line").isNotNull(), "import").otherwise("none")
    old = F.when(by_edit, typed_number("before.value")).otherwise(_field_of("line", "field"))
    return found.select(
        F.col("id").alias("edit_id"),
        F.col("at").alias("edited_at"),
        "editor",
        *LINE_KEY,
        "field",
        source.alias("source"),
        old.alias("old_number"),
        typed_number("value").alias("new_number"),
    ).withColumn("change", F.col("new_number") - F.col("old_number"))


#: Measures whose published totals are restated.
RESTATED = ("margin_plan", "margin_forecast", "revenue_plan", "revenue_fact", "sales_units")


def report_restatement(plan: DataFrame, edits: DataFrame, year: int) -> DataFrame:
    """The monthly report's totals next to those of the current, edited plan, and what makes the difference.

    Per article, stored month and measure: ``published`` counts every line,
    ``repeats`` takes back lines imported again unchanged, ``superseded`` takes
    back corrected lines and ``edits`` adds what planners changed by hand in the
    lines that are left.  The four add up to ``restated``.

    Lines are reduced to one row per ``line_id`` before they are compared, and
    lines without a day are neither corrected nor edited.
    """
    amounts = [F.coalesce(c, F.lit(0)).alias(c) for c in RESTATED]
    lines = (
        plan.where(F.col("sku").isNotNull())
        .select("line_id", "loaded_at", *LINE_KEY, "year", "month", *amounts)
        .groupBy("line_id")
        .agg(F.first(F.struct("loaded_at", *LINE_KEY, "year", "month", *RESTATED)).alias("line"), F.count(F.lit(1)).alias("copies"))
        .select("line_id", "copies", "line.*")
    )
    dayless = F.when(F.col("date_text").isNull(), F.col("line_id"))
    versions = Window.partitionBy(*LINE_KEY, dayless).orderBy(F.desc("loaded_at"), F.desc("line_id"))
    lines = monthly_scope(lines.withColumn("kept", F.row_number().over(versions) == 1), year)

    numbers = latest_cell_edits(edits).where(F.col("field").isin(*RESTATED))
    new = F.when(F.col("value").isNull(), F.lit(0.0)).otherwise(typed_number("value"))
    cells = numbers.groupBy(*[F.col(c).alias(f"_e_{c}") for c in LINE_KEY]).pivot("field", list(RESTATED)).agg(F.first(new))
    cells = cells.select(*[f"_e_{c}" for c in LINE_KEY], *[F.col(c).alias(f"new_{c}") for c in RESTATED])
    same = [lines[c].eqNullSafe(cells[f"_e_{c}"]) for c in LINE_KEY]
    totals = []
    for c in RESTATED:
        totals += [
            F.sum(F.col(c) * F.col("copies")).alias(f"published_{c}"),
            F.sum(F.col(c) * (1 - F.col("copies"))).alias(f"repeats_{c}"),
            F.sum(F.when(F.col("kept"), 0).otherwise(-F.col(c))).alias(f"superseded_{c}"),
            F.coalesce(F.sum(F.when(F.col("kept"), F.col(f"new_{c}") - F.col(c).cast("double"))), F.lit(0.0)).alias(f"edits_{c}"),
        ]
    months = lines.join(cells, same, "left").groupBy("sku", "month").agg(*totals)
    parts = ["published", "repeats", "superseded", "edits"]
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), *[as_double(f"{p}_{c}").alias(p) for p in parts]) for c in RESTATED])
    return months.select("sku", "month", F.inline(measures)).withColumn("restated", sum((F.col(p) for p in parts[1:]), F.col(parts[0])))
