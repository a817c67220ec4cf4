"""Catalogue articles for misspelt codes, by an index of codes with letters left out.

Two codes at most two single-character mistakes apart become equal when up to two
characters are left out of each.  So both sides are written out in all those
shortened forms, which are joined by equality, and the exact distance is taken
only for the pairs that meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planrollup.functions.text import fold_sku

#: Mistakes that still allow a suggestion.
MOST_MISTAKES = 2


def _one_left_out(text: Column) -> Column:
    """The text with each of its characters left out in turn; an empty text has no such form."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text))))


def shortened(text: Column, most: int = MOST_MISTAKES) -> Column:
    """Hashes of the text and of all forms with up to ``most`` characters left out, about n**most / 2 of them."""
    forms, every = F.array(text), F.array(text)
    for _ in range(most):
        forms = F.array_distinct(F.flatten(F.transform(forms, _one_left_out)))
        every = F.concat(every, forms)
    return F.array_distinct(F.transform(every, lambda form: F.xxhash64(form)))


def _articles(skus: DataFrame) -> DataFrame:
    return skus.select(fold_sku("sku").alias("article"), "sku").where(F.col("article") != "")


def catalog_code_suggestions(plan: DataFrame, edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(article, catalog_sku, distance, uses)``: the nearest catalogue codes for each article without a catalogue row.

    Codes are compared folded, so case, outer spaces and Cyrillic look-alikes are
    no mistakes.  ``distance`` is the least number of characters to insert,
    delete or replace; every code at the least distance is listed in every
    spelling, if that is 1 or 2, and otherwise one row says that none is near.
    ``uses`` counts the plan lines and edits with the article.
    """
    used = _articles(plan.select("sku").unionAll(edits.select("sku"))).groupBy("article").agg(F.count(F.lit(1)).alias("uses"))
    known = _articles(catalog).distinct()
    codes = known.select(F.col("article").alias("code")).distinct()
    unmatched = used.join(codes, used["article"] == codes["code"], "left_anti")

    # pasted notes are far longer than any code, and are not written out
    sizes = codes.select(F.explode(F.array(*[F.char_length("code") + d for d in range(-MOST_MISTAKES, MOST_MISTAKES + 1)])).alias("size")).distinct()
    likely = unmatched.join(sizes, F.char_length("article") == F.col("size"), "left_semi")
    met = (
        likely.select("article", F.explode(shortened(F.col("article"))).alias("form"))
        .join(codes.select("code", F.explode(shortened(F.col("code"))).alias("form")), "form")
        .select("article", "code")
        .distinct()
    )
    near = met.withColumn("distance", F.levenshtein("article", "code")).where(F.col("distance") <= MOST_MISTAKES)
    least = near.withColumn("least", F.min("distance").over(Window.partitionBy("article"))).where("distance = least")
    found = least.join(known.select(F.col("article").alias("code"), F.col("sku").alias("catalog_sku")), "code")
    return unmatched.join(found.select("article", "catalog_sku", "distance"), "article", "left").select(
        "article", "catalog_sku", "distance", "uses"
    )
