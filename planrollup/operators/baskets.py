"""Plan fields that planners correct together, as frequent sets of fields."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planrollup.functions.dates import utc_month_start
from planrollup.session import checkpoint_root

#: A set of fields is listed when at least one basket in so many contains it.
ONE_IN = 20


def fields_edited_together(edits: DataFrame) -> DataFrame:
    """``(fields, size, baskets, share, lift)``: every set of two or more fields often edited together.

    A basket has the fields edited for one article in one UTC month, by
    whichever planners.  ``lift`` compares the set's share of all baskets with
    what its fields would have if they were edited independently.
    """
    field = F.lower(F.trim("field"))
    months = edits.where(F.col("sku").isNotNull()).groupBy("sku", utc_month_start("edited_at").alias("month"))
    checkpoint_root(edits.sparkSession)
    baskets = months.agg(F.collect_set(field).alias("items")).select("items").checkpoint(eager=True)
    total = baskets.count()
    # a little below the limit, which is then applied in whole numbers
    sets = FPGrowth(itemsCol="items", minSupport=0.999 / ONE_IN).fit(baskets).freqItemsets.where(F.col("freq") * ONE_IN >= total)
    share = F.col("freq") / F.lit(float(total or 1))
    # a frequent field is in one basket of twenty, so there are few
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("field"), share.alias("share")).collect()
    shares = F.create_map(*[F.lit(value) for row in single for value in row]) if single else F.create_map(F.lit(""), F.lit(1.0))
    by_chance = F.aggregate("items", F.lit(1.0), lambda product, item: product * shares[item])
    return sets.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), ",").alias("fields"),
        F.size("items").alias("size"),
        F.col("freq").alias("baskets"),
        share.alias("share"),
        (share / by_chance).alias("lift"),
    )
