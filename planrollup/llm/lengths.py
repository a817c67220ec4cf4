"""Exact token-length histogram, and what every context limit would keep of a corpus.

Documents are encoded once and reduced to one row per distinct length.  Sums
over the lengths above a limit then answer how many documents a context window
of that size holds whole, which share of the corpus that is (any quantile), and
how many tokens are left when longer documents are cut.

Null and empty texts have length 0.  Repeated rows count as often as they
occur; an empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planrollup.llm.encoding import vocabulary_path, word_encoder
from planrollup.llm.storage import kept

#: Lengths summed together before the running totals, so no task orders all distinct lengths.
LENGTHS_PER_BLOCK = 4096


def token_lengths(documents: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row ``length`` (in tokens) per document."""
    path = vocabulary_path(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path)
        for batch in batches:
            yield pd.DataFrame({"length": [len(ids) // 4 for ids in encoder.encode_all(batch["text"])]})

    return documents.select(F.col(text).alias("text")).mapInPandas(encode, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``(length, documents)``, one row per distinct length."""
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context window of each occurring length keeps.

    Per ``context_limit``: ``documents`` of just that length, ``documents_whole``
    (at most that long) and their ``share_whole``, ``documents_cut`` (longer),
    ``tokens_kept`` when longer ones are cut at the limit, and ``tokens_lost``.
    Between two listed limits the counts of the lower one hold.  The histogram
    is stored first, since it is used twice and costs an encoding of the corpus.
    """
    rows = kept(histogram).select(
        "length",
        "documents",
        (F.col("length") * F.col("documents")).alias("tokens"),
        F.floor(F.col("length") / LENGTHS_PER_BLOCK).alias("block"),
    )
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("_d"), F.sum("tokens").alias("_t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    above = blocks.select(
        "block",
        F.coalesce(F.sum("_d").over(later), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("_t").over(later), F.lit(0)).alias("tokens_above"),
        F.sum("_d").over(Window.partitionBy()).alias("all_documents"),
        F.sum("_t").over(Window.partitionBy()).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.col("documents_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))
    cut_tokens = F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    return (
        rows.join(above, "block")
        .withColumns({"documents_cut": cut, "_cut_tokens": cut_tokens})
        .withColumn("tokens_lost", F.col("_cut_tokens") - F.col("length") * F.col("documents_cut"))
        .select(
            F.col("length").alias("context_limit"),
            "documents",
            (F.col("all_documents") - F.col("documents_cut")).alias("documents_whole"),
            (1 - F.col("documents_cut") / F.col("all_documents")).alias("share_whole"),
            "documents_cut",
            (F.col("all_tokens") - F.col("tokens_lost")).alias("tokens_kept"),
            "tokens_lost",
        )
    )
