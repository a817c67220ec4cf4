"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables)``, the
documents that the step before kept and the folder of the other tables, and
returns the documents it keeps; the last one returns where each piece of each
document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planrollup.llm.copies import copy_groups
from planrollup.llm.fingerprints import near_duplicates
from planrollup.llm.jobs import packed, table
from planrollup.llm.leaks import leaks_of
from planrollup.llm.quality import train_quality, with_quality
from planrollup.llm.storage import measured, remove, stored, temporary_tables


def _unused(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the documents has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, stored with a unique number each (ids may be null or repeated), and that number's column."""
    row = _unused(docs, "_row")
    return measured(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Rejects documents whose chance of the best grade is under one half; a null text counts as empty."""
    model = train_quality(docs, table(spark, tables, "labels"))
    rating = _unused(docs, "_rating")
    return with_quality(docs, model, column=rating).where(F.col(rating)["p_good"] >= 0.5).drop(rating)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    rows, row = _numbered(docs)
    dropped = measured(copy_groups(rows, row=row).where("not kept").select(row), "exact-copies")
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, that with the smallest id; one without id only if none has any."""
    rows, row = _numbered(docs)
    groups = measured(near_duplicates(rows, key=row), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    stay = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias(row))
    dropped = measured(groups.select(row).join(stay, row, "left_anti"), "near-duplicates-dropped")
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a benchmark item; a null text holds none."""
    return docs.where(F.size(leaks_of(docs, table(spark, tables, "benchmark"))) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens; a null text is one closing token."""
    return packed(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table, each stage's result stored before the next begins and its input is deleted."""
    docs, before = table(spark, tables, "documents"), None
    for name, stage in STAGES[:-1]:
        with temporary_tables(spark):
            docs, folder = stored(stage(spark, docs, tables), name.replace(" ", "-"))
        if before:
            remove(spark, before)
        before = folder
    return STAGES[-1][1](spark, docs, tables)
