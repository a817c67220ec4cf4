"""Removing lines that an earlier document already holds, without moving any text.

A line's key is the line without outer white space and in lower case; only its
128-bit hash travels.  Hashes are partitioned by range and sorted by document
and position, so a running first value tells for every line whether an earlier
document has it.  A line that a large part of the corpus shares would fill one
range, so each hash is first dealt by document into parts that are sorted
alone; only the first document of each part competes for the whole hash.

The answer is one bitmap per document, stored by its stretches of kept lines.
It is joined with the documents only where their text is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planrollup.llm.storage import measured

#: Shorter keys, such as blank lines and single brackets, are never dropped.
LEAST_CHARACTERS = 10
#: Parts that one hash is dealt into.
PARTS = 64
WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Stands for a null id: such a document comes after all others.
LAST = 2**63 - 1


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What two lines must share to count as equal."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), CAPITALS, CAPITALS.lower())


def _identity(key: str, text: str) -> list[Column]:
    """Finds a document again: its id, and the digest of its text where ids are repeated or null."""
    return [F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("_doc"), F.xxhash64(text).alias("_digest")]


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(_doc, _digest, lines, line)``: each line whose key a document with a smaller id holds, by its number among all lines."""
    split = documents.select(*_identity(key, text), split_lines(F.col(text)).alias("split"))
    lines = split.select("_doc", "_digest", F.size("split").alias("lines"), F.posexplode("split").alias("line", "words"))
    hashed = (
        lines.withColumn("words", line_key(F.col("words")))
        .where(F.char_length("words") >= LEAST_CHARACTERS)
        .select(
            "_doc",
            "_digest",
            "lines",
            "line",
            F.xxhash64("words").alias("high"),
            F.xxhash64(F.lit(1), "words").alias("low"),
            F.pmod(F.xxhash64("_doc"), F.lit(PARTS)).alias("part"),
        )
    )
    in_part = Window.partitionBy("high", "low", "part").orderBy("_doc", "line")
    sorted_lines = hashed.repartitionByRange("high", "low", "part").withColumn("first", F.first("_doc").over(in_part))
    leaders = sorted_lines.where(F.col("_doc") == F.col("first"))
    overall = Window.partitionBy("high", "low").orderBy("_doc", "line")
    found = ["_doc", "_digest", "lines", "line"]
    later = sorted_lines.where(F.col("_doc") > F.col("first")).select(found)
    beaten = leaders.withColumn("first", F.first("_doc").over(overall)).where(F.col("_doc") > F.col("first")).select(found)
    return later.unionAll(beaten)


def keep_bitmaps(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(_doc, _digest, keep)`` for each document that loses lines; all others stay whole.

    ``keep`` is the document's bitmap of kept lines, stored as its stretches of
    ones: an array of ``(first, lines)`` in ascending order.
    """
    stretches = F.expr(
        "filter(zip_with(concat(array(0), transform(lost, line -> line + 1)), concat(lost, array(lines)),"
        " (first, end) -> struct(first as first, end - first as lines)), stretch -> stretch.lines > 0)"
    )
    return (
        repeated_lines(documents, key, text)
        .groupBy("_doc", "_digest")
        .agg(F.array_sort(F.collect_set("line")).alias("lost"), F.first("lines").alias("lines"))
        .select("_doc", "_digest", stretches.alias("keep"))
    )


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_lines, n_dropped, kept)``: each document without the lines that a smaller id holds.

    Null texts count as one empty line.  Rows with equal ids never take each
    other's lines; a row without id comes after all others.  A document that
    loses every line is left with an empty text.  Other columns are ignored.
    """
    bitmaps = measured(keep_bitmaps(documents, key, text), "line-bitmaps")
    whole = documents.select(key, F.coalesce(text, F.lit("")).alias("_text"), *_identity(key, text))
    lines = whole.join(bitmaps, ["_doc", "_digest"], "left").withColumn("_lines", split_lines(F.col("_text")))
    left = F.flatten(F.transform("keep", lambda part: F.slice("_lines", part["first"] + 1, part["lines"])))
    return lines.select(
        key,
        F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("keep").isNull(), 0)
        .otherwise(F.size("_lines") - F.aggregate("keep", F.lit(0), lambda total, part: total + part["lines"]))
        .cast("long")
        .alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("_text")).otherwise(F.array_join(left, "\n")).alias("kept"),
    )
