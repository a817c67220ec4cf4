"""Corpus jobs over a folder of tables: each reads its table whole and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding, label) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planrollup.llm.copies import copy_groups
from planrollup.llm.fingerprints import near_duplicates
from planrollup.llm.language import labelled_sample, train_network, with_language
from planrollup.llm.leaks import leaks_of
from planrollup.llm.lengths import context_limits, length_histogram, token_lengths
from planrollup.llm.lines import drop_repeated_lines
from planrollup.llm.negatives import hard_negatives
from planrollup.llm.packing import pack_pieces, token_pieces
from planrollup.llm.page_text import main_texts
from planrollup.llm.phrases import collocations
from planrollup.llm.quality import train_quality, with_quality
from planrollup.llm.repeats import remove_repeats
from planrollup.llm.url_rules import Rule, judge_urls

#: Hosts and paths that the crawl takes or leaves.
URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def token_length_limits(spark: SparkSession, tables: str) -> DataFrame:
    """What every context limit keeps of the documents, counted in tokens."""
    return context_limits(length_histogram(token_lengths(table(spark, tables, "documents"))))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packed(table(spark, tables, "documents"))


def packed(documents: DataFrame) -> DataFrame:
    pieces = token_pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats an earlier one, and the digest of what is left."""
    rest = remove_repeats(table(spark, tables, "documents"))
    return rest.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which of them stays."""
    return copy_groups(table(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicates(table(spark, tables, "documents"))
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.withColumn("fingerprint", shown)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few edits, and where; one row per document and item."""
    documents = table(spark, tables, "documents")
    leaks = leaks_of(documents, table(spark, tables, "benchmark"))
    return documents.select("doc_id", leaks.alias("leaks")).select("doc_id", F.inline("leaks"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade and tail probabilities of each document, and whether it would be kept."""
    documents = table(spark, tables, "documents")
    model = train_quality(documents, table(spark, tables, "labels"))
    rated = with_quality(documents.select("doc_id", "text"), model)
    return rated.select("doc_id", "rating.*", (F.col("rating.p_good") >= 0.5).alias("kept"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each document; a fixed quarter of the documents is held out of the training."""
    documents = table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    seen = documents.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    sample = labelled_sample(seen)
    network = train_network(list(sample["text"]), list(sample["lang"]))
    return with_language(documents, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages the URL rules allow or block, and by which rule."""
    return judge_urls(table(spark, tables, "pages"), URL_RULES)


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of each page."""
    return main_texts(table(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def negative_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector; one vector in seven has its label moved on, to stand for labelling errors."""
    vectors = table(spark, tables, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label))


def repeated_lines_dropped(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines of each document an earlier one has, and the digest of what is left."""
    rest = drop_repeated_lines(table(spark, tables, "documents"))
    return rest.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def language_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(table(spark, tables, "documents"), top=2000)
