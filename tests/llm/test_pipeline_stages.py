"""Each stage of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from planrollup.llm import language, repeats
from planrollup.llm.encoding import WordEncoder, vocabulary_path
from tests.llm.test_corpus_operators import invented

COLUMNS = "doc_id long, text string, _row string, _rating int"
JUNK = "zzq xqx qqz zxz"


def tables(spark, folder):
    """Sixty good documents and twenty of junk, all graded; two copies, a near copy, a leak, a null and an empty text."""
    item = invented(900, 40)
    rows = [(i, invented(i, 150), "r", i) for i in range(60)]
    rows += [(60 + i, " ".join([JUNK] * (20 + i)), "r", i) for i in range(20)]
    grades = [(i, 1, 0) for i in range(60)] + [(60 + i, 0, 0) for i in range(20)]
    rows += [(100, invented(1, 150), "r", 1), (101, invented(2, 150).replace(" ", "  "), "r", 1)]
    rows += [(102, invented(3, 150) + " ka", "r", 1), (103, f"{invented(500, 60)} {item} {invented(501, 60)}", "r", 1)]
    rows += [(104, None, None, None), (105, "", None, None), (None, invented(700, 80), None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(grades, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_drop_what_they_should_and_nothing_else(spark, scratch_dir):
    tables(spark, scratch_dir)
    documents = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    good = set(range(60))

    left = corpus_pipeline.keep_good_documents(spark, documents, scratch_dir)
    assert left.columns == documents.columns
    ids = {r.doc_id for r in left.collect()}
    assert good <= ids and not ids & set(range(60, 80))

    left = corpus_pipeline.drop_exact_copies(spark, documents, scratch_dir)
    assert left.columns == documents.columns
    ids = {r.doc_id for r in left.collect()}
    assert len(ids & {1, 100}) == 1 and len(ids & {2, 101}) == 1 and good - {1, 2} <= ids

    left = corpus_pipeline.drop_near_duplicates(spark, documents, scratch_dir)
    assert left.columns == documents.columns
    assert good <= {r.doc_id for r in left.collect()} and not {100, 101} & {r.doc_id for r in left.collect()}

    left = corpus_pipeline.drop_benchmark_leaks(spark, documents, scratch_dir)
    assert {r.doc_id for r in documents.collect()} - {r.doc_id for r in left.collect()} == {103}

    packed = corpus_pipeline.pack_sequences(spark, documents, scratch_dir)
    assert packed.where("doc_id = 104").first().length == 1
    assert packed.select("doc_id").distinct().count() == documents.count()


def test_the_whole_run_packs_what_all_stages_keep(spark, scratch_dir):
    tables(spark, scratch_dir)
    ids = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(range(3, 60)) <= ids
    assert not ids & {*range(60, 80), 103}


def test_slabs_of_short_and_null_texts_lose_nothing(spark):
    rows = [(i, ["short", None, "", "é" * 20][i % 4]) for i in range(12)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == {i: t or "" for i, t in rows}
    assert all(r.n_removed == 0 for r in found)


def test_words_are_encoded_as_the_tokenizer_does():
    """Random words of letters whose lower case is special, digits and punctuation."""
    tokenizer = Tokenizer.from_file(vocabulary_path())
    source = np.random.default_rng(1)
    letters = list("aBcİIıẞßΣσςéÉ1½.,!?'\"-)(")
    texts = ["".join(source.choice(letters, size=source.integers(1, 9))) for _ in range(3000)] + ["GAZETESİ.", "BELEDİYESİ,"]
    found = WordEncoder(vocabulary_path()).encode_all(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_marks_and_separators_are_encoded_as_the_tokenizer_does():
    """Letters that turn into letter and mark, marks that only join small letters, and rare white space."""
    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = ["\u0958. A\u0958, \u05d0\u05bc.", "H\u0331a h\u0331a.", "x\x1cy\x85z w\u3000v.", "", " \n "]
    for text, ids in zip(texts, WordEncoder(vocabulary_path()).encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_a_word_is_remembered_once_for_all_its_forms():
    encoder = WordEncoder(vocabulary_path())
    assert len(set(encoder.encode_all(["Word, été", "WORD, Été", "word, ÉTÉ"]))) == 1
    assert set(encoder.known) == {"word", "été", ",", ""}


def test_numbers_alone_have_no_language():
    network = language.ByteNetwork(["en"], [np.zeros((2, 256, 3))], np.zeros((3, 1)), np.zeros(1))
    assert [found for found, _ in network.predict(["½ ② Ⅷ 7", "", None, "½ a"])] == ["und", "und", "und", "en"]
