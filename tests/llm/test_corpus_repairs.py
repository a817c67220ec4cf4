"""Ids beside null ones, short and very long benchmark items, reader comments, page order, and live digests."""

from __future__ import annotations

import hashlib
import random
import resource

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from planrollup.llm import copies, fingerprints, language, leaks, packing, page_text, quality
from tests.llm.test_corpus_operators import invented

LARGE = 9007199254740993  # not a whole double


def test_large_ids_stay_exact_beside_a_null_one(spark):
    rows = [(LARGE, invented(1, 40)), (None, invented(2, 40)), (LARGE + 2, invented(1, 40)), (None, invented(1, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    ids = {LARGE, LARGE + 2, None}
    assert {r.doc_id for r in packing.pack_pieces(packing.token_pieces(docs).drop("ids")).collect()} == ids
    assert {(r.doc_id, r.component_id) for r in fingerprints.near_duplicates(docs).collect()} >= {(LARGE, LARGE), (LARGE + 2, LARGE)}
    groups = copies.copy_groups(docs).collect()
    assert {r.doc_id for r in groups} == ids and {r.keep_id for r in groups} == {LARGE, None}
    network = language.train_network([invented(3, 60)], ["en"])
    assert {r.doc_id for r in language.with_language(docs, network).collect()} == ids
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a/b").alias("url"), F.col("text").alias("html"))
    assert {r.page_id for r in page_text.main_texts(pages).collect()} == ids


def test_short_items_are_found_as_whole_words():
    index = leaks.ItemIndex([1, 2, 3], ["2 + 2 = ?", "Ünal", invented(4, 30)])
    found = index.leaks(["What is 2 +  2 = ? Say it", "ünaltay", "Ünal", None, invented(4, 30), "12 + 2 = ?"])
    assert found[0] == [(1, 8, 10, 0)]
    assert [[x[0] for x in leaked] for leaked in found[1:]] == [[], [2], [], [3], []]


def test_very_long_items_take_bounded_memory():
    item = invented(5, 4_500)
    assert len(item) > 25_000
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    index = leaks.ItemIndex([1], [item])
    assert [[x[0] for x in leaked] for leaked in index.leaks([f"ka {item} lo", invented(6, 3000)])] == [[1], []]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 200_000


def test_edited_items_are_found_as_often_as_by_brute_force():
    """Of items with the allowed edits planted in other text, at least nine of ten are found."""
    source = random.Random(12)
    items = [invented(1000 + i, source.randint(12, 40)) for i in range(60)]
    index = leaks.ItemIndex(list(range(60)), items)
    texts, near = [], []
    for i, item in enumerate(items):
        edited = list(item)
        for _ in range(leaks.edits_allowed(len(item)) // 2):
            at = source.randrange(len(edited))
            edited[at] = source.choice(["", "x", edited[at] + "q"])
        texts.append(f"{invented(i, 50)} {''.join(edited)} {invented(i + 500, 50)}")
        edits, _ = leaks.best_end(leaks.plain(item), leaks.plain(texts[-1]))
        near.append(edits <= leaks.edits_allowed(len(leaks.plain(item))))
    found = [i in {x[0] for x in leaked} for i, leaked in enumerate(index.leaks(texts))]
    assert sum(near) > 50 and sum(f for f, n in zip(found, near) if n) >= 0.9 * sum(near)


def test_every_run_of_letters_is_a_feature():
    words = quality.Words()
    apart = set(words.features("fine vileword").tolist())
    assert len(apart & set(words.features("fine/vileword").tolist())) >= 4


def text_of(html):
    return "\n".join(page_text.marked_text(page_text.blocks(html))[1])


def test_comments_go_and_text_after_an_advert_stays():
    assert text_of('<main><p>Body</p><article class="comment"><p>Mine</p></article><p>More</p></main>') == "Body\nMore"
    assert text_of('<article><p>Body</p><div class="user-comments"><p>Mine</p></div></article>') == "Body"
    assert text_of('<article><p class="ad">Buy<div>Body text</div></article>') == "Body text"


def test_page_texts_do_not_depend_on_partitions(spark):
    source = random.Random(3)
    rows = []
    for i in range(60):
        menu = [f"Menu {i % 4} {j}" for j in range(3)]
        lines = [*menu, *[invented(source.randint(0, 90), 6) for _ in range(5)], f"Foot {i % 4}"]
        rows.append((i, f"http://h{i % 2}/{i % 4}/{i}", "".join(f"<div>{line}</div>" for line in lines)))
    rows += rows[:5]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(tuple(r) for r in page_text.main_texts(pages).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found[0] == found[1]
    assert all("Menu" not in text and "Foot" not in text for _, _, text in found[0])


def test_live_digests_match_a_plain_set(spark):
    source = random.Random(1)
    changes = [(bytes([source.randrange(40)]) * 32, at, source.random() < 0.6) for at in range(500)]
    live = set()
    for digest, _, added in changes:
        live.add(digest) if added else live.discard(digest)
    table = spark.createDataFrame(pd.DataFrame(changes, columns=["digest", "at", "added"]), "digest binary, at long, added boolean")
    found = copies.live_digests(table.repartition(4)).collect()
    assert len(found) == len(live) and {bytes(r.digest) for r in found} == live


def test_copies_fold_alike_when_the_index_begins_anew():
    """An index that hands on what it holds after three digests, folded again, gives what a plain dictionary gives."""
    draw = random.Random(5)
    digests = [hashlib.sha256(bytes([i])).digest() for i in range(9)]
    rows = [(draw.choice(digests), draw.choice([None, 2**53 + 1, 7, 8]), row, draw.randrange(3), 1) for row in range(200)]
    names = ["digest", "keep_id", "keep_row", "n_chars", "group_size"]
    types = [pa.binary(), *[pa.int64()] * 4]
    batches = [
        pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 20]), types)], names=names) for i in range(0, 200, 20)
    ]
    once = list(copies._folded(iter(batches), 3))
    assert len(once) > 1
    found = {row["digest"]: row for batch in copies._folded(iter(once)) for row in batch.to_pylist()}
    expected = {}
    for digest in digests:
        group = [r for r in rows if r[0] == digest]
        first = min(group, key=lambda r: (-r[3], r[1] is None, r[1] or 0, r[2]))
        expected[digest] = dict(zip(names, (*first[:4], len(group))))
    assert found == expected
