"""Corpus operators against brute force, exact round trips and held-out rows, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from planrollup.llm import copies, fingerprints, language, leaks, lengths, packing, page_text, quality, repeats
from planrollup.llm.components import least_reachable
from planrollup.llm.encoding import vocabulary_path
from planrollup.llm.url_rules import Rule, judge_urls

DOCUMENTS = "doc_id long, text string, digest string, slab int"


def invented(seed: int, words: int) -> str:
    """Nonsense made up for the tests."""
    source = random.Random(seed)
    return " ".join("".join(source.choices(["ka", "lo", "mi", "ter", "un", "sa"], k=source.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, shared passages, blank, null and repeated texts; the extra columns clash on purpose."""
    long = invented(1, 300)
    shared = invented(2, 40)
    texts = [long, long, long.replace(" ", "\n"), long + " ka", invented(3, 200) + shared, shared + invented(4, 90)]
    texts += ["", None, "   ", "Ka", "ka", "É ß 日本", invented(5, 5000), "ka " * 400, shared]
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(texts)] + [(None, long, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_context_limits_match_each_document_counted_alone(spark, documents):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    sizes = [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in documents.collect()]
    found = rows_of(lengths.context_limits(lengths.length_histogram(lengths.token_lengths(documents))))
    assert {r["context_limit"] for r in found} == set(sizes)
    for row in found:
        limit = row["context_limit"]
        assert row["documents_whole"] == sum(s <= limit for s in sizes)
        assert row["tokens_kept"] == sum(min(s, limit) for s in sizes)
    assert lengths.context_limits(lengths.length_histogram(lengths.token_lengths(empty(spark)))).count() == 0


def test_packed_pieces_are_whole_and_gapless(spark, documents):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    pieces = packing.token_pieces(documents, context=256)
    ids = {}
    for r in sorted(pieces.collect(), key=lambda r: r.piece):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for r in documents.where("doc_id is not null").collect():
        assert ids[r.doc_id] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
    packed = rows_of(packing.pack_pieces(pieces.drop("ids"), context=256))
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert len(sequences) <= -(-sum(r["length"] for r in packed) // 256) + 2
    assert packing.pack_pieces(packing.token_pieces(empty(spark)).drop("ids")).count() == 0


def test_repeated_passages_match_brute_force(spark, documents):
    texts = sorted((2**63 if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in documents.collect())
    first, expected = {}, {}
    for doc, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc) < doc:
                gone[i : i + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", gone))
        expected[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    found = rows_of(repeats.remove_repeats(documents))
    assert {
        2**63 if r["doc_id"] is None else r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
        for r in found
    } == expected
    assert repeats.remove_repeats(empty(spark)).count() == 0


def test_runs_of_a_crowded_anchor_are_dealt_string_by_string():
    """The same line with another number in each document: one anchor, but no two runs alike."""
    line = "Published in the daily paper of the town on day {0:07d} by the editor {0:07d} of the house"
    slabs = []
    for first in (0, 300):
        texts = [line.format(i * 7919).encode() for i in range(first, first + 300)]
        sizes = np.array([len(t) for t in texts], dtype="<i8").tobytes()
        data = zstandard.ZstdCompressor().compress(b"".join(texts))
        slabs.append(repeats.Slab(np.arange(first, first + 300, dtype="<i8").tobytes(), sizes, data))

    def compared(runs):
        """Bytes to remove from each document, and the most bytes that one anchor or string brings to a task."""
        gone, parts, sizes = set(), {}, {}
        for number, slab in enumerate(slabs):
            shared = {}
            for b in np.unique(slab.bucket(8)).tolist():
                marks = np.unique(slab.short_mark()[slab.bucket(8) == b])
                shared[b] = marks, np.full(len(marks), runs, dtype="<u4")
            sent, cuts = repeats._runs_to_compare(slab, shared, 8)
            found = [(number, cuts)]
            for b, (rows, text) in sent.items():
                parts.setdefault(b, []).append((number, rows.tobytes(), zstandard.ZstdCompressor().compress(text)))
                kinds = {(r["mark"], text_of) for r, text_of in zip(rows, repeats_of(rows, text))}
                for mark, text_of in kinds:
                    sizes[b, mark] = sizes.get((b, mark), 0) + len(text_of)
            gone |= {(n, int(c["place"]), int(c["at"]) + i) for n, x in found for c in x for i in range(c["strings"])}
        for rows in parts.values():
            for n, x in repeats._repeated_runs(pd.DataFrame(rows, columns=["slab", "runs", "bytes"])):
                gone |= {(n, int(c["place"]), int(c["at"]) + i) for c in x for i in range(c["strings"])}
        return gone, max(sizes.values())

    def repeats_of(rows, text):
        ends = np.cumsum(rows["strings"].astype(int) + repeats.LENGTH - 1).tolist()
        return [text[a:b] for a, b in zip([0, *ends], ends)]

    whole, largest = compared(1)
    split, bounded = compared(repeats.MANY_RUNS)
    assert split == whole and whole
    assert bounded <= 2 * repeats.LENGTH < largest


def test_leaks_are_found_with_few_edits_and_not_in_clean_text(spark):
    items = {i: invented(100 + i, 30) for i in range(20)}
    edited = {i: t.replace("ka", "kx", 2) for i, t in items.items()}
    rows = [(i, f"{invented(300 + i, 80)} {t} {invented(400 + i, 50)}") for i, t in edited.items()]
    clean = [(1000 + i, invented(700 + i, 200)) for i in range(20)] + [(2000, None), (2001, "")]
    docs = spark.createDataFrame(rows + clean, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (None, "x"), (99, None), (98, "short")], "item_id long, text string")
    found = rows_of(docs.select("doc_id", F.inline(leaks.leaks_of(docs, benchmark))))
    assert len({r["doc_id"] for r in found}) >= 18
    assert all(r["doc_id"] == r["item_id"] for r in found)


def test_leaks_are_found_whatever_their_case_and_white_space():
    item = "Où est passée l'épée émoussée du général égaré, demanda l'élève étonné à la fée du château enchanté ?"
    index = leaks.ItemIndex([7], [item])
    for copy in (item.upper(), item.replace(" ", "  "), item.replace(" ", "\n\t\u3000"), item.replace(" ", "\xa0")):
        before = "  Été\n\n" + invented(8, 30) + " \n "
        [[found]] = index.leaks([before + copy + "  " + invented(9, 30)])
        assert found == (7, len(before.encode()), len(copy.encode()), 0)


def test_leaks_are_found_in_text_without_spaces():
    source = random.Random(5)

    def characters(many):
        """Nonsense made up for the test."""
        return "".join(chr(source.randint(0x4E00, 0x9FA5)) for _ in range(many))

    items = [characters(40) for _ in range(20)]
    index = leaks.ItemIndex(list(range(20)), items)
    edited = [t[:15] + characters(1) + t[16:] for t in items]
    for copies_of, edits in ((items, {0}), (edited, {1, 2, 3})):
        found = index.leaks([characters(300) + t + characters(300) for t in copies_of])
        assert [[x[0] for x in leaked] for leaked in found] == [[i] for i in range(20)]
        assert {x[3] for leaked in found for x in leaked} <= edits
    glued = "https://example.com/?q=" + invented(6, 30)
    assert [x[0] for x in leaks.ItemIndex([3], [invented(6, 30)]).leaks([glued])[0]] == [3]
    assert leaks.ItemIndex([], []).leaks(["ka"]) == [[]]


def test_grades_of_unseen_documents():
    words = quality.Words()
    texts = [invented(i, 80) + (" vileword" if i % 4 == 0 else " ||| ||| ||| " * 20 if i % 4 == 1 else "") for i in range(800)]
    grades = np.array([0 if i % 4 == 0 else 1 if i % 4 == 1 else 2 for i in range(800)])
    features = [words.features(t) for t in texts]
    model = quality.fit_ordinal(features[:600], grades[:600])
    assert (np.diff(model.thresholds) >= 0).all()
    tails = model.tails(np.array([model.weights[f].sum() for f in features[600:]]))
    assert ((tails >= 0.5).sum(axis=1) == grades[600:]).mean() > 0.95
    assert len(words.features(None)) == len(words.features(""))


def test_copies_and_which_of_them_stays(spark, documents):
    groups = {}
    for r in documents.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append((r.doc_id, len(r.text or "")))
    found = rows_of(copies.copy_groups(documents))
    assert len(found) == documents.count()
    for text, members in groups.items():
        keep = min(members, key=lambda m: (-m[1], m[0] is None, m[0]))[0]
        digest = hashlib.sha256(text.encode()).hexdigest()
        mine = [r for r in found if r["text_sha256"] == digest]
        assert {(r["keep_id"], r["group_size"]) for r in mine} == {(keep, len(members))}
        assert [r["doc_id"] for r in mine if r["kept"]] == [keep]
    assert copies.copy_groups(empty(spark)).count() == 0


def test_pipeline_drops_rows_and_not_ids(spark):
    """Ids repeated over different texts, rows repeated whole and copies without id."""
    one, two, three, four = (invented(20 + i, 120) for i in range(4))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, three), (None, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_duplicates):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, one), (2, two), (3, three), (None, four)], key=str)


def test_cuckoo_index_grows_and_forgets():
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    index = copies.CuckooIndex(buckets=16)
    for key in keys:
        assert index.add(key) == index.add(key)
    assert all(index.remove(k) for k in keys[::2]) and not index.remove(keys[0])
    assert [index.find(k) >= 0 for k in keys] == [i % 2 == 1 for i in range(5000)]


def test_fingerprint_bits_and_groups(spark, documents):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: expected(r.text) for r in documents.collect() if r.doc_id is not None}
    found = {r["doc_id"]: r for r in rows_of(fingerprints.near_duplicates(documents)) if r["doc_id"] is not None}
    assert {i: r["fingerprint"] & (2**64 - 1) for i, r in found.items()} == prints
    for i in prints:
        group, waiting = {i}, [i]
        while waiting:
            at = prints[waiting.pop()]
            near = {j for j, p in prints.items() if (p ^ at).bit_count() <= 3} - group
            group |= near
            waiting += near
        assert found[i]["component_id"] == min(group)
    assert fingerprints.near_duplicates(empty(spark)).count() == 0


def test_golay_keys_join_all_fingerprints_three_bits_apart():
    random_bits = np.random.default_rng(5)
    values = random_bits.integers(-(2**63), 2**63, 300)
    moved = values.copy()
    for row in range(300):
        for bit in random_bits.choice(64, row % 4, replace=False):
            moved[row] ^= np.int64(np.uint64(1 << int(bit)).view(np.int64))
    keys = [{(r, k) for r, k in zip(*map(np.ndarray.tolist, fingerprints.bucket_keys(v)))} for v in (values, moved)]
    assert {r for r, _ in keys[0] & keys[1]} == set(range(300))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (200, 200)]
    found = {r.node: r.component for r in least_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_language_of_unseen_texts():
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"]}
    texts = [(lang, " ".join("".join(random.Random(i).choices(s, k=3)) for _ in range(9))) for i in range(60) for lang, s in syllables.items()]
    network = language.train_network([t for _, t in texts[:80]], [lang for lang, _ in texts[:80]], steps=80)
    found = network.predict([t for _, t in texts[80:]] + [None, "", "12 !"])
    assert [lang for lang, _ in found] == [lang for lang, _ in texts[80:]] + ["und"] * 3
    assert all(0 <= score <= 1 for _, score in found)


def test_url_rules_and_odd_urls(spark):
    rules = [Rule("com", "/", "allow"), Rule("a.com", "/x/", "block"), Rule("w.a.com", "/x/", "allow")]
    urls = {
        "http://a.com/x/1?q": ("a.com", "/x/1", "a.com/x/", "block"),
        "http://W.A.com/x/": ("w.a.com", "/x/", "w.a.com/x/", "allow"),
        "http://ba.com/x/#": ("ba.com", "/x/", "com/", "allow"),
        "http://a.com?x/": ("a.com", "", None, "allow"),
        "a.com/x/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://b.net/x/y": ("b.net", "/x/y", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_article_text_and_shared_template(spark):
    marked = """<html><head><title>T</title></head><body><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div><article>
    <h1>A &amp; B</h1><p><b>one<br>two<script>x="</p>"</script> <p>thr<i>ee</i></p><div class="comments">no</div></article><footer>F"""
    plain = "<body><div>Site name</div><div>Story {0}</div><p>Body {0}</p><div>All rights</div></body>"
    pages = [(1, "http://h.com/a", marked), (2, "http://h.com/b/1", plain.format(1)), (3, "http://h.com/b/2", plain.format(2))]
    pages += [(4, None, None), (5, "x", ""), (6, "http://lone.com/", plain.format(3))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in page_text.main_texts(df).collect()}
    assert found[1] == "A & B\none two\nthree"
    assert {found[2], found[3]} == {"Story 1\nBody 1", "Story 2\nBody 2"}
    assert found[4] == found[5] == ""
    assert found[6].startswith("Site name")


def test_article_text_under_names_that_resemble_furniture():
    page = """<nav>Menu</nav><article><h1>Title</h1><section id="related-work"><h2 id="share-prices">Share prices</h2>
    <p class="social-history" data-id="share">They rose.</p></section><div class="box ad">Buy</div>
    <div class="related-posts">More</div><div id="comments">First!</div><p>End.</p></article><footer>Imprint</footer>"""
    assert page_text.marked_text(page_text.blocks(page)) == (True, ["Title", "Share prices", "They rose.", "End."])


def test_main_text_around_a_nested_article():
    page = "<p>Top</p><main><p>Before.</p><article><p>A teaser.</p></article><p>After.</p></main><p>Bottom</p>"
    assert page_text.marked_text(page_text.blocks(page)) == (True, ["Before.", "A teaser.", "After."])


def test_longest_common_subsequence():
    source = random.Random(4)
    for _ in range(200):
        a, b = ([source.randint(1, 5) for _ in range(source.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
        assert len(page_text.shared_lines(a, b)) == best[-1][-1]


def test_vocabulary_defaults_to_the_named_folder():
    assert vocabulary_path().startswith(os.environ["TOKENIZER_DIR"])
