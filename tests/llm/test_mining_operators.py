"""Negatives, line removal and collocations against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from planrollup.llm import lines, negatives, phrases
from tests.llm.test_corpus_operators import invented, rows_of


def negatives_by_brute_force(rows, every, most_positives, most_negatives):
    usable = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in vector])
        for i, vector, label in rows
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = set()
    for n, (anchor, label, vector) in enumerate(usable):
        if anchor % every:
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, l) for m, (i, l, v) in enumerate(usable) if m != n]
        alike = sorted((s, i) for s, i, l in scored if l == label)[:most_positives]
        for score, positive in alike:
            band = sorted((s, i) for s, i, l in scored if l != label and 30 * -score <= -100 * s <= 90 * -score)
            for rank, (other, negative) in enumerate(band[:most_negatives], 1):
                found.add((anchor, positive, rank, negative, -score, -other))
    return found


@pytest.mark.parametrize("size", [5, 64, 130])
def test_hard_negatives_match_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", 64)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 7)
    source = np.random.default_rng(size)
    centres = source.standard_normal((3, size))
    rows = []
    for i in range(400):
        vector = centres[i % 3] + source.standard_normal(size)
        rows.append((i, (vector / np.linalg.norm(vector)).tolist(), i % 3 if i % 11 else (i + 1) % 3))
    rows[20] = (20, rows[10][1], 1)
    rows[30] = (30, rows[10][1], 1)
    rows += [(400, None, 1), (401, [None] * size, 1), (402, [float("nan")] * size, 1), (403, [float("inf")] * size, 1)]
    rows += [(404, rows[1][1], None), (None, rows[1][1], 1), (410, [0.0] * size, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = rows_of(negatives.hard_negatives(table, every=10))
    assert len(found) == len({tuple(r.values()) for r in found})
    assert {tuple(r.values()) for r in found} == negatives_by_brute_force(rows, 10, 5, 10)
    assert negatives.hard_negatives(table.limit(0)).count() == 0


def test_score_intervals_hold_and_are_narrow():
    source = np.random.default_rng(5)
    vectors = np.floor(256 * source.standard_normal((500, 128)) / math.sqrt(128))
    score, apart = negatives.Codes.of(vectors).estimates(vectors[0].astype(np.int64), np.arange(500))
    exact = vectors @ vectors[0]
    assert (np.abs(score - exact) <= apart).all()
    assert np.median(apart) < 0.25 * np.linalg.norm(vectors[0]) ** 2


def lines_by_brute_force(rows, least):
    white = " \t\n\x0b\x0c\r"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    last = 2**63 - 1
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            key = line.strip(white).translate(lower)
            first[key] = min(first.get(key, last), last if doc is None else doc)
    out = []
    for doc, text in rows:
        every = (text or "").split("\n")
        keys = [line.strip(white).translate(lower) for line in every]
        left = [line for line, key in zip(every, keys) if len(key) < least or first[key] >= (last if doc is None else doc)]
        out.append((str(doc), len(every), len(every) - len(left), "\n".join(left)))
    return sorted(out)


def test_repeated_lines_match_brute_force(spark):
    source = random.Random(3)
    known = [invented(seed, 4) for seed in range(30)] + ["short", "", "  ", "ÉCOLE ÀÈÌ ÒÙ 日本", "école àèì òù 日本", "{", "a\rb a\rb a\rb"]
    shown = [lambda x: x, str.upper, lambda x: f" \t{x}\r", lambda x: f" {x}", lambda x: x.capitalize()]
    rows = [(i * 5, "\n".join(source.choice(shown)(source.choice(known)) for _ in range(source.randint(1, 12)))) for i in range(80)]
    rows += [(1, None), (2, ""), (3, "\n\n"), (4, known[0] + "\n" + known[0]), (None, known[0] + "\n" + known[1]), (None, "only here, without id")]
    rows += [(5, known[2] + "\nanother text"), (5, known[2]), (5, known[2]), (401, "\n".join([known[3]] * 3000)), (402, known[3])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, keep string, lines int").repartition(5)
    found = lines.drop_repeated_lines(table).collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.kept) for r in found) == lines_by_brute_force(rows, 10)
    assert lines.drop_repeated_lines(table.limit(0)).count() == 0


def test_line_bitmaps_hold_stretches_of_kept_lines(spark):
    rows = [(1, "a line of text\nanother line here"), (2, "own words here\nA LINE OF TEXT\n another line here\nx\ny")]
    found = rows_of(lines.keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(r["_doc"], [tuple(s) for s in r["keep"]]) for r in found] == [(2, [(0, 1), (3, 2)])]


def collocations_by_brute_force(rows, top, least):
    import re

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    out = {}
    for (lang, words), a in frequent.items():
        absorbed = any(
            l == lang and len(w) > len(words) and 100 * b >= 80 * a and any(w[i : i + len(words)] == words for i in range(len(w)))
            for (l, w), b in frequent.items()
        )
        if not absorbed:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for l, r, k in cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    }


@pytest.mark.parametrize(("top", "slab"), [(1000, 8_000_000), (7, 3000)])
def test_collocations_match_brute_force(spark, top, slab, monkeypatch):
    monkeypatch.setattr(phrases, "SLAB_BYTES", slab)
    source = random.Random(9)
    fixed = ["New York city hall", "ad hoc", "l'état c'est moi", "ÉCOLE normale", "tic tic tic"]
    rows = []
    for i in range(120):
        parts = [source.choice(fixed) if source.random() < 0.3 else invented(source.randint(0, 60), source.randint(1, 5)) for _ in range(60)]
        rows.append(("".join(p + source.choice([" ", " ", "\t", ", ", ".", "\n", " "]) for p in parts), ["en", "fr", None, "und"][i % 4]))
    rows += [(None, "en"), ("", "en"), (" .,", "de"), (rows[0][0], rows[0][1]), ("lone", "it"), ("x" * 5000 + " tic", "en")]
    table = spark.createDataFrame([(*r, 1, "z") for r in rows], "text string, lang string, rank int, word string").repartition(3)
    found = {tuple(r.values()) for r in rows_of(phrases.collocations(table, top=top, least=10))}
    assert found == collocations_by_brute_force(rows, top, 10)
    assert phrases.collocations(table.limit(0), top=top).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 9 * 10**18
    table = spark.createDataFrame([([1], big), ([2], big), ([1, 2], big - 1)], "ids array<long>, a long")
    row = phrases._weakest_cuts(table).first()
    assert (row.score, row.l, row.r) == (2000000 * (big - 1) // (2 * big), big, big)
