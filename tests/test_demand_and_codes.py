"""Code suggestions, level shifts, active articles and edited fields against brute force, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from planrollup.operators import active, baskets, shifts, suggestions
from planrollup.schema import PLAN_EDITS_SCHEMA
from tests.test_alerts_and_drift import _plan


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_codes_match_all_pairs(spark):
    source = random.Random(4)
    codes = ["".join(source.choices("AB1", k=source.randint(1, 7))) for _ in range(60)] + ["ab1 ", "KRS-0001234", "😀A1"]
    typed = ["".join(source.choices("AB12", k=source.randint(1, 9))) for _ in range(150)] + ["KSR-0001234", "KRS-01234", "К RS-0001234", "x" * 3000, "😀"]
    catalog = spark.createDataFrame([(c, "toys") for c in dict.fromkeys(codes)], "sku string, category string")
    plan = _plan(spark, [{"sku": sku} for sku in [*typed, None, "  ", typed[0]]])
    edits = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "anna", typed[1], None, None, "stock", "1")], PLAN_EDITS_SCHEMA)

    def folded(sku):
        return sku.strip().upper().replace("К", "K")

    expected = set()
    used = [folded(sku) for sku in [*typed, typed[0], typed[1]]]
    for article in set(used) - {folded(c) for c in codes}:
        by_distance = sorted((distance(article, folded(c)), c) for c in set(codes) if abs(len(folded(c)) - len(article)) <= 2)
        near = [(d, c) for d, c in by_distance if d <= 2 and d == by_distance[0][0]] or [(None, None)]
        expected |= {(article, c, d, used.count(article)) for d, c in near}
    found = suggestions.catalog_code_suggestions(plan, edits, catalog).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def every_cutting(n, least):
    yield [0]
    for first in range(least, n - least + 1):
        for rest in every_cutting(n - first, least):
            yield [0, *[first + r for r in rest]]


def test_cheapest_cuts_match_every_possible_cutting():
    source = np.random.default_rng(2)
    for _ in range(60):
        units = source.integers(0, 4, size=source.integers(1, 15)).astype(float)
        penalty = float(source.integers(0, 4))

        def cost(cuts):
            parts = np.split(units, cuts[1:])
            return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), 9), len(parts), cuts

        assert shifts.cheapest_cuts(units, penalty, least=3) == (min(map(cost, every_cutting(len(units), 3)))[2] if len(units) >= 6 else [0])


def test_planted_level_shifts_are_found_and_noise_gives_none(spark):
    source = np.random.default_rng(8)
    levels = {"steady": [(200, 50)], "rising": [(90, 20), (110, 60)], "peak": [(60, 30), (40, 90), (100, 30)], "flat": [(50, 7)], "new": [(5, 1)]}
    rows = []
    for sku, parts in levels.items():
        means = np.repeat([m for _, m in parts], [n for n, _ in parts])
        for day, mean in enumerate(means):
            units = int(mean if sku == "flat" else source.normal(mean, 5))
            rows.append({"sku": sku, "date_text": (dt.date(2025, 1, 1) + dt.timedelta(days=day)).strftime("%d.%m.%Y"), "sales_units": units})
    found = {}
    for r in shifts.demand_level_shifts(_plan(spark, rows), 2025).orderBy("sku", "segment").collect():
        found.setdefault(r.sku, []).append(r)
    assert {sku: len(parts) for sku, parts in found.items()} == {sku: len(parts) for sku, parts in levels.items()}
    for sku, parts in levels.items():
        for (days, mean), row in zip(parts, found[sku]):
            assert abs(row.days - days) <= 3 and abs(row.mean_units - mean) < 4
    assert found["rising"][0]["shift"] is None and abs(found["rising"][1]["shift"] - 40) < 5


def test_active_articles_count_each_article_once_per_range(spark):
    source = random.Random(6)
    first, last = dt.date(2025, 3, 1), dt.date(2025, 3, 12)
    sold = {(f"s{source.randint(0, 9)}", first + dt.timedelta(days=source.randint(-3, 13))) for _ in range(45)}
    rows = [{"sku": s, "date_text": d.strftime("%d.%m.%Y"), "revenue_fact": Decimal(1)} for s, d in sold] * 2
    rows += [{"sku": "idle", "date_text": "05.03.2025", "revenue_fact": Decimal(0)}, {"sku": None, "date_text": "05.03.2025", "revenue_fact": Decimal(1)}]
    ranges = active.active_articles_by_range(spark, active.daily_activity(_plan(spark, rows), 2025), first, last).collect()
    assert len(ranges) == 78
    for r in ranges:
        assert r.articles == len({s for s, d in sold if r.first_day <= d <= r.last_day})


@pytest.mark.parametrize("months", [0, 40])
def test_frequent_field_sets_match_brute_force(spark, months):
    source = random.Random(7)
    fields = ["stock", " Stock", "ads_plan", "ads_fact", "unit_cost", "buyout_pct"]
    rows, groups = [], {}
    for i in range(months * 4):
        sku, month, field = f"s{i % 7}", 1 + source.randint(0, months) % 12, source.choice(fields)
        rows.append((i, dt.datetime(2025, month, 28, 23, 59), "anna", sku, None, None, field, "1"))
        groups.setdefault((sku, month), set()).add(field.strip().lower())
    rows += [(999, dt.datetime(2025, 1, 1), "anna", None, None, None, "stock", "1")]
    found = {r.fields: (r["size"], r.baskets, round(r.share, 9), round(r.lift, 9)) for r in baskets.fields_edited_together(spark.createDataFrame(rows, PLAN_EDITS_SCHEMA)).collect()}
    total, expected = len(groups), {}

    def count(chosen):
        return sum(set(chosen) <= basket for basket in groups.values())

    for size in range(2, 6):
        for chosen in itertools.combinations(sorted({f.strip().lower() for f in fields}), size):
            if count(chosen) * 20 >= total and count(chosen):
                chance = np.prod([count([f]) / total for f in chosen])
                expected[",".join(chosen)] = (size, count(chosen), round(count(chosen) / total, 9), round(count(chosen) / total / chance, 9))
    assert found == expected
