"""As-of search, staying curves and item levels on rows made up for the tests."""

from __future__ import annotations

import bisect
import random

import numpy as np
import pytest

from cohortlab.operators.levels import item_levels
from cohortlab.operators.sequence import as_of
from cohortlab.plans.status import stay_curve


def test_as_of_equals_a_search_per_key(spark):
    """Key 0 has a third of all rows; some keys are in one table only, some are null."""
    rng = random.Random(4)
    keys = [0] * 20 + [*range(1, 40)] + [None]
    known = {(rng.choice(keys[:-1]), rng.randrange(0, 3000, 2)) for _ in range(900)}
    asked = [(i, rng.choice(keys), rng.choice([None, *range(-5, 3005)])) for i in range(3000)]
    left = spark.createDataFrame(asked, "id int, k int, at int")
    right = spark.createDataFrame([(k, t, f"{k}/{t}") for k, t in known if k != 7], "k int, t int, name string")
    times = {k: sorted(t for j, t in known if j == k and k != 7) for k in keys}
    want = {}
    for i, k, at in asked:
        place = bisect.bisect_right(times[k], at) if k is not None and at is not None else 0
        want[i] = f"{k}/{times[k][place - 1]}" if place else None
    for partitions in (1, 7):
        found = as_of(left, right, "k", "at", "t", partitions)
        assert found.columns == ["id", "k", "at", "_known"]
        assert {r.id: r._known and r._known.name for r in found.collect()} == want
    assert as_of(left.where("false"), right, "k", "at", "t").count() == 0
    assert {r._known for r in as_of(left, right.where("false"), "k", "at", "t").collect()} == {None}


def test_staying_curve_by_hand(spark):
    """Ten students: two leave in month 3, one is last seen then, one leaves in month 12."""
    rows = [("P", 3, True), ("P", 3, True), ("P", 3, False), ("P", 12, True), *[("P", 30, False)] * 6, ("Q", 11, True), ("R", 24, False)]
    got = {(r.p, r.anos): tuple(r)[2:] for r in stay_curve(spark.createDataFrame(rows, "p string, meses int, left boolean"), "p").collect()}
    assert got == {
        ("P", 1): (7, 2, pytest.approx(0.8)),
        ("P", 2): (6, 3, pytest.approx(0.8 * 6 / 7)),
        ("R", 1): (1, 0, 1.0),
        ("R", 2): (1, 0, 1.0),
    }


def test_levels_of_items_taken_by_people_of_different_strength(spark):
    """The easy item is taken by weak people and the hard one by strong people."""
    rng = random.Random(9)
    level = {"easy": 8.0, "hard": 5.0, "all": 6.0, "too": 7.0}
    rows = []
    for person in range(300):
        strength = 1.5 if person % 2 else -1.5
        for item in ("hard" if person % 2 else "easy", "all", "too") * 8:
            rows.append((person, item, level[item] + strength + rng.gauss(0, 0.1)))
    frame = spark.createDataFrame(rows, "person int, item string, mark double")
    got = {r.item: r.level for r in item_levels(frame, "item", "person", "mark").collect()}
    means = {i: np.mean([v for _, j, v in rows if j == i]) for i in level}
    assert means["hard"] > 6.4 and means["easy"] < 6.6
    assert all(abs(got[i] - level[i]) < 0.1 for i in level)

    shifted = item_levels(frame.selectExpr("person", "item", "mark + 3 as mark"), "item", "person", "mark")
    assert all(r.level == pytest.approx(got[r.item] + 3, abs=1e-4) for r in shifted.collect())
    assert item_levels(frame.where("false"), "item", "person", "mark").count() == 0
