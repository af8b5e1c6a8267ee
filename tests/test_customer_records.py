"""Matched persons and customer histories against plain loops over small tables."""

from __future__ import annotations

import datetime as dt
import random

from comparing import norm_rows
from pyspark.sql import functions as F
from stratum.operators.similar_names import similar_pairs
from stratum.plans import customer_records as r
from stratum.plans import queries as q
from stratum.sources.feeds import read_feed
from stratum.sources.schemas import FEEDS


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def grouped(nodes, links):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_similar_pairs_are_all_pairs(spark):
    rng = random.Random(4)
    names = ["", "a", "ab", "aba", "é", "aé"] + ["".join(rng.choices("abé", k=rng.randint(2, 9))) for _ in range(250)]
    names = sorted(set(names))
    rows = [(i, name, i % 2) for i, name in enumerate(names)] + [(9000, None, 1), (9001, "ab", None)]
    found = similar_pairs(spark.createDataFrame(rows, "id long, name string, grp int"), "id", "name", "grp")
    expected = {
        (i, j) for i, a in enumerate(names) for j, b in enumerate(names) if i < j and i % 2 == j % 2 and edits(a, b) <= 2
    }
    pairs = [tuple(sorted(p)) for p in found.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_persons(spark):
    """Made-up people: chains over names and over birth dates, and records that match none."""
    day, other = dt.date(1980, 1, 2), dt.date(1990, 5, 5)
    rows = [
        ("10", "Ann", "Lee", day), ("9", "ann", "Leer", day), ("11", "Anne", "Leers", day), ("12", "Anne", "Leersen", day),
        ("20", "Bob", "Ray", day), ("20", "Bob", "Ray", other), ("21", "Rob", "Ray", other), ("22", "Bob", "Ray", day),
        ("30", "Ann", "Lee", other), ("31", "Ann", "Lee", None), ("32", None, "Lee", day), ("33", "Ann", None, day),
        ("40", "José", "Ruiz", day), ("41", "Jose", "Ruis", day), ("42", "Josa", "Ruisa", day),
    ]
    records = spark.createDataFrame(rows, "record_id string, first_name string, last_name string, birth_date date")
    ids = sorted({x[0] for x in rows})
    links = [
        (a, b) for a, f, l, d in rows for b, f2, l2, d2 in rows
        if d and d == d2 and None not in (f, l, f2, l2) and edits(f"{f} {l}".lower(), f"{f2} {l2}".lower()) <= 2
    ]
    found = dict(map(tuple, r.matched_persons(records).collect()))
    assert found == grouped(ids, links) and found["12"] == "10" and found["22"] == found["21"] == "20"
    assert r.matched_persons(records.limit(0)).count() == 0


def test_persons_among_customers(spark, odd_dir):
    records = r.customer_records(q.silver_customers(spark, odd_dir), q.silver_demographics(spark, odd_dir))
    rows = records.where("birth_date is not null and first_name is not null and last_name is not null").collect()
    by_day = {}
    for x in rows:
        by_day.setdefault(x.birth_date, []).append((x.record_id, f"{x.first_name} {x.last_name}".lower()))
    links = [(a, b) for same in by_day.values() for a, x in same for b, y in same if a < b and edits(x, y) <= 2]
    ids = [x.record_id for x in records.select("record_id").distinct().collect()]
    assert dict(map(tuple, r.matched_persons(records).collect())) == grouped(ids, links)


def test_history(spark, odd_dir):
    """Ranges follow each other without gaps, and the last one is the silver customer."""
    delivered = read_feed(spark, odd_dir, "crm_cust_info")
    history = r.customer_history(delivered.unionByName(delivered)).collect()
    assert norm_rows(history) == norm_rows(r.customer_history(delivered).collect())
    by_customer = {}
    for x in history:
        by_customer.setdefault(x.customer_id, []).append(x)
    current = {x.cst_id: x for x in q.silver_customers(spark, odd_dir).collect()}
    assert by_customer.keys() == current.keys()
    for customer, ranges in by_customer.items():
        ranges.sort(key=lambda x: x.valid_from or dt.date.min)
        for a, b in zip(ranges, ranges[1:]):
            assert a.valid_to == b.valid_from - dt.timedelta(1) and a[1:5] != b[1:5]
        c = current[customer]
        assert ranges[-1].valid_to is None
        assert tuple(ranges[-1][1:5]) == (c.cst_firstname, c.cst_lastname, c.cst_marital_status, c.cst_gndr)


def test_history_of_made_up_rows(spark):
    d = [dt.date(2020, 1, n) for n in range(1, 9)]
    rows = [
        (1, "k", " Ann", "Lee", "S", "F", d[2]), (1, "k", "Ann", "Lee", "s ", "F", None), (1, "k", "Ann", "Lee", "M", "F", d[4]),
        (1, "k", "Ann", "Lee", "M", "F", d[5]), (1, "k", "Ann", "Lee", "S", "F", d[7]), (1, "z", "Zoe", "Lee", "S", "F", d[7]),
        (2, "k", None, None, None, None, None), (None, "k", "A", "B", "S", "F", d[0]),
    ]
    frame = spark.createDataFrame(rows, FEEDS["crm_cust_info"])
    found = r.customer_history(frame).orderBy("customer_id", F.asc_nulls_first("valid_from")).collect()
    assert [tuple(x) for x in found] == [
        (1, "Ann", "Lee", "Single", "Female", None, dt.date(2020, 1, 4)),
        (1, "Ann", "Lee", "Married", "Female", d[4], dt.date(2020, 1, 7)),
        (1, "Ann", "Lee", "Single", "Female", d[7], None),
        (2, None, None, "N/A", "N/A", None, None),
    ]
