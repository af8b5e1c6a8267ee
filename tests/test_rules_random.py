"""Column rules against a direct Python statement of each rule, on random inputs.

All inputs are generated here (made up for the tests): digit strings, near-dates,
padded and CR-suffixed codes, key variants and measure triples.
"""

from __future__ import annotations

import datetime as dt
import random

from comparing import rows_of
from stratum.functions.dates import compact_date, whole_number
from stratum.functions.measures import repaired_price, repaired_sales
from stratum.functions.text import decode_synonyms, match_key, strip_key_prefix
from stratum.plans import silver

RNG = random.Random(20270110)


def _compact_expected(s):
    if s is None or len(s) != 8 or not all("0" <= ch <= "9" for ch in s):
        return None
    try:
        d = dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None
    return d if d.year >= 1753 else None


def _random_date_text():
    choice = RNG.random()
    if choice < 0.5:
        return f"{RNG.randrange(1600, 2100):04d}{RNG.randrange(0, 14):02d}{RNG.randrange(0, 33):02d}"
    if choice < 0.7:
        return "".join(RNG.choice("0123456789") for _ in range(RNG.randrange(0, 11)))
    if choice < 0.9:
        return RNG.choice(["2023-01-05", " 20230105", "20230105 ", "2023010a", "+2023010", "", "\r"])
    return None


def test_compact_date_matches_python(spark):
    values = [_random_date_text() for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in rows_of(df.select(compact_date("s")))]
    assert got == [_compact_expected(v) for v in values]


def _whole_expected(s):
    if s is None:
        return None
    t = s.strip(" ")
    body = t[1:] if t[:1] in "+-" and t else t
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    n = int(t)
    return n if -(2**63) <= n < 2**63 else None


def test_whole_number_matches_python(spark):
    pool = ["x", "", " ", "+", "-", "1.5", "12\r", "\t7", "9" * 19, "9" * 20, "-" + "9" * 18]
    values = []
    for _ in range(3000):
        if RNG.random() < 0.6:
            digits = "".join(RNG.choice("0123456789") for _ in range(RNG.randrange(1, 12)))
            values.append(RNG.choice(["", " ", "  "]) + RNG.choice(["", "+", "-"]) + digits + RNG.choice(["", " "]))
        else:
            values.append(RNG.choice(pool + [None]))
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in rows_of(df.select(whole_number("s")))]
    assert got == [_whole_expected(v) for v in values]


def _gender_expected(g):
    if g is None:
        return "N/A"
    norm = g.strip(" ").replace("\r", "").rstrip(" ").upper()
    if norm in ("F", "FEMALE"):
        return "Female"
    if norm in ("M", "MALE"):
        return "Male"
    return "N/A"


def test_gender_synonyms_match_python(spark):
    words = ["f", "F", "female", "Female", "m", "M", "male", "MALE", "x", "", "unknown", "fe male"]
    values = [
        RNG.choice(["", " ", "  "]) + RNG.choice(words) + RNG.choice(["", " ", "\r", " \r", "\r\r", "\t"])
        for _ in range(2000)
    ] + [None]
    df = spark.createDataFrame([(v,) for v in values], "g string")
    got = [r[0] for r in rows_of(df.select(decode_synonyms("g", silver.ERP_GENDER)))]
    assert got == [_gender_expected(v) for v in values]


def test_key_rules_match_python(spark):
    values = [
        RNG.choice(["", "NAS", "nas", "NaS", "xNAS", "N-AS"]) + "CU" + str(RNG.randrange(10**6)) + RNG.choice(["", " ", "  "])
        for _ in range(2000)
    ]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = rows_of(df.select(strip_key_prefix("c"), match_key("c")))
    want = [((v[3:] if "NAS" in v.upper() else v), v.rstrip(" ").upper()) for v in values]
    assert got == want


def _repair_expected(s, q, p):
    expected = None if q is None or p is None else q * abs(p)
    bad_sales = s is None or s <= 0 or (expected is not None and s != expected)
    new_sales = expected if bad_sales else s
    if p is None or p <= 0:
        if s is None or q is None or q == 0:
            new_price = None
        else:
            new_price = int(s / q)  # truncates toward zero
    else:
        new_price = p
    return new_sales, new_price


def test_measure_repair_matches_python(spark):
    def val():
        return RNG.choice([None, 0, RNG.randrange(-50, 50), RNG.randrange(1, 5000)])

    values = [(val(), val(), val()) for _ in range(3000)]
    df = spark.createDataFrame(values, "s int, q int, p int")
    got = rows_of(df.select(repaired_sales("s", "q", "p"), repaired_price("s", "q", "p")))
    assert got == [_repair_expected(*v) for v in values]
