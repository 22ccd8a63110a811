"""Price and date parsing against plain-Python versions of the same rules,
on many generated strings (made up for the test)."""

from __future__ import annotations

import datetime as dt
import math
import random
import re


from domusflow.functions import listing as L

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
LAYOUTS = [
    (re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"), (1, 2, 3)),
    (re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"), (3, 2, 1)),
    (re.compile(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})"), (3, 2, 1)),
    (re.compile(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})"), (3, 2, 1)),
]


def python_price(text):
    if text is None:
        return None
    t = text.replace(" EUR", "").strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def python_date(text):
    if text is None:
        return None
    for pattern, (y, m, d) in LAYOUTS:
        match = pattern.fullmatch(text)
        if match:
            try:
                return dt.date(int(match.group(y)), int(match.group(m)), int(match.group(d)))
            except ValueError:
                continue
    return None


def _random_prices(rnd, n):
    pieces = ["1", "23", "450", "0", ".", "e", "E", "+", "-", " ", " EUR", "eur", ",", "d",
              "NaN", "9" * 400, "€"]
    return [None] + ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 6)))
                     for _ in range(n)]


def _random_dates(rnd, n):
    out = [None, "", "not a date"]
    for _ in range(n):
        y = rnd.choice(["2023", "1999", "23", "20231", "0000"])
        m = rnd.choice(["1", "01", "12", "13", "0", "002"])
        d = rnd.choice(["1", "09", "29", "30", "31", "32"])
        sep = rnd.choice(["-", "/", ".", " "])
        order = rnd.choice(["ymd", "dmy", "mdy"])
        parts = {"ymd": (y, m, d), "dmy": (d, m, y), "mdy": (m, d, y)}[order]
        text = sep.join(parts)
        if rnd.random() < 0.1:
            text = " " + text
        out.append(text)
    return out


def test_price_parser_matches_python(spark):
    values = _random_prices(random.Random(7), 3000)
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(L.parse_price("x")).collect()]
    for text, value in zip(values, got):
        assert value == python_price(text), text


def test_date_parser_matches_python(spark):
    values = _random_dates(random.Random(11), 3000)
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(L.parse_listing_date("x")).collect()]
    for text, value in zip(values, got):
        assert value == python_date(text), text
