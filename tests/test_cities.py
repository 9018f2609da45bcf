"""City spellings against a comparison of all pairs."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest

from conftest import spark_rows
from marketlens import jobs
from marketlens.plans.cities import city_spellings


def plain(city: str) -> str:
    return " ".join("".join(c for c in unicodedata.normalize("NFD", city.lower()) if not unicodedata.combining(c)).split())


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and len(b) - len(a) <= 1 and a[i + (len(a) == len(b)):] == b[i + 1:]


def by_all_pairs(places: list[tuple]) -> set[tuple]:
    rows, forms, zips = Counter((s, c) for s, c, _ in places if c is not None), Counter(), defaultdict(set)
    for state, city, code in places:
        if city is not None:
            forms[state, plain(city)] += 1
            zips[state, plain(city)] |= {code} - {None}
    standard = {f: min((-n, c) for (s, c), n in rows.items() if (s, plain(c)) == f)[1] for f in forms}
    fix = {}
    for f, n in forms.items():
        better = [(-m, g) for g, m in forms.items() if g[0] == f[0] and m >= 10 * n and zips[f] & zips[g] and one_edit(f[1], g[1])]
        if better:
            fix[f] = min(better)[1]
    found = set()
    for (state, city), n in rows.items():
        end = (state, plain(city))
        while end in fix:
            end = fix[end]
        found.add((state, city, n, standard[end]))
    return found


def test_made_up_cities(spark):
    places = [("SP", "São Paulo", 1)] * 120 + [("SP", "sao  paulo ", 1)] * 3 + [("SP", "sao paolo", 1)] * 11 + [("SP", "sao paol", 1), ("SP", "sao pauloo", 2)]
    places += [("RJ", "sao paolo", 1), (None, "Rio", None), (None, "rio", 5), ("SP", None, 1), ("SP", "", 1), ("SP", "a", 1)] + [("SP", "b", 1)] * 10
    found = spark_rows(city_spellings(spark.createDataFrame(places, "state string, city string, zip long")))
    assert set(found) == by_all_pairs(places) and len(found) == len(set(found))
    assert ("SP", "sao paol", 1, "São Paulo") in found  # by way of "sao paolo"


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_tables(spark, data_root, table):
    places = jobs.city_places(spark, f"{data_root}/{table}")
    assert set(spark_rows(jobs.city_spellings(spark, f"{data_root}/{table}"))) == by_all_pairs(spark_rows(places))
