"""Versions of stored marts: interrupted runs, returning to an earlier version, and updates by delivery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.plans import intermediate, update, versions
from marketlens.plans.marts import MART_NAMES
from marketlens.plans.model import MarketModel
from marketlens.sources.raw import RawTables

BY_ORDER = ("shop_orders", "shop_order_items", "shop_order_payments", "shop_order_reviews")


class Stopped(Exception):
    """Stands for a run that is killed."""


def contents(spark, location: str, version: int | None = None) -> dict[str, tuple]:
    return {name: tuple(sorted(map(str, df.collect()))) for name, df in versions.read_version(spark, location, version).items()}


def listed(spark, location: str) -> set[tuple]:
    return {(r["version"], r["current"]) for r in versions.list_versions(spark, location).collect()}


def test_an_update_stopped_at_any_step_leaves_the_earlier_version(spark, sf001, tmp_path, monkeypatch):
    location, raw = str(tmp_path), RawTables.from_folder(spark, sf001)
    half = F.crc32("order_id") % 2 == 0
    first = RawTables({name: raw[name] for name in raw} | {name: raw[name].filter(half) for name in BY_ORDER})
    second = {name: raw[name].filter(~half) for name in BY_ORDER}
    with pytest.raises(LookupError):
        versions.read_version(spark, location)
    update.start_marts(spark, first, location)
    before, steps = contents(spark, location), 0
    while True:
        with monkeypatch.context() as patch:
            left = steps
            for name in ("write_tables", "enter"):
                def step(*args, run=getattr(versions, name)):
                    nonlocal left
                    if not left:
                        raise Stopped
                    left -= 1
                    return run(*args)

                patch.setattr(versions, name, step)
            try:
                update.update_marts(spark, second, location)
                break
            except Stopped:
                steps += 1
        assert listed(spark, location) == {(1, True)} and contents(spark, location) == before
    assert steps == 5 and listed(spark, location) == {(1, False), (2, True)}
    marts, whole = versions.read_version(spark, location), MarketModel(raw)
    for name in MART_NAMES:
        same = update.changed_rows(name, marts[name], whole.get(name)).first()
        assert (same["rows_removed"], same["rows_added"]) == (0, 0), name

    after = contents(spark, location)
    versions.return_to(spark, location, 1)
    assert listed(spark, location) == {(1, True), (2, False)} and contents(spark, location) == before
    assert marts["fact_sales"].count() == len(after["fact_sales"])  # opened before the return, and still whole
    versions.return_to(spark, location, 2)
    assert contents(spark, location) == after == contents(spark, location, 2)


def test_a_version_needs_all_marts(spark, tmp_path):
    with pytest.raises(ValueError, match="dim_date"):
        versions.store_version(spark, str(tmp_path), {name: ("", 0) for name in MART_NAMES if name != "dim_date"})
    assert versions.list_versions(spark, str(tmp_path)).count() == 0


def test_comparing_tables_sends_digests_and_not_whole_rows(spark, capsys):
    kind = "name string, value double, note string"
    before = spark.createDataFrame([("a", 1.0, None), ("a", 1.0, None), ("b", None, "x"), (None, 2.0, "x")], kind)
    after = spark.createDataFrame([("a", 1.0000000001, None), ("b", None, "x"), (None, 2.0, "x"), ("x", 2.0, None), ("b", 3.0, "x")], kind)
    changes = update.changed_rows("t", before, after)
    assert tuple(changes.first()) == ("t", 4, 5, 1, 2)
    capsys.readouterr()
    changes.explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert dealt and not any("name" in line or "note" in line for line in dealt)


def test_a_first_delivery_picks_the_newest_reviews_once(spark, sf001, tmp_path, monkeypatch):
    raw = RawTables.from_folder(spark, sf001)
    expected = MarketModel(raw).dim_order
    monkeypatch.delattr(intermediate, "order_review_latest")
    update.start_marts(spark, raw, str(tmp_path))
    same = update.changed_rows("dim_order", versions.read_version(spark, str(tmp_path))["dim_order"], expected).first()
    assert (same["rows_removed"], same["rows_added"]) == (0, 0)
