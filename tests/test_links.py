"""Column links against a comparison of all pairs of columns."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import duck_connect, duck_rows, spark_rows
from marketlens import jobs
from marketlens.sources.schemas import RAW_TABLES


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_links_equal_a_comparison_of_all_pairs(spark, data_root, table):
    con, columns = duck_connect(f"{data_root}/{table}"), {}
    for name in RAW_TABLES:
        for column, kind, *_ in duck_rows(con, f"DESCRIBE {name}"):
            if kind in ("VARCHAR", "BIGINT", "INTEGER"):
                values = Counter(v for (v,) in duck_rows(con, f'SELECT "{column}" FROM {name}') if v is not None)
                columns[name, column] = kind == "VARCHAR", values
    expected = set()
    for child, (text, values) in columns.items():
        for parent, (other, held) in columns.items():
            matched = [v for v in values if v in held]
            if text == other and child[0] != parent[0] and values and len(matched) >= 0.8 * len(values):
                orphans = sum(values.values()) - sum(values[v] for v in matched)
                expected.add((*child, *parent, len(values), len(matched), orphans, max(held.values()) == 1))
    found = spark_rows(jobs.discover_column_links(spark, f"{data_root}/{table}"))
    assert set(found) == expected and len(found) == len(expected)
    assert ("shop_order_items", "product_id", "shop_products", "product_id") in {f[:4] for f in found}
