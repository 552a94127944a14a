"""Reasons raw rows are held back from silver: made-up rows and the real builds."""

from __future__ import annotations

import pytest

from mercato.plans import quality
from mercato.plans.tables import Tables
from mercato.sources.raw import EXTRACTS, text_schema

SILVER_OF = {"shop_orders": "orders", "order_items": "order_items", "order_payments": "payments",
             "order_reviews": "reviews", "shop_customers": "customers", "sellers": "sellers",
             "products": "products", "category_names": "translation",
             "geolocation": "geolocation", "marketing_leads": "leads", "closed_deals": "deals"}


class _Made:
    """Raw extracts from given rows; every other extract is empty."""

    def __init__(self, spark, rows):
        self.spark, self.rows = spark, rows

    def raw(self, name):
        return self.spark.createDataFrame(self.rows.get(name, []), text_schema(name))


def _by_table(df):
    return {r.table_name: r for r in df.collect()}


def test_blank_unparsable_and_repeated_keys(spark):
    items = [("o1", "1", "p", "s", None, "1.00", "0"),
             ("o1", " 1 ", "p", "s", None, "2.00", "0"),   # same key once trimmed
             ("o1", "2", "p", "s", None, "1.00", "0"),
             ("  ", "1", "p", "s", None, "1.00", "0"),
             (None, "3", "p", "s", None, "1.00", "0"),
             ("o2", "x", "p", "s", None, "1.00", "0"),     # item number is not an integer
             ("o2", "", "p", "s", None, "1.00", "0")]
    geo = [("1001", "-23.5", "-46.6", "sao paulo", "SP"),
           ("01001", "-23.6", "-46.7", "sao paulo", "SP"),  # pads to the same zip
           ("  ", "0", "0", "x", "SP"),
           ("2002", "-22.9", "-43.2", "rio", "RJ")]
    out = _by_table(quality.silver_drop_reasons(
        _Made(spark, {"order_items": items, "geolocation": geo})))
    assert set(out) == set(SILVER_OF)
    it = out["order_items"]
    assert it.key_columns == "order_id, order_item_id"
    assert (it.bronze_rows, it.invalid_rows, it.duplicate_rows, it.silver_rows) == (7, 4, 1, 2)
    g = out["geolocation"]
    assert (g.bronze_rows, g.invalid_rows, g.duplicate_rows, g.silver_rows) == (4, 1, 1, 2)
    empty = out["sellers"]
    assert (empty.bronze_rows, empty.invalid_rows, empty.duplicate_rows,
            empty.silver_rows) == (0, 0, 0, 0)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_counts_agree_with_the_silver_builds(spark, data_root, folder):
    tables = Tables(spark, f"{data_root}/{folder}")
    out = _by_table(quality.silver_drop_reasons(tables))
    for table, attr in SILVER_OF.items():
        assert table in EXTRACTS
        r = out[table]
        assert r.silver_rows == getattr(tables, attr).count(), table
        assert r.bronze_rows == tables.raw(table).count(), table
        assert r.bronze_rows == r.invalid_rows + r.duplicate_rows + r.silver_rows, table
