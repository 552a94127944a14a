"""Each report against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import duckdb
import pytest

from mercato import jobs
from mercato.plans import ( cube, customers, gold, payments,
                           reviews, sellers)
from mercato.plans.silver import SILVER_TABLE_SQL, with_silver_sql
from tests.compare import assert_same_rows

RAW_TABLES = ["shop_orders", "order_items", "order_payments", "order_reviews", "shop_customers",
              "sellers", "products", "category_names", "geolocation", "marketing_leads",
              "closed_deals", "api_payloads"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    """A DuckDB connection with the raw tables of one folder as views."""
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(SILVER_TABLE_SQL))
def test_silver_table_matches_reference_sql(spark, duck, name):
    folder, con = duck
    expected = con.execute(SILVER_TABLE_SQL[name]).fetchall()
    df = jobs._t(spark, folder).silver_tables()[name]
    assert_same_rows([tuple(r) for r in df.collect()], expected)


GOLD_CASES = sorted(attr[:-4].lower() for attr in dir(gold) if attr.endswith("_SQL"))


@pytest.mark.parametrize("name", GOLD_CASES)
def test_gold_table_matches_reference_sql(spark, duck, name):
    folder, con = duck
    expected = con.execute(with_silver_sql(getattr(gold, f"{name.upper()}_SQL"))).fetchall()
    df = getattr(jobs._t(spark, folder), name, None)
    if df is None:
        df = getattr(jobs, name)(spark, folder)
    assert_same_rows([tuple(r) for r in df.collect()], expected)
