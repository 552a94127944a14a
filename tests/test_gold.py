"""Gold builds against brute-force computations over the silver rows."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd

from mercato import jobs
from mercato.operators.publish import complete_versions, table_path
from mercato.plans import warehouse


def test_dimension_keys_are_ranks(spark, sf001):
    t = jobs._t(spark, sf001)
    for dim, natural, key in [(t.dim_geography, "zip_code_prefix", "geography_key"),
                              (t.dim_product, "product_id", "product_key")]:
        rows = dim.select(natural, key).collect()
        ordered = sorted(r[0] for r in rows)
        assert {r[0]: r[1] for r in rows} == {k: i + 1 for i, k in enumerate(ordered)}


def test_fact_orders_against_brute_force(spark, sf001):
    t = jobs._t(spark, sf001)
    fact = t.fact_orders.toPandas().set_index("order_id")
    items = t.order_items.toPandas()
    pays = t.payments.toPandas()
    revs = t.reviews.toPandas()
    orders = t.orders.toPandas()
    assert len(fact) == len(orders)

    counts = items.groupby("order_id").size()
    price = items.groupby("order_id")["price"].sum()
    for oid, n in counts.items():
        if oid in fact.index:
            assert fact.at[oid, "total_items"] == n
            assert fact.at[oid, "total_product_value"] == price[oid]

    pays = pays.sort_values(["order_id", "payment_value", "payment_sequential"],
                            ascending=[True, False, True])
    main = pays.groupby("order_id").first()
    for oid, row in main.iterrows():
        if oid in fact.index:
            assert fact.at[oid, "payment_type"] == row.payment_type

    revs = revs.assign(undated=revs.review_creation_date.isna())
    revs = revs.sort_values(["order_id", "undated", "review_creation_date", "review_id"],
                            ascending=[True, False, False, False])
    latest = revs.groupby("order_id").head(1).set_index("order_id")
    for oid, row in latest.iterrows():
        if oid in fact.index:
            got, want = fact.at[oid, "review_score"], row.review_score
            assert (pd.isna(got) and pd.isna(want)) or got == want, oid

    no_lines = fact[~fact.index.isin(counts.index)]
    assert (no_lines.total_items == 0).all()
    assert (no_lines.total_order_value == Decimal("0.00")).all()
    assert set(fact.is_late.unique()) <= {True, False}


def test_warehouse_build_twice_gives_same_tables(spark, sf001, tmp_path):
    root = str(tmp_path / "wh")
    first = {(r.layer, r.table_name): r.row_count
             for r in warehouse.warehouse_full_refresh(spark, sf001, root).collect()}
    keys_1 = {r.order_id: r.order_key for r in
              spark.read.parquet(_latest(spark, root, "fact_orders")).collect()}
    second = {(r.layer, r.table_name): r.row_count
              for r in warehouse.warehouse_full_refresh(spark, sf001, root).collect()}
    keys_2 = {r.order_id: r.order_key for r in
              spark.read.parquet(_latest(spark, root, "fact_orders")).collect()}
    assert first == second and keys_1 == keys_2
    assert ("gold", "bridge_marketing_funnel") in first
    assert first[("bronze", "shop_orders")] == spark.read.parquet(
        f"{sf001}/shop_orders.parquet").count()
    # A weather chunk is missing from the landed responses: the first build writes what
    # arrived, the second keeps it.
    assert first[("silver", "silver_weather")] > 0
    assert len(complete_versions(spark, table_path(root, "silver", "silver_weather"))) == 1


def _latest(spark, root, name):
    path = table_path(root, "gold", name)
    return f"{path}/{complete_versions(spark, path)[-1]}"
