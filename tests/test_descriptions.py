"""The data catalog, and descriptions that stay with written tables."""

from __future__ import annotations

from mercato import jobs
from mercato.operators.publish import read_table
from mercato.plans.descriptions import GOLD


def test_catalog_counts_what_the_tables_hold(spark, sf0001):
    rows = jobs.data_catalog(spark, sf0001).collect()
    assert len({(r.table_name, r.column_name) for r in rows}) == len(rows) == sum(len(d.columns) for d in GOLD.values())
    tables = jobs._t(spark, sf0001).gold_tables()
    for name, df in tables.items():
        own = {r.column_name: r for r in rows if r.table_name == name}
        assert [(c, own[c].data_type) for c in GOLD[name].columns] == df.dtypes
        table = df.toPandas()
        for column, row in own.items():
            assert (row.row_count, row.null_rows) == (len(table), table[column].isna().sum()), (name, column)
            assert row.table_description and row.column_description


def test_written_tables_carry_their_descriptions(spark, sf0001, warehouse):
    jobs.dim_product(spark, sf0001)
    field = read_table(spark, warehouse, "gold", "dim_product").schema["product_weight_g"]
    assert field.metadata == {"comment": "Weight in grams", "table_comment": "A product"}
    jobs.bronze_csv_load(spark, sf0001)
    table = read_table(spark, warehouse, "bronze", "sellers")
    assert all(f.metadata["comment"] and f.metadata["table_comment"] for f in table.schema)
