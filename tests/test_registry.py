"""Registries: load levels, cycles, and tables named but missing."""

import pytest

from starforge.sources.registry import DependencyCycle, dimension_load_order_of, resolve_registry


def test_load_levels(spark):
    deps = spark.createDataFrame([("dim_car", "dim_color"), ("dim_customer", "dim_gender"),
                                  ("dim_customer", "dim_gender")], "dimension_name string, dependent_table string")
    details = spark.createDataFrame([(1, "dim_car"), (2, "dim_customer"), (3, "dim_showroom"), (4, "dim_showroom")],
                                    "id long, table_name string")
    got = {r["table_name"]: r["level"] for r in dimension_load_order_of(deps, details).collect()}
    assert got == {"dim_color": 0, "dim_gender": 0, "dim_showroom": 0, "dim_car": 1, "dim_customer": 1,
                   "fact_orders": 2}


def test_cycle_is_an_error(spark):
    deps = spark.createDataFrame([("a", "b"), ("b", "a")], "dimension_name string, dependent_table string")
    details = spark.createDataFrame([(1, "a")], "id long, table_name string")
    with pytest.raises(DependencyCycle):
        dimension_load_order_of(deps, details).collect()


def test_registry_resolution(spark):
    registry = spark.createDataFrame([(3, "t1"), (1, "t1"), (2, "t2")], "id long, table_name string")
    tables = {"t1": spark.range(4), "t2": spark.range(2)}
    got = sorted(tuple(r) for r in resolve_registry(registry, tables).collect())
    assert got == [("t1", 1, 4), ("t2", 2, 2)]
    with pytest.raises(KeyError):
        resolve_registry(spark.createDataFrame([(1, "nope")], "id long, table_name string"), tables)
