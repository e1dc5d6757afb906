"""Stored tables: only published builds are visible, the latest wins, and a load replaces its own rows alone."""

import pytest

from starforge.sources.store import TableStore


def test_publishing_controls_visibility(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.published() is None
    with pytest.raises(FileNotFoundError):
        store.read("t")
    first = store.new_build()
    assert first.write("t", spark.range(3)) == 3
    assert store.published() is None
    first.publish()
    assert store.read("t").count() == 3
    seen = store.current()
    second = store.new_build()
    second.write("t", spark.range(7))
    assert store.read("t").count() == 3
    assert second.read("t").count() == 7
    second.publish()
    assert store.read("t").count() == 7 and seen.read("t").count() == 3


def test_repeated_load_replaces_its_own_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store")).new_build()
    store.write("t", spark.range(0))
    assert store.read("t").count() == 0
    for rows in (5, 2):
        store.write("t", spark.range(rows), load=17)
    store.write("t", spark.range(100, 103), load=18)
    store.write("t", spark.range(200, 201), load=18, add=True)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 100, 101, 102, 200]
    assert store.read_loads("t").filter("load = 18").count() == 4
