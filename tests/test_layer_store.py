"""Stored tables are replaced by version: readers keep theirs, writers don't disturb each other."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adtrail import jobs
from adtrail.session import drop_run_tables, path_exists, written_table
from adtrail.sources.layers import LayerStore
from compare import diff_rows
from conftest import sf_dir


def test_a_result_outlives_the_version_it_was_read_from(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    held = store.replace(spark.range(5), "silver", "t")
    store.replace(spark.range(7), "silver", "t")
    assert (held.count(), store.read("silver", "t").count()) == (5, 7)
    store.drop_superseded()
    assert store.read("silver", "t").count() == 7
    assert len([p for p in (tmp_path / "silver.db" / "t").iterdir() if p.name != "_versions"]) == 1


def test_a_write_that_fails_leaves_the_version_before_it(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.replace(spark.range(5), "silver", "t")
    with pytest.raises(Exception, match="stopped here"):
        store.replace(spark.range(9).selectExpr("if(id = 8, raise_error('stopped here'), id) AS id"), "silver", "t")
    assert store.read("silver", "t").count() == 5


def test_writers_at_the_same_time_leave_one_whole_table(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda n: store.replace(spark.range(n, 2 * n), "silver", "t"), (100, 200, 300, 400)))
    assert [r.count() for r in results] == [100, 200, 300, 400]
    left = [r.id for r in store.read("silver", "t").collect()]
    assert sorted(left) == list(range(len(left), 2 * len(left)))


def test_parts_are_exchanged_one_by_one(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    assert not store.exists("gold", "t") and store.parts("gold", "t") == []
    store.replace_parts({"a": spark.range(1), "b": spark.range(2)}, "gold", "t")
    got = store.replace_parts({"b": spark.range(3), "c": spark.range(4)}, "gold", "t")
    assert got.count() == 8 and store.parts("gold", "t") == ["a", "b", "c"]
    assert store.read("gold", "t", ["b"]).count() == 3
    assert store.replace_parts({"c": spark.range(5)}, "gold", "t", keep=["a"]).count() == 6
    with pytest.raises(FileNotFoundError):
        store.read("gold", "t", ["z"])


def test_the_catalog_shows_the_current_version(spark):
    store = LayerStore(spark)
    store.replace(spark.range(3), "bronze", "seen")
    store.replace_parts({"x": spark.range(3).selectExpr("id", "'new' AS kind"), "y": spark.range(2).selectExpr("id", "'new' AS kind")},
                        "bronze", "seen", keep=())
    assert spark.table("bronze.seen").where("kind = 'new'").count() == 5


def test_jobs_that_store_the_same_tables_run_side_by_side(spark):
    folder = sf_dir("sf0.001")
    first = jobs.silver_invoices(spark, folder)
    names = ["campaign_audit_refresh", "silver_invoices", "silver_layer_refresh", "campaign_audit_refresh"]
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda name: getattr(jobs, name)(spark, folder).collect(), names))
    assert not diff_rows(results[0], results[3])
    assert not diff_rows(results[1], first.collect())


def test_tables_of_a_run_can_be_dropped(spark):
    table = written_table(spark.range(3))
    path = table.inputFiles()[0].rpartition("/")[0]
    assert table.count() == 3 and path_exists(spark, path)
    drop_run_tables()
    assert not path_exists(spark, path)
