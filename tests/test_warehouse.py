"""Test warehouse table storage and scratch directory configuration."""

from types import SimpleNamespace

import pytest

from rollmark.session import create_local_df
from rollmark.sources import scratch
from rollmark.sources import warehouse as warehouse_module
from rollmark.sources.warehouse import Table, Warehouse
from tests.comparison import assert_rows
from tests.stops import reopen_warehouse, stopped_at

LOG = Table("log")
KEYED = Table("keyed", key=("k",))
BUCKETED = Table("bucketed", bucketed_by="k")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, pairs, "k string, v int")


def test_replace_overwrites_table_without_breaking_existing_readers(warehouse, rows):
    old_df = warehouse.replace(LOG, rows(("a", 1), ("b", 2)))
    warehouse.replace(LOG, old_df.filter("k = 'b'"))
    assert_rows(reopen_warehouse(warehouse).read(LOG), [("b", 2)])
    assert old_df.count() == 2
    assert [path[-14:] for path in warehouse.superseded(LOG)] == ["00000001-whole"]


def test_uncommitted_write_is_not_visible(warehouse, rows):
    warehouse.replace(LOG, rows(("a", 1)))
    with stopped_at(LOG, finished=False):
        warehouse.replace(LOG, rows(("b", 2)))
    assert_rows(reopen_warehouse(warehouse).read(LOG), [("a", 1)])


@pytest.mark.parametrize("finished", [False, True])
def test_add_is_idempotent_per_label(warehouse, rows, finished):
    warehouse.add(LOG, rows(("a", 1)), "first")
    with stopped_at(LOG, finished):
        warehouse.add(LOG, rows(("a", 1)), "second")
    reopen_warehouse(warehouse).add(LOG, rows(("a", 1)), "second")
    assert_rows(reopen_warehouse(warehouse).read(LOG), [("a", 1), ("a", 1)])


def test_upserts_keep_latest_row_per_key_and_are_periodically_compacted(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "UPSERTS_BEFORE_REWRITE", 2)
    warehouse.replace(KEYED, rows(("a", 0), ("b", 0), (None, 0)))
    for value, key in enumerate(["a", None, "a", "c", "a"], start=1):
        warehouse.add(KEYED, rows((key, value)))
    assert_rows(
        reopen_warehouse(warehouse).read(KEYED),
        [("a", 5), ("b", 0), ("c", 4), (None, 2)],
    )
    assert len(warehouse.folders(KEYED)) <= 3


@pytest.mark.parametrize("table", [LOG, BUCKETED])
def test_empty_table_preserves_schema(warehouse, rows, table):
    warehouse.replace(table, rows())
    assert reopen_warehouse(warehouse).read(table).columns == ["k", "v"]


def test_emptying_and_repopulating_bucket_preserves_other_buckets(
    spark, tmp_path, rows
):
    original = Warehouse(spark, tmp_path, n_buckets=103)
    original.replace(BUCKETED, rows(("a", 1), ("b", 2), (None, 3)))
    reopened = Warehouse(spark, tmp_path, n_buckets=2)
    key_a_buckets = reopened.buckets_of(rows(("a", 0)), "k")
    assert (
        reopened.n_buckets == 103
        and reopened.rewrite(
            BUCKETED, key_a_buckets, lambda df: df.filter("k != 'a'")
        ).isEmpty()
    )
    reopened.add(BUCKETED, rows(("a", 4), ("b", 5)))
    assert_rows(
        reopen_warehouse(reopened).read(BUCKETED),
        [("a", 4), ("b", 2), ("b", 5), (None, 3)],
    )
    assert_rows(reopen_warehouse(reopened).read(BUCKETED, key_a_buckets), [("a", 4)])
    assert reopen_warehouse(reopened).read(BUCKETED, []).isEmpty()


def test_linked_table_is_copy_on_write(warehouse, rows, tmp_path):
    source_df = rows(("a", 1))
    source_df.write.parquet(str(tmp_path / "source"))
    warehouse.link(BUCKETED, str(tmp_path / "source"), source_df.schema)
    assert all(
        "/source/" in path
        for path in reopen_warehouse(warehouse).read(BUCKETED).inputFiles()
    )
    warehouse.add(BUCKETED, rows(("b", 2)))
    assert_rows(reopen_warehouse(warehouse).read(BUCKETED), [("a", 1), ("b", 2)])
    assert_rows(warehouse.spark.read.parquet(str(tmp_path / "source")), [("a", 1)])


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="No table log"):
        warehouse.read(LOG)


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a stub SparkSession, since a real session's checkpoint directory is fixed at startup."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.SHARED_FOLDER_SETTING: checkpoint_dir}
    )


def test_scratch_space_uses_configured_checkpoint_dir():
    assert (
        scratch.get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert scratch.get_shared_folder(make_stub_session("local[8]", None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_stub_session("yarn", None))
