"""Tests for scratch storage, versioned tables and catalog tables."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.core.literals import create_literal_df
from tallymill.core.scratch import (
    CHECKPOINT_DIR,
    materialize,
    materialize_bucketed,
    new_scratch_path,
    get_scratch_dir,
    workspace,
)
from tallymill.operators.ordering import with_global_row_number
from tallymill.plans.profiles.tables import new_profile_table
from tallymill.sources.catalog import CatalogTable, unique_table_name
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.versioned import VersionedTable
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.failures import rows_committed

SCHEMA = "region string, amount bigint"


def make_df(spark, *rows):
    return create_literal_df(spark, rows, SCHEMA)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR) in new_scratch_path(spark, "a")
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_workspace_cleans_up_only_its_own_tables(spark):
    outside_df = materialize(spark.range(3))
    with workspace(spark):
        inside_df = materialize(outside_df)
        assert inside_df.count() == 3
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in inside_df.inputFiles()
    )
    assert outside_df.count() == 3


def test_workspace_cleans_up_catalog_tables_and_checkpoints(spark):
    def list_files():
        return {
            path
            for path in Path(spark.conf.get(CHECKPOINT_DIR)).rglob("*")
            if path.is_file()
        }

    files_before = list_files()
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with workspace(spark):
        table = new_profile_table(spark)
        table.create("id bigint, position bigint")
        table.append(with_global_row_number(spark.range(5), ["id"], sort=True))
        assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
    assert not spark.catalog.tableExists(table.name) and list_files() <= files_before


@pytest.mark.parametrize("rows", [[], [("a", 1), ("a", 1), (None, 2), ("b", None)]])
def test_materialize_bucketed_preserves_rows_and_leaves_catalog_unchanged(spark, rows):
    tables_before = spark.catalog.listTables()
    bucketed_df = materialize_bucketed(
        spark, lambda: materialize(make_df(spark, *rows)), "region"
    )
    assert spark.catalog.listTables() == tables_before
    assert_same_rows(bucketed_df, rows)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_dir_defaults_to_temp_dir_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_scratch_dir(spark).startswith(f"file:{tempfile.gettempdir()}/tallymill-")
    assert get_scratch_dir(spark) == get_scratch_dir(spark)


def test_commit_can_read_the_version_it_overwrites(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA)
    assert not table.exists() and collect_tuples(table.read()) == []
    table.commit(make_df(spark, ("north", 1)))
    table.commit(table.read().select((F.col("amount") + 1).alias("amount"), "region"))
    assert (table.version(), collect_tuples(table.read())) == (1, [("north", 2)])
    with pytest.raises(ValueError, match="already at version 1"):
        table.commit(table.read(), version=1)


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA)
    table.commit(make_df(spark, ("north", 1)))
    amount_expr = "if(id < 7, id, raise_error('lost')) AS amount"
    failing_df = spark.range(8).selectExpr("'x' AS region", amount_expr)
    with pytest.raises(Exception, match="lost"):
        table.commit(failing_df)
    assert collect_tuples(VersionedTable(spark, tmp_path, SCHEMA).read()) == [
        ("north", 1)
    ]


def test_commit_overwrites_only_partitions_in_its_input(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA, partition=F.col("region"))
    table.commit(make_df(spark, ("north", 1), ("north", 2), ("south", 3)))
    for amount in (4, 5, 6):
        table.commit(make_df(spark, ("north", amount)))
    table.commit(make_df(spark))
    assert_same_rows(table.read(), [("north", 6), ("south", 3)])
    assert collect_tuples(table.read({"south", "west"})) == [("south", 3)]


def test_cleanup_removes_only_versions_from_the_current_run(spark, tmp_path):
    VersionedTable(spark, tmp_path, SCHEMA).commit(make_df(spark, ("north", 0)))
    table = VersionedTable(spark, tmp_path, SCHEMA)
    for amount in (1, 2, 3):
        table.commit(make_df(spark, ("north", amount)))
    assert sorted(int(path.name[1:].split("-")[0]) for path in tmp_path.iterdir()) == [
        0,
        2,
        3,
    ]


def test_keyed_table_applies_and_compacts_upserts(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["region"])
    expected = {}
    with rows_committed() as rows_per_commit:
        for amount, regions in enumerate(["abcd", "a", "", "ae", "fb", "b", "g"]):
            table.upsert(make_df(spark, *((region, amount) for region in regions)))
            expected |= dict.fromkeys(regions, amount)
            assert (table.version(), dict(collect_tuples(table.read()))) == (
                amount,
                expected,
            )
    assert rows_per_commit == [4, 1, 0, 2, 2, 6, 1, 1]
    lookup_keys_df = make_df(spark, ("b", 0), ("d", 0), ("z", 0)).select("region")
    reopened_table = KeyedTable(spark, tmp_path, SCHEMA, ["region"])
    assert_same_rows(reopened_table.read(among=lookup_keys_df), [("b", 5), ("d", 0)])


def test_catalog_table_creates_once_and_appends_by_column_name(spark, tmp_path):
    name = unique_table_name(spark, "test")
    table = CatalogTable(spark, name, str(tmp_path), properties={"team": "it's ours"})
    table.create(SCHEMA)
    table.append(make_df(spark, ("north", 1)))
    CatalogTable(spark, name, properties={"team": "other"}).create("different int")
    table.append(make_df(spark, ("north", 1)).select("amount", "region"))

    assert collect_tuples(table.read()) == [("north", 1)] * 2
    assert ("team", "it's ours") in collect_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {name}")
    )
    assert collect_tuples(table.stored_counts("region")) == [("north", 2, 2)]
    for path in Path(tmp_path).glob("*.parquet"):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
