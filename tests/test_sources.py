from __future__ import annotations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from siteledger import read_inputs
from siteledger.sources import files, scratch
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_by_key

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_inputs_round_trip_through_other_formats(
    spark, awkward_dir, tmp_path, file_format
):
    quotes_df = read_inputs(spark, awkward_dir).raw_quotes
    converted_inputs = read_inputs(spark, str(tmp_path), file_format)
    quotes_df.write.save(converted_inputs.path("raw_quotes"), file_format)
    assert_same_rows(converted_inputs.raw_quotes.collect(), quotes_df.collect())


def test_unknown_table_is_rejected(spark, empty_dir):
    assert not hasattr(read_inputs(spark, empty_dir), "invoices")


def test_partial_status_write_preserves_previous_record(spark, tmp_path):
    path = str(tmp_path / "status")
    assert files.read_status(spark, path) is None
    files.write_status(spark, path, {"step": 1})
    # Simulate a partially written file.
    (tmp_path / "status.1.json").write_text('{"serial": 1, "rec')
    assert files.read_status(spark, path) == {"step": 1}
    for step in (2, 3):
        files.write_status(spark, path, {"step": step})
        assert files.read_status(spark, path) == {"step": step}


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    batches = [
        {"a": 1, "b": 1, "x": None},
        {"a": 2, "c": 2},
        {"a": None, "c": 3},
        {"b": None},
        {"a": 5},
        {"d": 6},
        {"c": None},
    ]
    expected = {}
    for changes in batches:
        table = KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_patches=2
        )
        table.upsert(
            literal_table(spark, changes.items(), KEY_VALUE_SCHEMA),
            remove_if=F.isnull("value"),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_by_key(table.read(), "key", "value") == expected


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_failed_write_leaves_keyed_table_unchanged(spark, tmp_path, write):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(literal_table(spark, [("a", 1)], KEY_VALUE_SCHEMA), batch_id=0)
    failing_df = table.read().withColumn(
        "value", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        write(table, failing_df, batch_id=1)
    reopened_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert collect_by_key(reopened_table.read(), "key", "value") == {"a": 1}
    assert reopened_table.has_batch(0) and not reopened_table.has_batch(1)


@pytest.fixture
def large_table(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        max_patches=1,
        rows_per_file=500,
    )
    table.replace(
        spark.range(20_000).selectExpr("concat('k', id) AS key", "int(id) AS value")
    )
    return table


def test_key_lookup_prunes_files(spark, large_table):
    keys = [[key] for key in ("a", "k0", "k12345", "k12346", "k9999", "🏭")]
    matched_df = large_table.read(keys_of=literal_table(spark, keys, {"key": "string"}))
    assert collect_by_key(matched_df, "key", "value") == {
        f"k{i}": i for i in (0, 12345, 12346, 9999)
    }
    assert len(matched_df.inputFiles()) == 3
    assert len(large_table.read().inputFiles()) >= 40
    assert large_table.read(keys_of=large_table.read()).count() == 20_000


def test_compacting_small_patches_does_not_rewrite_base_files(spark, large_table):
    base_files = set(large_table.read().inputFiles())
    for changes in ({"k1": None}, {"k2": -2}, {"new": 7}, {"k2": -3}):
        large_table.upsert(
            literal_table(spark, changes.items(), KEY_VALUE_SCHEMA), F.isnull("value")
        )
    assert base_files < set(large_table.read().inputFiles())
    keys_df = literal_table(spark, [["k1"], ["k2"], ["k3"], ["new"]], {"key": "string"})
    assert collect_by_key(large_table.read(keys_df), "key", "value") == {
        "k2": -3,
        "k3": 3,
        "new": 7,
    }


def test_drop_materialized_only_drops_scratch_tables(spark, empty_dir):
    materialized_df = scratch.materialize(spark.range(1))
    scratch_files = materialized_df.inputFiles()
    scratch.drop_materialized(materialized_df)
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
    with pytest.raises(KeyError):
        scratch.drop_materialized(read_inputs(spark, empty_dir).projects)


class FakeContext:
    def __init__(self, master, checkpoint_dir=None):
        self.master, self.folder = master, checkpoint_dir

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


@pytest.mark.parametrize("in_use", [None, "file:/local/disk"])
def test_scratch_path_uses_configured_checkpoint_dir(in_use):
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    session = SimpleNamespace(sparkContext=FakeContext("yarn", in_use), conf=conf)
    assert scratch.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_scratch_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(
            SimpleNamespace(sparkContext=FakeContext(master), conf={})
        )
