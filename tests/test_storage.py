"""Tests for snapshot folders, catalog tables and keyed tables."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructType

from hirehouse.errors import MissingTableError, SchemaMismatchError, WarehouseError
from hirehouse.operators.frames import union_all
from hirehouse.operators.schemas import match_by_position
from hirehouse.plans.storage import Storage
from hirehouse.sources.base import read_all
from hirehouse.sources.catalog import Database
from hirehouse.sources.keyed import KeyedTable
from hirehouse.sources.snapshots import SnapshotFolder
from tests.support import (
    assert_rows,
    delete_paths,
    executed_plan,
    create_df,
    write_avro_file,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def create_numbers_df(spark, *values):
    return create_df(spark, "n long", [(value,) for value in values])


def test_snapshot_rerun_overwrites_only_its_load_date(spark, tmp_path):
    folder = SnapshotFolder(spark, tmp_path)
    for day, value in ((TUESDAY, 1), (MONDAY, 2), (TUESDAY, 3)):
        folder.write("visits", day, create_numbers_df(spark, value))
    assert_rows(
        folder.read_together(folder.snapshots("visits")), [(2, MONDAY), (3, TUESDAY)]
    )
    assert_rows(folder.read("visits"), [(3,)])
    assert_rows(
        folder.files().select("table_name", "load_date").distinct(),
        [("visits", MONDAY), ("visits", TUESDAY)],
    )
    assert b'"name":"visits"' in next(tmp_path.rglob("*.avro")).read_bytes()
    with pytest.raises(MissingTableError):
        folder.read("visits", WEDNESDAY)


def test_reads_single_file_snapshots_and_ignores_stale_or_invalid_files(
    spark, tmp_path
):
    folder = SnapshotFolder(spark, tmp_path)
    folder.write("visits", TUESDAY, create_numbers_df(spark, 2))
    files = {
        "visits_20240101.avro": 1,
        "visits_20240102.avro": 91,
        "visits_20240230.avro": 92,
        "visits_20240104.avro.tmp": 93,
        "load_date=2024-01-03/part-00000.avro": 94,
    }
    for name, value in files.items():
        write_avro_file(create_numbers_df(spark, value), tmp_path / "visits" / name)
    (tmp_path / "notes.txt").write_text("stray")
    assert folder.tables() == ["visits"]
    assert_rows(
        folder.read_together(folder.snapshots("visits")), [(1, MONDAY), (2, TUESDAY)]
    )


def test_replace_overwrites_rows_schema_and_partitions(spark, storage):
    database = storage.warehouse
    database.replace_partition("t", create_numbers_df(spark, 1), "batch_id", "old")
    database.replace("t", create_df(spark, "word string", [("new",)]))
    assert_rows(spark.table(database.qualified("t")), [("new",)])
    database.replace_by_partition("t", create_numbers_df(spark), "batch_id", "refresh")
    assert (
        database.read("t").columns == ["n", "batch_id"] and database.read("t").isEmpty()
    )


def test_append_casts_types_and_rejects_mismatched_columns(spark, storage):
    database = storage.warehouse
    database.define("t", StructType.fromDDL("at timestamp_ntz, remark string, n int"))
    database.append("t", create_df(spark, "N long, at string", [(1, "2024-01-02")]))
    database.append(
        "t",
        create_df(spark, "n string, at string, x long", [("junk", "hi", 2)]),
        match_by_position,
    )
    with pytest.raises(SchemaMismatchError, match="no columns other"):
        database.append("t", create_df(spark, "n long, other long", [(3, 3)]))
    with pytest.raises(SchemaMismatchError, match="3 columns, the input 1"):
        database.append("t", create_numbers_df(spark, 4), match_by_position)
    assert_rows(database.read("t"), [(datetime(2024, 1, 2), None, 1), (None, "hi", 2)])


def test_replace_partitions_clears_listed_partition_without_new_rows(spark, storage):
    database = storage.store
    database.replace(
        "t",
        create_df(
            spark, "n long, day date", [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)]
        ),
        "day",
    )
    database.replace_partitions(
        "t",
        create_df(spark, "day date, n long", [(MONDAY, 4)]),
        "day",
        [MONDAY, TUESDAY],
    )
    assert_rows(database.read("t"), [(4, MONDAY), (3, WEDNESDAY)])


def test_database_recovers_tables_missing_from_catalog(spark, storage):
    database = storage.warehouse
    database.replace_partition("t", create_numbers_df(spark, 1), "batch_id", "007")
    database.define("empty", StructType.fromDDL("n long, day date"), "day")
    reopened = Database(spark, f"{database.name}_again", database.folder.path)
    assert reopened.tables() == ["empty", "t"]
    assert_rows(reopened.read("t"), [(1, "007")])
    assert reopened.read("empty").dtypes == [("n", "bigint"), ("day", "date")]


def test_database_rejects_unexpected_storage_locations(spark, storage, tmp_path):
    database = storage.store
    create_numbers_df(spark, 1).write.parquet(str(tmp_path / "elsewhere"))
    database.link("linked", str(tmp_path / "elsewhere"))
    create_numbers_df(spark, 2).write.saveAsTable(database.qualified("managed"))
    with pytest.raises(SchemaMismatchError, match="not stored here"):
        database.replace_partition("linked", create_numbers_df(spark, 3), "day", MONDAY)
    with pytest.raises(WarehouseError, match="will not be replaced"):
        database.replace("managed", create_numbers_df(spark, 3))
    with pytest.raises(WarehouseError, match="lies in"):
        Database(spark, database.name, tmp_path)
    assert_rows(
        union_all(read_all(Database(spark, database.name)).values()), [(1,), (2,)]
    )


def test_link_supports_partitioned_files(spark, storage, tmp_path):
    create_df(spark, "n long, day date", [(1, MONDAY)]).write.parquet(
        str(tmp_path / "files"), partitionBy="day"
    )
    storage.store.link("t", str(tmp_path / "files"))
    assert_rows(storage.store.read("t"), [(1, MONDAY)])


def test_table_listing_excludes_views(spark, storage):
    database = storage.store
    database.replace("t", create_numbers_df(spark, 1))
    spark.sql(f"CREATE VIEW {database.qualified('v')} AS SELECT 1 AS n")
    create_numbers_df(spark, 1).createOrReplaceTempView("passing")
    assert database.tables() == ["t"]


@pytest.mark.parametrize("table, batch", [("../t", "a"), ("", "a"), ("t", "a/../..")])
def test_write_rejects_path_traversal_and_empty_names(spark, storage, table, batch):
    with pytest.raises(ValueError):
        storage.warehouse.replace_partition(
            table, create_numbers_df(spark, 1), "batch_id", batch
        )


@pytest.mark.parametrize("file_bytes, broadcast_bytes", [(800, 2**20), (2**24, 0)])
def test_upsert_replaces_all_rows_for_matching_keys(
    harsh, tmp_path, monkeypatch, file_bytes, broadcast_bytes
):
    monkeypatch.setattr(
        "hirehouse.operators.frames.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    table, expected = (
        KeyedTable(harsh, tmp_path, ["key"], max_changes=2, file_bytes=file_bytes),
        [],
    )
    batches = [
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")],
        [(None, "d"), (3, "e")],
        [(3, "f"), (3, "g")],
        [],
        [(1, "h")],
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(create_df(harsh, "key long, value string", batch), f"b{batch_id}")
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_rows(table.read(), expected)
    matched_df = table.read(
        matching=create_df(harsh, "key long", [(None,), (1,), (1,), (9,)])
    )
    assert_rows(matched_df, [(None, "d"), (1, "h")])
    assert ("SortMergeJoin" in executed_plan(matched_df)) == (not broadcast_bytes)


def test_small_upserts_are_compacted_and_large_upserts_trigger_full_rewrite(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["id"], max_changes=2)

    def upsert_and_get_dirs(count, label):
        table.upsert(
            spark.range(count, numPartitions=1).withColumn("label", lit(label)), label
        )
        return {Path(path).parent for path in table.read().inputFiles()}

    base_dirs = upsert_and_get_dirs(20_000, "a")
    upsert_and_get_dirs(3, "b")
    compacted_dirs = upsert_and_get_dirs(2, "c")
    assert len(compacted_dirs) == 2 and base_dirs < compacted_dirs
    assert_rows(
        table.read().groupBy("label").count(), [("a", 19_997), ("b", 1), ("c", 2)]
    )
    rewritten_dirs = upsert_and_get_dirs(15_000, "d")
    assert len(rewritten_dirs) == 1 and rewritten_dirs != base_dirs
    assert_rows(table.read().groupBy("label").count(), [("a", 5_000), ("d", 15_000)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    with pytest.raises(MissingTableError):
        table.read()
    table.upsert(spark.range(2), "first")
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(50).filter(assert_true(col("id") < 49).isNull()), "second"
        )
    assert table.labels() == ["first"]
    table.upsert(spark.range(1, 3), "third")
    assert table.labels() == ["first", "third"]
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_lookup_prunes_files_by_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key", "at"], file_bytes=20_000)
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00.000001' AS at",
        "md5(string(id)) AS text",
    )
    table.upsert(df, "all")
    file_count = len(table.read().inputFiles())
    for condition, max_fraction in {
        "key = 20000": 0.05,
        "key IS NULL": 0.45,
        "key % 10000 = 1": 0.1,
        "key < 0": 0,
    }.items():
        matched_df = table.read(matching=df.filter(condition))
        assert_rows(matched_df, df.filter(condition))
        assert len(matched_df.inputFiles()) <= max_fraction * file_count


WRITERS = {
    "snapshot": lambda storage, df: storage.staging.write("t", MONDAY, df),
    "table": lambda storage, df: storage.store.replace("t", df),
    "only_batch": lambda storage, df: storage.store.replace_by_partition(
        "t", df, "day", MONDAY
    ),
    "batch": lambda storage, df: storage.store.replace_partition(
        "t", df, "day", MONDAY
    ),
    "days": lambda storage, df: storage.store.replace_partitions(
        "t", df.withColumn("day", lit(MONDAY)), "day", [MONDAY]
    ),
}


@pytest.mark.parametrize("target", WRITERS)
def test_existing_rows_remain_readable_until_overwrite_completes(
    spark, storage, target
):
    def assert_ids(restart_suffix, expected_count):
        for deployment in (
            storage,
            Storage(spark, storage.root, f"{storage.name}_{restart_suffix}"),
        ):
            layer = deployment.staging if target == "snapshot" else deployment.store
            assert_rows(layer.read("t").select("id"), spark.range(expected_count))
            if deployment.store.has("t"):
                assert_rows(
                    spark.table(layer.qualified("t")).select("id"),
                    spark.range(expected_count),
                )
        return layer.read("t")

    WRITERS[target](storage, spark.range(3))
    with pytest.raises(SparkRuntimeException):
        WRITERS[target](
            storage, spark.range(500).filter(assert_true(col("id") < 499).isNull())
        )
    previous_version_df = assert_ids("failed", 3)
    WRITERS[target](storage, spark.range(5))
    assert previous_version_df.count() == 3
    delete_paths(storage.superseded())
    assert_ids("retried", 5)
    assert storage.superseded() == []
