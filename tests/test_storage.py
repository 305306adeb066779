from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from lotwise.jobs.scripts import run_script, run_script_file
from lotwise.operators.ordering import first_per_key
from lotwise.runtime.limits import RETAINED_VERSIONS_SETTING
from lotwise.runtime.literals import create_literal_df
from lotwise.runtime.scratch import CHECKPOINT_SETTING, scratch_root, stage
from lotwise.sources import stored_table
from lotwise.sources.bundle import Bundle
from lotwise.sources.stored_table import StoredTable, UpsertTable
from lotwise.sources.tables import (
    ParquetTable,
    read_latest_stage,
    select_existing_columns,
)
from tests.builders import column, get_physical_plan, session_settings
from tests.comparison import assert_same_rows


def build_dataframe(spark, *rows):
    return create_literal_df(spark, rows, "key int, year bigint, value int")


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = StoredTable(spark, str(tmp_path), "year")
    seeded_table.replace(
        build_dataframe(spark, (1, 2020, 10), (2, 2021, 20), (3, None, 30))
    )
    return seeded_table


def test_table_can_be_overwritten_from_itself(table):
    table.replace(table.read().where("key < 3").withColumn("value", col("value") + 1))
    assert_same_rows(table.read(), [(1, 2020, 11), (2, 2021, 21)])


def test_partition_overwrite_preserves_other_partition_files(spark, table):
    untouched_files = {
        path for path in table.read().inputFiles() if "year=2020" in path
    }
    table.replace_partitions(build_dataframe(spark, (4, 2021, 40)), [2021, None])
    assert_same_rows(table.read(), [(1, 2020, 10), (4, 2021, 40)])
    assert untouched_files < set(table.read().inputFiles())


def test_year_filter_prunes_partitions(table):
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        table.read().where("year = 2020")
    )


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", expr("if(key = 2, raise_error('broken'), value)")
    )
    with pytest.raises(PySparkException, match="broken"):
        table.replace(failing_df)
    assert table.version() == 1
    assert column(table.read(), "value") == [10, 20, 30]


def test_empty_table_preserves_schema(table):
    table.replace(table.read().limit(0))
    assert table.read().dtypes == [("key", "int"), ("year", "bigint"), ("value", "int")]
    assert table.read().isEmpty()


def test_append_is_idempotent_per_stream_and_batch_id(spark, table):
    for stream, batch_id, key in [
        ("a", 0, 4),
        ("a", 0, 4),
        ("b", 0, 5),
        ("a", 0, 4),
        ("a", 1, 6),
    ]:
        table.append(build_dataframe(spark, (key, 2020, 0)), {stream: batch_id})
    assert column(table.read(), "key") == [1, 2, 3, 4, 5, 6]


def test_writer_removes_only_its_own_superseded_versions(spark, table):
    (other_writer_dir,) = Path(table.path, "_data").iterdir()
    writer = StoredTable(spark, table.path, "year")
    with session_settings(spark, {RETAINED_VERSIONS_SETTING: "2"}):
        for value in range(4):
            writer.replace(build_dataframe(spark, (1, 2020, value)))
            writer.remove_superseded()
    assert (
        other_writer_dir.exists() and len(list(other_writer_dir.parent.iterdir())) == 3
    )
    assert column(writer.read(), "value") == [3]


def test_small_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_SMALL_WRITES", 3)
    for key in range(4, 10):
        table.append(build_dataframe(spark, (key, 2020, 0)))
    assert column(table.read(), "key") == list(range(1, 10))
    assert len(table.read().inputFiles()) == 3


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="No table has been written"):
        warehouse.clean.read()


def test_small_upsert_is_immediately_visible_without_rewriting_files(spark, tmp_path):
    def merge_by_min_value(existing_df, updates_df):
        return first_per_key(existing_df.unionByName(updates_df), "key", "value")

    table = UpsertTable(spark, str(tmp_path), "year", "key", merge_by_min_value)
    table.upsert(
        build_dataframe(spark, *[(key, 2020 + key % 3, 50) for key in range(30_000)])
    )
    initial_files = set(table.read().inputFiles())
    expected = [(0, 2021, 1), (3, 2020, 50)]

    table.upsert(build_dataframe(spark, (0, 2021, 1), (3, 2020, 99)))
    assert_same_rows(table.read().where("key IN (0, 3)"), expected)
    assert initial_files < set(table.read().inputFiles())

    table.compact()
    assert_same_rows(table.read().where("key IN (0, 3)"), expected)
    assert table.read().count() == 30_000
    retained_files = initial_files & set(table.read().inputFiles())
    assert retained_files == {path for path in initial_files if "year=2022" in path}


def test_document_read_returns_latest_version(warehouse):
    document = warehouse.report("notes")
    assert (document.exists(), document.version()) == (False, 0)
    for version in range(1, 12):
        document.publish({"département": version})
        assert (document.version(), document.read()) == (
            version,
            {"département": version},
        )


def test_second_writer_fails_on_version_conflict(warehouse):
    document = warehouse.report("notes")
    document.publish({"writer": 1}, after=0)
    with pytest.raises(FileExistsError):
        document.publish({"writer": 2}, after=0)
    assert document.read() == {"writer": 1}


def test_failed_publish_leaves_current_bundle_unchanged(spark, tmp_path):
    def fail_write(output_dir):
        Path(output_dir).mkdir()
        raise OSError("disk full")

    bundle = Bundle(spark, str(tmp_path))
    bundle.publish(lambda output_dir: {"complete": True})
    with pytest.raises(OSError, match="disk full"):
        bundle.publish(fail_write)
    assert bundle.current()[1] == {"complete": True}


def test_intermediate_tables_are_written_to_scratch_dir(spark):
    scratch_dir = urlparse(scratch_root(spark)).path
    assert all(scratch_dir in path for path in stage(spark.range(3)).inputFiles())


def test_scratch_root_uses_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/app"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert scratch_root(session) == "hdfs:///shared"


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_reads_latest_available_stage(spark, warehouse, tmp_path):
    stages = warehouse.stages() | {"raw": ParquetTable(spark, str(tmp_path / "lots"))}
    with pytest.raises(FileNotFoundError, match="No stage"):
        read_latest_stage(stages)
    spark.range(1).write.parquet(stages["raw"].path)
    assert read_latest_stage(stages)[0] == "raw"
    for name in ("clean", "features"):
        stages[name].replace(spark.range(1))
        assert read_latest_stage(stages)[0] == name


def test_stages_can_be_queried_in_sql(spark, warehouse):
    warehouse.features.replace(spark.range(4))
    assert warehouse.sql("SELECT median(id) FROM features").first()[0] == 1.5


def test_sql_script_runs_queries_in_order(spark, warehouse, tmp_path):
    warehouse.features.replace(spark.range(4))
    script = tmp_path / "study.sql"
    script.write_text(
        "-- it's a count; nothing else\nSELECT count(*) FROM features;;\n"
        "/* a; b */ SELECT 'x;--' AS `y;`, max(id) FROM features; -- the end"
    )
    assert [df.first() for df in run_script_file(str(script), warehouse)] == [
        (4,),
        ("x;--", 3),
    ]
    with pytest.raises(ValueError, match="Statement 2 is not a query"):
        run_script("SELECT 1; INSERT OVERWRITE features SELECT 1", warehouse)


def test_select_existing_columns_skips_missing_columns(table):
    assert select_existing_columns(
        table.read(), ["value", "absent", "key"]
    ).columns == ["value", "key"]
