"""Test streams with multiple out-of-order batches and a failure before the checkpoint commit."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, lit, rand

from lotwise.cleaning.chain import get_first_lot_per_sale
from lotwise.cleaning.releases import apply_releases, as_first_release
from lotwise.cleaning.screening import filter_valid_lots
from lotwise.features.encodings import TargetEncodings
from lotwise.features.income import commune_incomes
from lotwise.features.rows import with_row_features
from lotwise.jobs import modelling, raw
from lotwise.operators.lookup import Lookup
from lotwise.plans import streams_sql, tables
from lotwise.runtime import scratch
from lotwise.runtime.limits import RETAINED_VERSIONS_SETTING
from lotwise.schema import LINE_SCHEMA, SALE_SCHEMA
from lotwise.sources.csv_lines import FileLayouts
from lotwise.sources.documents import VersionedDocument
from lotwise.streaming import figures, lots, requests
from lotwise.streaming.runner import read_parquet_stream
from tests import builders
from tests.builders import session_settings
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

NUM_INPUT_BATCHES = 3


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Feed a stream in batches, failing once between a sink write and its checkpoint commit."""
    input_dir = str(tmp_path / "arriving")
    original_publish = VersionedDocument.publish

    def publish_and_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped by the test")

    def feed_batches(df, start_query):
        def run_query():
            start_query(
                read_parquet_stream(spark, input_dir, df.schema.toDDL(), 1)
            ).awaitTermination()

        batched_df = df.withColumn("delivery", floor(rand(1) * NUM_INPUT_BATCHES))
        for batch_index in range(NUM_INPUT_BATCHES):
            batch_df = batched_df.where(col("delivery") == batch_index).drop("delivery")
            batch_df.coalesce(1).write.parquet(input_dir, mode="append")
            if batch_index == 0:
                run_query()
        with monkeypatch.context() as patch:
            patch.setattr(VersionedDocument, "publish", publish_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_query()
        run_query()

    return feed_batches


def test_lines_are_appended_exactly_once(
    spark, small_data, warehouse, feed, either_plan
):
    headers_df = tables.read(spark, small_data, "source_files")
    lines_df = tables.read(spark, small_data, "source_lines")
    orphan_lines_df = lines_df.withColumn("file_id", lit(-1))
    feed(
        lines_df.union(orphan_lines_df),
        lambda df: lots.ingest_lines(df, headers_df, warehouse),
    )
    expected_df = FileLayouts.from_headers(headers_df, range(2020, 2025)).parse(
        lines_df
    )
    assert_same_rows(warehouse.raw.read(), as_first_release(expected_df))


def test_deduplication_keeps_first_lot_in_any_arrival_order(
    spark, small_data, warehouse, feed
):
    lots_df = tables.lots(spark, small_data)
    feed(lots_df, lambda df: lots.screen_lots(df, warehouse))
    assert_same_rows(
        warehouse.screened.read(), get_first_lot_per_sale(filter_valid_lots(lots_df))
    )


def test_releases_split_across_batches_match_batch_merge(
    spark, small_data, warehouse, feed
):
    lots_df = tables.lots(spark, small_data)
    revisions_df = tables.revisions(spark, small_data)
    raw.load_lots(lots_df, warehouse)
    feed(
        revisions_df.union(revisions_df), lambda df: lots.merge_revisions(df, warehouse)
    )
    assert_same_rows(
        warehouse.raw.read(), apply_releases(as_first_release(lots_df), revisions_df)
    )
    quarantined_df = warehouse.table(raw.UNIDENTIFIED_REVISIONS).read()
    assert_same_rows(
        quarantined_df, revisions_df.where("id_mutation IS NULL").distinct()
    )


def test_late_sales_are_aggregated_by_event_month(spark, small_data, warehouse, feed):
    feed(
        tables.sales(spark, small_data), lambda df: figures.track_market(df, warehouse)
    )
    actual_df = warehouse.table(figures.MONTHLY_MARKET_TABLE).read()
    assert_matches_sql(actual_df, streams_sql.STREAM_MONTHLY_MARKET, small_data)


def test_monthly_errors_cover_all_batches(spark, small_data, warehouse, feed):
    feed(
        tables.estimate_log(spark, small_data),
        lambda df: figures.track_errors(df, warehouse),
    )
    actual_df = warehouse.table(figures.MONTHLY_ERRORS_TABLE).read()
    assert_matches_sql(actual_df, streams_sql.STREAM_ERROR_MONITOR, small_data)


def test_all_encodings_use_final_global_mean(spark, small_data, warehouse, feed):
    feed(
        tables.sales(spark, small_data),
        lambda df: figures.track_encodings(df, warehouse),
    )
    actual_df = warehouse.table(figures.LIVE_ENCODINGS_TABLE).read().drop("global_mean")
    assert_matches_sql(actual_df, streams_sql.STREAM_TARGET_ENCODINGS, small_data)


def test_retried_requests_are_enriched_once(spark, small_data, warehouse, feed):
    sales_df = with_row_features(tables.priced(spark, small_data))
    zones = tables.supplied_zones(spark, small_data)
    lookups = (
        zones,
        Lookup.of(commune_incomes(sales_df)),
        TargetEncodings.fit(zones.assign(sales_df)),
    )
    requests_df = tables.requests(spark, small_data)

    feed(
        requests_df.union(requests_df),
        lambda df: requests.enrich_requests(df, warehouse, *lookups),
    )

    columns, expected = run_sql(streams_sql.STREAM_REQUEST_FEATURES, small_data)
    actual_df = warehouse.table(requests.ENRICHED_REQUESTS_TABLE).read()
    assert_same_rows(actual_df.select(*dict(columns)), expected)


def test_streaming_responses_match_batch_estimates(spark, small_data, warehouse, feed):
    modelling.train(
        tables.sales(spark, small_data), warehouse, builders.TINY_BOOSTING_SETTINGS
    )
    requests_df = tables.requests(spark, small_data)

    feed(
        requests_df.union(requests_df),
        lambda df: requests.answer_requests(df, warehouse),
    )

    prices = {
        row[0]: row[1:3] for row in modelling.estimate(requests_df, warehouse).collect()
    }
    expected = [
        (
            (key, "estimated", *prices[key])
            if key in prices
            else (key, "rejected", None, None)
        )
        for (key,) in requests_df.select("request_id").distinct().collect()
    ]
    assert_same_rows(warehouse.table(requests.RESPONSES_TABLE).read(), expected)


def test_running_stream_publishes_after_each_batch(spark, warehouse, tmp_path):
    input_dir = tmp_path / "arriving"
    input_dir.mkdir()
    stream_df = read_parquet_stream(spark, str(input_dir), SALE_SCHEMA)
    query = figures.track_market(stream_df, warehouse, every="100 milliseconds")
    try:
        for expected_count in (1, 2):
            builders.sales(spark, {}).write.parquet(str(input_dir), mode="append")
            # Call twice: the first call may return on a poll that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            actual_df = warehouse.table(figures.MONTHLY_MARKET_TABLE).read()
            assert actual_df.first().nb_transactions == expected_count
    finally:
        query.stop()


def test_answer_requests_requires_saved_model(spark, small_data, warehouse):
    with pytest.raises(FileNotFoundError, match="Nothing has been saved"):
        requests.answer_requests(tables.requests(spark, small_data), warehouse)


def test_first_batch_is_written_after_checkpoint_reset(
    spark, small_data, warehouse, monkeypatch
):
    headers_df = tables.read(spark, small_data, "source_files")
    lines_df = read_parquet_stream(
        spark, tables.path(small_data, "source_lines"), LINE_SCHEMA
    )
    lots.ingest_lines(lines_df, headers_df, warehouse).awaitTermination()
    n_lots = warehouse.raw.read().count()
    monkeypatch.setattr(
        warehouse, "stream_checkpoint", lambda name: f"{warehouse.root}/reset"
    )
    lots.ingest_lines(lines_df, headers_df, warehouse).awaitTermination()
    assert warehouse.raw.read().count() == 2 * n_lots > 0


@pytest.fixture
def scratch_files(spark, tmp_path, monkeypatch):
    """Yield a function listing this session's scratch files, isolated from other sessions."""
    scratch.scratch_root(spark)
    scratch_dirs = tmp_path / "scratch", Path(
        urlparse(spark.sparkContext.getCheckpointDir()).path
    )
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.lotwise.test.scratch")
    with session_settings(spark, {scratch.CHECKPOINT_SETTING: str(scratch_dirs[0])}):
        yield lambda: {
            path for directory in scratch_dirs for path in directory.rglob("*")
        }


def test_long_running_stream_cleans_up_old_versions_and_scratch_files(
    spark, warehouse, tmp_path, scratch_files
):
    input_dir = str(tmp_path / "arriving")
    sales_df = builders.sales(spark, *[{}] * 6)
    sales_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(input_dir)
    initial_files = scratch_files()
    with session_settings(
        spark, {RETAINED_VERSIONS_SETTING: "2", "spark.sql.shuffle.partitions": "1"}
    ):
        stream_df = read_parquet_stream(
            spark, input_dir, SALE_SCHEMA, max_files_per_batch=1
        )
        figures.track_encodings(stream_df, warehouse).awaitTermination()

    table = warehouse.table(figures.LIVE_ENCODINGS_TABLE)
    assert (table.version(), table.read().first().n) == (6, 6)
    assert len(list(Path(table.path, "_data").iterdir())) == 2
    assert scratch_files() <= initial_files
