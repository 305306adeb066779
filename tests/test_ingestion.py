"""Ingestion tests. All CSV lines and corrupt files used here are synthetic."""

import csv
import gzip
import io
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.jobs import raw
from lotwise.jobs.stages import StageRunner
from lotwise.runtime.literals import create_literal_df
from lotwise.schema import RAW_COLUMNS
from lotwise.sources.csv_lines import MISSING_TOKENS, FileLayouts
from lotwise.sources.stored_table import UpsertTable
from lotwise.sources.yearly_files import (
    AmbiguousYearError,
    NoYearLoadedError,
    YearlyFiles,
)
from tests.builders import column, lots, get_physical_plan, revisions, session_settings
from tests.comparison import assert_same_rows


def build_single_file_input(spark, header, lines):
    headers_df = create_literal_df(
        spark,
        [(1, 2022, header)],
        "file_id bigint, annee_source bigint, header_text string",
    )
    line_rows = [(line_id, 1, line) for line_id, line in enumerate(lines)]
    schema = "line_id bigint, file_id bigint, line_text string"
    return FileLayouts.from_headers(headers_df), create_literal_df(
        spark, line_rows, schema
    )


@pytest.fixture
def folder(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def source(spark, folder):
    return YearlyFiles(spark, str(folder))


def test_parse_maps_fields_by_name_and_preserves_strings(spark, either_plan):
    layouts, lines_df = build_single_file_input(
        spark,
        'extra,valeur_fonciere,"code_commune",adresse_nom_voie',
        [
            'x,1.5e3,01001,"RES ""A"", RUE B"',
            'x,"12,5", 7 ,"C:\\"',
            'x,NA,"NULL", na',
            "x, 8 ",
            "x,1,a,b,surplus,more",
            ",,,",
            "",
            "   ",
            None,
        ],
    )
    parsed_df = layouts.parse(lines_df)
    assert parsed_df.columns == ["line_id", *RAW_COLUMNS, "annee_source"]
    assert_same_rows(
        parsed_df.select(
            "valeur_fonciere", "code_commune", "adresse_nom_voie", "latitude"
        ),
        [
            (1500.0, "01001", 'RES "A", RUE B', None),
            (None, " 7 ", "C:\\", None),
            (None, None, " na", None),
            (8.0, None, None, None),
            (1.0, "a", "b", None),
            (None, None, None, None),
        ],
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.text('ab ,"\\#é\t', max_size=6)] * 3), min_size=150, max_size=200
    )
)
def test_csv_writer_output_round_trips(spark, tmp_path_factory, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    columns = ["id_mutation", "nom_commune", "adresse_nom_voie"]
    layouts, lines_df = build_single_file_input(
        spark, ",".join(columns), buffer.getvalue().splitlines()
    )
    expected = [
        [None if field in MISSING_TOKENS else field for field in row] for row in records
    ]
    assert_same_rows(layouts.parse(lines_df).select(columns), expected)

    landing_dir = tmp_path_factory.mktemp("written")
    (landing_dir / "2022.csv").write_text(
        f"{','.join(columns)}\n{buffer.getvalue()}", "utf-8"
    )
    assert_same_rows(
        YearlyFiles(spark, str(landing_dir)).read(2022).select(columns), expected
    )


def test_long_field_is_not_truncated(spark):
    street = 'A, "B" ' * 20_000
    escaped = street.replace('"', '""')
    layouts, lines_df = build_single_file_input(
        spark, "adresse_nom_voie", [f'"{escaped}"']
    )
    assert layouts.parse(lines_df).first().adresse_nom_voie == street


def test_parse_tolerates_malformed_lines(spark):
    layouts, lines_df = build_single_file_input(
        spark,
        "id_mutation,type_local",
        ["a,b" + ",x" * 30_000, 'c,"never closed', 'd,"x"y,"'],
    )
    assert column(layouts.parse(lines_df), "id_mutation") == ["a", "c", "d"]


def test_audit_distinguishes_absent_columns_from_missing_and_invalid_values(spark):
    layouts, lines_df = build_single_file_input(
        spark, "date_mutation,latitude", ["2022-01-01,45", "2022-02-30,north", "NA", ""]
    )
    audit = {
        row.column_name: tuple(row)[3:] for row in layouts.audit(lines_df).collect()
    }
    assert audit["date_mutation"] == audit["latitude"] == (True, 3, 1, 1)
    assert audit["longitude"] == (False, 3, 3, 0)
    assert {row.n_lines for row in layouts.audit(lines_df.limit(0)).collect()} == {0}


def test_years_with_different_headers_load_together(folder, source):
    (folder / "sales_2020.csv.gz").write_bytes(
        gzip.compress(b"id_mutation,code_postal\na,01000\n")
    )
    (folder / "sales_2021.csv").write_bytes(
        b"\xef\xbb\xbflatitude,id_mutation\r\n45.5,b\r\n"
    )
    loaded_df = source.read([2020, 2021])
    assert_same_rows(
        loaded_df.select("annee_source", "id_mutation", "code_postal", "latitude"),
        [(2020, "a", "01000", None), (2021, "b", None, 45.5)],
    )
    assert column(source.read(2021), "id_mutation") == ["b"]


def test_line_ids_are_ordered_by_year_part_and_line_across_splits(
    spark, folder, source
):
    ids = [f"sale-{i}" for i in range(900)]
    (folder / "2020.csv").write_text("\n".join(["id_mutation", *ids[:100]]))
    (folder / "2021.csv").mkdir()
    (folder / "2021.csv" / "part-0").write_text(
        "\n".join(["id_mutation", *ids[100:150]])
    )
    (folder / "2021.csv" / "part-1").write_text("\n".join(["id_mutation", *ids[150:]]))
    (folder / "2021.csv" / "_SUCCESS").touch()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert column(source.read([2021, 2020]), "id_mutation", by="line_id") == ids


def test_data_row_identical_to_header_is_kept(folder, source):
    (folder / "2020.csv").write_text("id_mutation\nid_mutation\na\na\n")
    assert column(source.read(2020), "id_mutation") == ["id_mutation", "a", "a"]


def test_unreadable_or_missing_years_are_skipped_with_warning(folder, source, caplog):
    compressed = gzip.compress(
        "\n".join(["id_mutation", *map(str, range(5_000))]).encode()
    )
    (folder / "2020.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    (folder / "2021.csv").write_text("\nheaderless\n")
    (folder / "2022.csv").write_text("id_mutation\ngood\n")
    (folder / "2023.csv").touch()

    assert column(source.read(), "id_mutation") == ["good"]

    warnings = " ".join(record.getMessage().split(":")[0] for record in caplog.records)
    assert [year for year in range(2020, 2025) if str(year) in warnings] == [
        2020,
        2021,
        2023,
        2024,
    ]


@pytest.mark.parametrize("content", [None, "\nheaderless\n"])
def test_read_raises_if_no_year_loads(folder, source, content):
    if content:
        (folder / "2020.csv").write_text(content)
    with pytest.raises(NoYearLoadedError):
        source.read()


def test_repeated_ingest_overwrites_table(folder, source, warehouse):
    (folder / "2020.csv").write_text("id_mutation\na\nb\n")
    for _ in range(2):
        raw.ingest(source, warehouse, 2020)
    assert column(warehouse.raw.read(), "id_mutation") == ["a", "b"]


def test_reload_overwrites_one_year_atomically(spark, folder, source, warehouse):
    old_rows = [
        {"id_mutation": f"old-{year}", "annee_source": year} for year in (2023, 2024)
    ]
    raw.load_lots(lots(spark, *old_rows), warehouse)

    (folder / "2024.csv.gz").write_bytes(b"not gzip at all")
    assert not raw.reload_year(source, warehouse, 2024)
    assert column(warehouse.raw.read(), "id_mutation") == ["old-2023", "old-2024"]

    (folder / "2024.csv.gz").write_bytes(gzip.compress(b"id_mutation\nnew\n"))
    for _ in range(2):
        assert raw.reload_year(source, warehouse, 2024)
        assert column(warehouse.raw.read(), "id_mutation") == ["old-2023", "new"]

    (folder / "2024.csv.gz").write_bytes(gzip.compress(b"id_mutation\n"))
    assert raw.reload_year(source, warehouse, 2024)
    assert column(warehouse.raw.read(), "id_mutation") == ["old-2023"]


def test_read_tolerates_oversized_and_malformed_lines(folder, source):
    street = "A, B " * 20_000
    lines = [
        "a,b" + ",x" * 30_000,
        'c,"never closed',
        'd,"x"y,"',
        "   ",
        f'e,"{street}"',
        "#f",
    ]
    (folder / "2020 [copy].csv").write_text(
        "\n".join(["id_mutation,adresse_nom_voie", *lines])
    )
    loaded_df = source.read(2020)
    assert column(loaded_df, "id_mutation") == ["a", "c", "d", "e", "#f"]
    assert loaded_df.where("id_mutation = 'e'").first().adresse_nom_voie == street
    assert "FileScan csv" in get_physical_plan(loaded_df)


def test_file_name_must_match_exactly_one_year(folder, source):
    (folder / "sales_2022_v20240115.csv").write_text("id_mutation\na\n")
    assert column(source.read(), "annee_source") == [2022]
    (folder / "sales_2020_2021.csv").write_text("id_mutation\nb\n")
    with pytest.raises(AmbiguousYearError, match="both 2020 and 2021"):
        source.read(2020)


def test_reads_only_requested_columns(folder, source):
    (folder / "2020.csv").write_text("note,latitude,id_mutation\n007,1.5,a\nNA,x,b\n")
    loaded_df = replace(source, columns=["latitude", "note", "absent"]).read(2020)
    assert loaded_df.columns == [
        "line_id",
        "latitude",
        "note",
        "absent",
        "annee_source",
    ]
    assert_same_rows(
        loaded_df.drop("line_id"), [(1.5, "007", None, 2020), (None, None, None, 2020)]
    )


def test_incremental_ingest_preserves_merged_revisions_and_retries_skipped_years(
    spark, folder, source, warehouse
):
    def ingest_and_get_prices():
        StageRunner(source, warehouse).run("ingest")
        return dict(
            warehouse.raw.read().select("id_mutation", "valeur_fonciere").collect()
        )

    header = b"id_mutation,valeur_fonciere\n"
    (folder / "2022.csv").write_bytes(header + b"a,1\n")
    (folder / "2023.csv.gz").write_bytes(b"not gzip yet")
    assert ingest_and_get_prices() == {"a": 1}
    raw.merge_revisions(
        revisions(spark, {"id_mutation": "a", "valeur_fonciere": 999.0}), warehouse
    )

    (folder / "2023.csv.gz").write_bytes(gzip.compress(header + b"b,2\n"))
    (folder / "2024.csv").write_bytes(header + b"c,3\n")
    assert ingest_and_get_prices() == {"a": 999, "b": 2, "c": 3}
    (folder / "2024.csv").write_bytes(header + b"c,30\n")
    assert ingest_and_get_prices() == {"a": 999, "b": 2, "c": 30}
    assert warehouse.raw.read().count() == 3


def test_catch_up_loads_only_new_files(folder, source, warehouse):
    (folder / "2020.csv").write_text("id_mutation\na\n")
    (folder / "2021.csv").touch()
    status_by_year = raw.catch_up(source, warehouse, [2020, 2021, 2022])
    assert status_by_year == {2020: "loaded", 2021: "unreadable", 2022: "absent"}
    assert raw.catch_up(source, warehouse, [2020]) == {2020: "kept"}
    assert warehouse.raw.version() == 1

    (folder / "2020-addendum.csv").write_text("id_mutation\nb\n")
    assert raw.catch_up(source, warehouse, [2020]) == {2020: "loaded"}
    assert column(warehouse.raw.read(), "id_mutation", by="line_id") == ["a", "b"]
    assert len(set(column(warehouse.raw.read(), "line_id"))) == 2


@pytest.mark.parametrize("compact_after", [(0, 1, 2), (2,)])
def test_compaction_preserves_table_contents(
    spark, folder, source, warehouse, monkeypatch, compact_after
):
    def read_raw_rows():
        return sorted(
            warehouse.raw.read().select("id_mutation", "annee_source").collect()
        )

    def make_sale(sale_id, year, line_id=1):
        return {"id_mutation": sale_id, "annee_source": year, "line_id": line_id}

    monkeypatch.setattr(UpsertTable, "MAX_CHANGE_SHARE", 100)
    raw.load_lots(lots(spark, make_sale("a", 2023), make_sale("z", 2020)), warehouse)
    (folder / "2023.csv").write_text("id_mutation\na\n")
    steps = [
        lambda: warehouse.raw.upsert(
            revisions(spark, make_sale("a", 2024), make_sale("gone", 2023, 2))
        ),
        lambda: raw.reload_year(source, warehouse, 2023),
        lambda: warehouse.raw.upsert(revisions(spark, make_sale("b", 2021, 3))),
    ]
    expected_by_step = [
        [("a", 2024), ("gone", 2023), ("z", 2020)],
        [("a", 2023), ("a", 2024), ("z", 2020)],
        [("a", 2023), ("a", 2024), ("b", 2021), ("z", 2020)],
    ]
    unchanged_files = {
        path for path in warehouse.raw.read().inputFiles() if "=2020" in path
    }
    for step_index, (step, expected) in enumerate(zip(steps, expected_by_step)):
        step()
        assert read_raw_rows() == expected
        if step_index in compact_after:
            warehouse.raw.compact()
            assert read_raw_rows() == expected
    assert unchanged_files < set(warehouse.raw.read().inputFiles())


def test_pending_revisions_do_not_shuffle_or_rewrite_other_lots(
    spark, folder, source, warehouse, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "MAX_CHANGE_SHARE", 100)
    raw.load_lots(lots(spark, {}, {}), warehouse)
    base_files = set(warehouse.raw.read().inputFiles())
    warehouse.raw.upsert(revisions(spark, {"valeur_fonciere": 5.0}))
    (folder / "2024.csv").write_text("id_mutation\nx\n")
    raw.reload_year(source, warehouse, 2024)

    current_df = warehouse.raw.read()
    assert base_files < set(current_df.inputFiles())
    assert "Exchange hashpartitioning" not in get_physical_plan(current_df)
    assert column(current_df, "valeur_fonciere", by="id_mutation") == [
        5.0,
        200_000.0,
        None,
    ]
