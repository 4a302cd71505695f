from pathlib import Path
from zipfile import BadZipFile

import pyarrow.parquet as pq
import pytest

from starforge import cli
from starforge.plans import build as build_module
from starforge.plans.build import WarehouseBuild
from starforge.plans.progress import StageNotReady
from starforge.plans.publish import read_warehouse_tables
from starforge.queries import star
from starforge.schemas import (
    FACT_TABLE,
    STAR_INPUTS,
    STAR_SCHEMAS,
    get_accepted_headers,
)
from starforge.sinks.catalog import Warehouse
from starforge.sources.tables import raw_tables
from tests import small_campus
from tests.support import assert_rows_equal, write_data_folder


@pytest.fixture(scope="module")
def campus_data(tmp_path_factory):
    workbooks = [
        (1, "north", "a.xlsx", small_campus.make_workbook()),
        (2, "north", "b.xlsx", None),
    ]
    tables = small_campus.tables() | {"workbooks": workbooks}
    return write_data_folder(tmp_path_factory.mktemp("campus"), tables)


def assert_campus_fact(fact_df):
    assert fact_df.schema.toNullable() == STAR_SCHEMAS[FACT_TABLE]
    assert_rows_equal(fact_df.drop("fact_id"), small_campus.FACT_ROWS)
    assert_rows_equal(fact_df.select("fact_id"), [(1,), (2,), (3,), (4,), (5,)])


def get_file_mtimes(*directories) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for directory in directories
        for path in Path(directory).rglob("*")
    }


def test_fact_table_and_date_dimension_match_expected_rows(spark, campus_data):
    assert_campus_fact(star.fact_academic_engagement(spark, campus_data))
    expected_dates = [(1, 15, 1, 2019), (2, 1, 9, 2020), (3, 1, 9, 2021)]
    assert_rows_equal(star.dim_date(spark, campus_data), expected_dates)


def test_resume_after_load_failure_skips_completed_steps(
    spark, campus_data, folder, monkeypatch
):
    def make_build():
        return WarehouseBuild(
            spark, folder, Warehouse("resumed", f"{folder}/warehouse")
        )

    def load_then_fail(session, table, *args):
        original_load_star_table(session, table, *args)
        if table == "dim_date":
            raise ConnectionError("lost before the step was recorded")

    original_load_star_table = build_module.load_star_table
    make_build().clean(raw_tables(spark, campus_data, STAR_INPUTS))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(build_module, "load_star_table", load_then_fail)
        make_build().resume()
    assert make_build().progress.next_step() == "dim_date"
    subdirs = ("clean", "star", "export", "warehouse/dim_students")
    completed_dirs = [f"{folder}/{subdir}" for subdir in subdirs]
    mtimes_before = get_file_mtimes(*completed_dirs)

    # Simulate a new Spark application, which starts with an empty catalog.
    for table in STAR_SCHEMAS:
        spark.sql(f"DROP TABLE IF EXISTS resumed.{table}")
    loaded_tables = make_build().resume()
    assert get_file_mtimes(*completed_dirs) == mtimes_before
    assert_campus_fact(loaded_tables[FACT_TABLE])
    assert (
        loaded_tables["dim_students"].count(),
        loaded_tables["dim_date"].count(),
    ) == (4, 3)

    mtimes_before = get_file_mtimes(folder)
    make_build().resume()
    assert get_file_mtimes(folder) == mtimes_before

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(build_module, "write_star", lambda *_: 1 / 0)
        make_build().transform()
    with pytest.raises(StageNotReady, match="transform"):
        make_build().load()


def test_build_does_not_load_into_another_warehouse_location(
    spark, campus_data, tmp_path
):
    def make_build(warehouse_dir):
        warehouse = Warehouse("shared", f"{tmp_path}/{warehouse_dir}")
        return WarehouseBuild(spark, f"{tmp_path}/build", warehouse)

    def drop_catalog_tables():
        for table in STAR_SCHEMAS:
            spark.sql(f"DROP TABLE IF EXISTS shared.{table}")

    make_build("first one").clean(raw_tables(spark, campus_data, STAR_INPUTS))
    make_build("first one").resume()
    mtimes_before = get_file_mtimes(tmp_path / "first one")
    with pytest.raises(FileExistsError, match="another namespace"):
        make_build("second").resume()
    with pytest.raises(FileNotFoundError):
        read_warehouse_tables(spark, make_build("second").warehouse)[FACT_TABLE]
    for _ in ("loads", "finds the loaded rows"):
        drop_catalog_tables()
        assert_campus_fact(make_build("second").resume()[FACT_TABLE])
    assert get_file_mtimes(tmp_path / "first one") == mtimes_before


def test_stage_raises_when_upstream_stage_is_incomplete(spark, folder):
    build = WarehouseBuild(spark, folder, Warehouse("unused", f"{folder}/warehouse"))
    for stage in (build.clean, build.transform, build.load, build.resume):
        with pytest.raises(StageNotReady, match="extract"):
            stage()


def test_cli_builds_from_camel_case_headers_via_raw_csv(spark, tmp_path, capsys):
    workbook_path = tmp_path / "campus.xlsx"
    workbook_path.write_bytes(
        small_campus.make_workbook(header=lambda name: get_accepted_headers(name)[-1])
    )
    first_build_dir, raw_csv_dir, second_build_dir = (
        str(tmp_path / name) for name in ("first", "raw", "second")
    )
    cli.main(
        [
            "extract",
            first_build_dir,
            "--workbooks",
            str(workbook_path),
            f"{tmp_path}/absent.xlsx",
        ]
    )
    cli.main(["export-csv", first_build_dir, "raw", raw_csv_dir])
    cli.main(["clean", second_build_dir, "--raw-csv", raw_csv_dir])
    cli.main(["export-csv", second_build_dir, "clean", f"{tmp_path}/clean"])
    cli.main(["resume", second_build_dir, "--namespace", "from_csv"])
    cli.main(["status", second_build_dir])
    assert capsys.readouterr().out == "done\n"
    assert len(list(tmp_path.glob("clean/*_clean"))) == 15
    assert_campus_fact(spark.table(f"from_csv.{FACT_TABLE}"))


def test_cli_runs_job_with_settings(spark, campus_data, folder, capsys):
    cli.main(["jobs"])
    assert "at_risk_students" in capsys.readouterr().out
    output_path = f"{folder}/at_risk"
    cli.main(
        [
            "run",
            "at_risk_students",
            campus_data,
            "--set",
            "min_score=45.5",
            "--save",
            output_path,
        ]
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "dim_date", campus_data, "--save", output_path])
    assert_rows_equal(spark.read.parquet(output_path), [("S1", "SEM1", 1, 0, 1, 1)])
    with pytest.raises(SystemExit):
        cli.main(["run", "dim_date", campus_data, "--set", "colour=red"])
    assert "no setting 'colour'" in capsys.readouterr().err
