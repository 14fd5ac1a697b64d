"""Test the CLI on synthetic CSV files."""

from datetime import date

import pytest

from spokehouse.cli import main
from spokehouse.sql_specs import sql_spec
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.landed_files import write_landing_file, deliver_opening_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("spokehouse.cli.build_session", lambda: spark)


@pytest.mark.parametrize("mode", [[], ["--merge"]], ids=["rebuilding", "merging"])
def test_scheduled_runs_resume_without_metastore(
    spark, landing, tmp_path, capsys, mode
):
    def make_lakehouse_args(run_id: int) -> list[str]:
        """Return CLI arguments with per-run schema names to simulate a new session's empty catalog."""
        schema_args = [
            f"--{layer}={layer}_{len(mode)}_of_run_{run_id}"
            for layer in ("bronze", "silver", "gold")
        ]
        return [f"--location={tmp_path}/tables", *schema_args, *mode]

    def build(run_id: int, *args: str) -> None:
        main(
            [
                "build",
                f"--landing={landing}",
                f"--checkpoints={tmp_path}/checkpoints",
                *make_lakehouse_args(run_id),
                *args,
            ]
        )

    def build_and_read_revenue(run_id: int, *args: str):
        build(run_id, *args)
        return spark.table(f"gold_{len(mode)}_of_run_{run_id}.kpi_daily_revenue")

    deliver_opening_files(landing)
    assert_same_rows(build_and_read_revenue(1), [(date(2024, 5, 1), 10.0)])
    write_landing_file(
        landing,
        "orders",
        "late.csv",
        "1,7,4,2024-05-02,,,1,1",
        "2,7,4,unreadable,,,1,1",
    )
    corrected_revenue = [(date(2024, 5, 2), 10.0), (None, 100.0)]
    assert_same_rows(build_and_read_revenue(2), corrected_revenue)
    assert_same_rows(build_and_read_revenue(3, "--only=gold"), corrected_revenue)

    write_landing_file(landing, "orders", "later.csv", "1,7,3,2024-05-02,,,1,1")
    build(4, "--only=bronze")
    with pytest.raises(SystemExit):
        main(["check", *make_lakehouse_args(4)])
    mismatches = [
        line for line in capsys.readouterr().out.splitlines() if "DIFFERS" in line
    ]
    assert mismatches == ["silver.orders: DIFFERS (2 rows, 2 expected)"]


def test_build_requires_landing_and_checkpoint_paths(capsys):
    with pytest.raises(SystemExit):
        main(["build"])
    assert "--landing and --checkpoints" in capsys.readouterr().err


def test_audit_reports_unexpected_headers_and_duplicate_files(landing, capsys):
    write_landing_file(landing, "brands", "brands.csv", "1,A")
    write_landing_file(landing, "brands", "copy.csv", "1,A")
    write_landing_file(
        landing, "brands", "swapped.csv", "B,2", header="brand_name,brand_id"
    )
    main(["audit", str(landing)])
    header_report, duplicate_report = (
        capsys.readouterr().out.split("Unexpected headers")[1].split("Files sent twice")
    )
    assert "swapped.csv" in header_report and "copy.csv" not in header_report
    assert "copy.csv" in duplicate_report and "swapped.csv" not in duplicate_report


@pytest.mark.parametrize("kind", ["table", "folder"])
def test_upsert_accepts_table_name_or_path(spark, frame, house, tmp_path, kind):
    target = (
        f"{house.silver.create().name}.rows"
        if kind == "table"
        else str(tmp_path / "target")
    )
    for batch_id, rows in enumerate(
        [[("a", 1, 1), ("b", 1, 2)], [("a", 2, 2), ("b", 2, 1), ("c", 2, 1)]]
    ):
        frame(rows, "Code string, value int, version int").write.parquet(
            f"{tmp_path}/{batch_id}"
        )
        main(
            [
                "upsert",
                f"{tmp_path}/{batch_id}",
                target,
                "--key=code",
                "--version=version",
            ]
        )
    target_df = spark.table(target) if kind == "table" else spark.read.parquet(target)
    assert_same_rows(target_df.select("code", "value"), [("a", 2), ("b", 1), ("c", 2)])


def test_query_command_writes_result(spark, edge_dir, tmp_path, capsys):
    main(["list"])
    assert "dim_stores: Store the store dimension" in capsys.readouterr().out
    main(["query", "dim_stores", edge_dir, f"--output={tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), sql_spec("dim_stores"), edge_dir
    )
