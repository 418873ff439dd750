import pytest

from marketlens.cli import main
from marketlens.sources.csv_exports import write_csv
from marketlens.sources.schemas import MARKETPLACE_SCHEMAS
from marketlens.sources.storage import read_table
from marketlens.sources.tables import read_source
from tests.builders import clean_marketplace, item, write_table


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses the printed table into rows."""

    def run_command(*args):
        main([str(arg) for arg in args])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


def test_end_to_end_from_csv_load_to_queries(spark, run, source_with, tmp_path):
    source = source_with(**clean_marketplace())
    for name in MARKETPLACE_SCHEMAS:
        write_csv(read_source(spark, source, name), f"{tmp_path}/exports/{name}.csv")
    raw_dir = tmp_path / "raw"
    warehouse_dir = tmp_path / "warehouse"

    assert len(run("load-sources", tmp_path / "exports", raw_dir)) == 49
    assert {row[1] for row in run("build", raw_dir, warehouse_dir, "--gated")} == {
        "passed"
    }
    assert run(
        "sql", warehouse_dir, "SELECT count(*) FROM fct_orders WHERE is_canceled"
    ) == [["1"]]
    assert run("sql", warehouse_dir, "SELECT count(*) FROM mart_catalog") == [["95"]]

    metric_args = (
        "--by",
        "category",
        "--grains",
        "year",
        "--between",
        "2018-01-01",
        "2019-01-01",
    )
    counts = run("metric", "order_counts", warehouse_dir, *metric_args)
    assert counts == [["year", "2018-01-01", "kites", "1", "0", "1", "1.0"]]

    output_dir = tmp_path / "answers"
    metric_rows = run(
        "ask", warehouse_dir, "gmv", "csat", "--by", "region", "--target", output_dir
    )
    assert metric_rows == [["Southeast", "10.00", "1.0"]]
    assert run("get", warehouse_dir, "total_freight") == [["1.00"]]
    assert (
        len(
            run("sql", warehouse_dir, "SELECT * FROM dim_dates", "--target", output_dir)
        )
        == 50
    )
    assert read_table(spark, f"{output_dir}/answer").count() == 1096
    run("metric", "sales", warehouse_dir, "--target", output_dir)
    assert read_table(spark, f"{output_dir}/sales").count() == 1
    [[superseded_path]] = run("superseded", output_dir, "--width", "0")
    assert superseded_path.startswith(f"{output_dir}/answer/00000000-")

    run("report", "aov_by_weekday", warehouse_dir, "--target", tmp_path / "reports")
    assert read_table(spark, f"{tmp_path}/reports/aov_by_weekday").count() == 1


def test_failed_gated_build_exits_with_error(run, messy, target, capsys):
    with pytest.raises(SystemExit, match="failed"):
        run("build", messy, target, "--gated")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|stg_orders|order_status|accepted_values|2|" in stdout
    assert "|fct_orders|skipped|NULL|" in stdout


def test_invalid_name_or_path_exits_with_single_line_error(run, messy, target):
    with pytest.raises(SystemExit, match=r"\A[^\n]*`colour`[^\n]*\Z"):
        run("metric", "sales", messy, "--by", "colour")
    with pytest.raises(SystemExit, match="unknown metrics"):
        run("ask", messy, "profit")
    with pytest.raises(SystemExit, match="no finished version"):
        run("report", "gmv_by_region", target)


def test_evaluate_prints_run_scorecard(run, sample, target):
    assert ["all", "NULL"] in [row[:2] for row in run("evaluate", sample, target)]


def test_judge_callable_is_loaded_from_cli_option(run, source_with, target):
    source = source_with(
        golden_questions=[
            {"question_id": "q", "question": "GMV?", "expected_result": "[]"}
        ],
        agent_runs=[{"run_id": 1, "question_id": "q"}],
    )
    # textwrap.dedent echoes the prompt, which does not parse as a verdict.
    [verdict_row] = run("judge", source, target, "--ask", "textwrap:dedent")
    assert verdict_row[:4] == ["1", "1", "q", "NULL"]


def test_incremental_commands(run, source_with, tmp_path, target):
    source = source_with(**clean_marketplace())
    write_table(tmp_path / "landing" / "a.parquet", "raw_order_items", [item("o1", 7)])
    daily_gmv = run(
        "stream", "daily_gmv", tmp_path / "landing", target, "--source", source
    )
    assert daily_gmv == [["2017-06-15", "1", "7.00", "1.00"]]
    with pytest.raises(SystemExit, match="--source"):
        run("stream", "daily_gmv", tmp_path / "landing", target)
    assert len(run("merge-orders", f"{source}/raw_orders.parquet", source, target)) == 2
