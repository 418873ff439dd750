"""The command line: one subcommand for each job."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.calendar import ALL, GRAINS
from marketlens.metrics.cut import Cut
from marketlens.metrics.glossary import GLOSSARY
from marketlens.models.marts import open_marts
from marketlens.period import Period
from marketlens.plans import answer_key, build, evaluate, quarantine, requests
from marketlens.registry import METRICS, REPORTS, STREAMS
from marketlens.session import create_literal_df, session_builder
from marketlens.sources import agent_records, csv_exports, question_sets
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.storage import list_directory, replace_table, superseded_folders
from marketlens.sources.tables import read_source
from marketlens.streaming.customer_history import merge_customer_history
from marketlens.streaming.feeds import Feed

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        _show(args.command(spark, args), args)
    except (AnalysisException, FileNotFoundError, ValueError) as mistake:
        # A wrong name or path. After its first line, Spark's message goes on to print the plan.
        raise SystemExit(str(mistake).strip().splitlines()[0]) from mistake


def _show(rows: DataFrame, args: argparse.Namespace) -> None:
    """Print rows in the order of their columns, unless a SQL statement chose the order."""
    ordered = rows if args.command is _sql else rows.orderBy(*rows.columns)
    ordered.show(args.rows, truncate=args.width)


def _load_sources(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the marketplace's CSV exports into typed tables."""
    return csv_exports.load_source_files(
        spark, args.source, args.target, dict(args.file)
    )


def _load_questions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a CSV file of questions and a folder of their expected results."""
    return question_sets.load_golden_questions(
        spark, args.questions, args.expected, args.target
    )


def _load_runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of the agent's JSON records."""
    return agent_records.load_agent_runs(spark, args.source, args.target, args.run_id)


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build, store and test the warehouse."""
    folders = (args.source, args.target)
    gate = build.build_gated(spark, *folders) if args.gated else None
    result = gate.statuses(spark) if gate else build.build_warehouse(spark, *folders)
    failing = build.failing_tests(spark, args.target)
    if not failing.isEmpty():
        print("These data tests failed:")
        _show(failing, args)
    if gate and gate.failed:
        _show(result, args)
        raise SystemExit("the gated build failed")
    return result


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Set aside the source rows that break a test, and build the warehouse from the rest."""
    return quarantine.quarantine_and_build(spark, args.source, args.target)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a SQL statement over the marts and their catalog."""
    return _execute_request(spark, args, requests.SqlRequest(args.statement))


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Set core metrics side by side, by any dimensions and one grain."""
    request = requests.MetricRequest(
        args.metrics, args.grain, args.by, _parse_period(args)
    )
    return _execute_request(spark, args, request)


def _get(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Return one mart by its name, or answer one standard question by its name or number."""
    return _execute_request(spark, args, requests.NamedRequest(args.name))


def _metric(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute all figures of a metric function, by any dimensions and grains."""
    cut = Cut(args.by, args.grains, _parse_period(args))
    rows = METRICS[args.name](open_marts(spark, args.source), cut)
    return replace_table(rows, f"{args.target}/{args.name}") if args.target else rows


def _execute_request(
    spark: SparkSession, args: argparse.Namespace, request: requests.Request
) -> DataFrame:
    if args.target:
        return requests.execute_request(spark, args.source, request, args.target)
    return request.answer(spark, open_marts(spark, args.source))


def _parse_period(args: argparse.Namespace) -> Period | None:
    return Period(*args.between) if args.between else None


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made report, audit or analysis, and store it if a target is given."""
    report = REPORTS[args.name]
    if "target" in inspect.signature(report).parameters:
        return report(spark, args.source, target=args.target)
    rows = report(spark, args.source)
    return replace_table(rows, f"{args.target}/{args.name}") if args.target else rows


def _answer_key(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the standard questions with their expected results."""
    return answer_key.build_answer_key(spark, args.source, args.target)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Grade the agent's answers, and store the grades, the scorecards and the judge's queue."""
    return evaluate.evaluate_and_report(
        read_source(spark, args.source, "agent_runs"),
        read_source(spark, args.questions or args.source, "golden_questions"),
        (
            read_source(spark, args.rulings, "judge_verdicts")
            if args.rulings
            else evaluate.read_rulings(spark, args.source)
        ),
        args.target,
    )


def _judge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ask a language model about unsettled answers, and add its rulings to the earlier ones."""
    ask = pkgutil.resolve_name(args.ask)
    return evaluate.judge_with_language_model(spark, args.source, ask, args.target)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the new Parquet files of a landing folder to a stored table."""
    feed = Feed(args.landing, args.files_per_batch, args.every)
    job = STREAMS[args.name]
    if "source" not in inspect.signature(job).parameters:
        return job(spark, feed, args.target)
    if args.source is None:
        raise SystemExit(
            f"{args.name} needs --source, the folder of the tables that it looks up"
        )
    return job(spark, feed, args.source, args.target)


def _merge_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a Parquet batch of orders into the stored customer history."""
    orders = spark.read.schema(SCHEMAS["raw_orders"]).parquet(args.batch)
    customers = read_source(spark, args.source, "raw_customers")
    return merge_customer_history([orders], customers, args.target)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the folders of old table versions that a retention job may remove."""
    tables = (f"{args.folder}/{name}" for name in list_directory(spark, args.folder))
    found = (
        [folder] for table in tables for folder in superseded_folders(spark, table)
    )
    rows = create_literal_df(spark, found, "folder string")
    return replace_table(rows, f"{args.target}/superseded") if args.target else rows


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marketlens", description="Marketplace analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *paths: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        title = command.__name__.strip("_").replace("_", "-")
        arguments = commands.add_parser(
            title, help=command.__doc__, description=command.__doc__
        )
        arguments.set_defaults(command=command)
        if names:
            arguments.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for path in paths:
            arguments.add_argument(path)
        arguments.add_argument("--rows", type=int, default=50, help="rows to print")
        arguments.add_argument(
            "--width", type=int, default=60, help="characters to print per cell"
        )
        return arguments

    add(_load_sources, "source", "target").add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="the file or pattern that holds a table, if not TABLE.csv",
    )
    add(_load_questions, "questions", "expected", "target")
    load_runs = add(_load_runs, "source", "target")
    load_runs.add_argument(
        "--run-id", type=int, help="the run of records that name none"
    )

    gate = "hold back marts whose inputs fail a test, and exit with 1 unless all tests pass"
    add(_build, "source", "target").add_argument(
        "--gated", action="store_true", help=gate
    )
    add(_quarantine, "source", "target")

    metric = add(_metric, "source", names=list(METRICS))
    metric.add_argument("--grains", nargs="+", default=[], choices=GRAINS)
    ask = add(_ask, "source")
    ask.add_argument("metrics", nargs="+", help=", ".join(GLOSSARY))
    ask.add_argument("--grain", default=ALL, choices=GRAINS)
    for command in (metric, ask):
        command.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
        command.add_argument(
            "--between",
            nargs=2,
            type=date.fromisoformat,
            metavar=("START", "END"),
            help="local purchase days from START up to, but not including, END",
        )
    for command in (
        metric,
        ask,
        add(_sql, "source", "statement"),
        add(_get, "source", "name"),
        add(_report, "source", names=list(REPORTS)),
        add(_superseded, "folder"),
    ):
        command.add_argument(
            "--target", help="a folder in which to store the whole result"
        )

    add(_answer_key, "source", "target")
    grade = add(_evaluate, "source", "target")
    grade.add_argument(
        "--questions", help="the folder with golden_questions, if not the source"
    )
    grade.add_argument(
        "--rulings", help="the folder with judge_verdicts, if not the source"
    )
    add(_judge, "source", "target").add_argument(
        "--ask",
        required=True,
        metavar="MODULE:FUNCTION",
        help="takes a prompt, returns the reply",
    )

    stream = add(_stream, "landing", "target", names=list(STREAMS))
    stream.add_argument(
        "--source", help="the folder of the tables that the job looks up"
    )
    stream.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    add(_merge_orders, "batch", "source", "target")
    return parser
