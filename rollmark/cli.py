"""The command line. The exit status is 1 when data fails its tests and 2 when an input is missing."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollmark.catalog import all_queries
from rollmark.operators.suites import DataQualityError
from rollmark.plans.audit.reconciliation import publish_audits
from rollmark.plans.jobs.annual import record_test_results, run_delivery
from rollmark.plans.jobs.gated import build_gated
from rollmark.plans.jobs.history import read_mart_as_of, publish_history
from rollmark.plans.jobs.inventory import build_column_catalog, build_layer_inventory
from rollmark.plans.jobs.load import load_delivery
from rollmark.plans.jobs.quarantine import build_quarantined
from rollmark.plans.jobs.revisions import apply_feed, merge_all_latest_revisions
from rollmark.plans.models.build import (
    register_warehouse_views,
    build_models,
    store_subgroup_mart,
)
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.mart import MART
from rollmark.plans.quality.verification import Expectations, verify
from rollmark.plans.reports.analysis import publish_reports
from rollmark.plans.reports.tiers import rows_per_tier
from rollmark.schools import SPOT_CHECK_SCHOOL
from rollmark.session import start_session
from rollmark.sources.tables import REVISIONS_SCHEMA, read_parquet
from rollmark.sources.warehouse import Warehouse
from rollmark.streaming.batches import Pace, await_all
from rollmark.streaming.files import ingest_result_files
from rollmark.streaming.mart import REVISIONS_STREAM, start_revisions_stream
from rollmark.streaming.monitors import count_activity, monitor_quality

logger = logging.getLogger(__name__)

SHOWN_ROWS = 25
BUILDS = {"stop": build_gated, "quarantine": build_quarantined, "ignore": build_models}


def _show_results(results: Mapping[str, DataFrame]) -> None:
    for title, rows in results.items():
        print(title)
        rows.show(SHOWN_ROWS, truncate=80)


def _write_or_show(title: str, rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show_results({title: rows})


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load a delivery, build the mart, record the tests and publish the reports."""
    _show_results(
        {
            "tier_totals": rows_per_tier(
                run_delivery(warehouse, args.results, args.workbooks).mart
            )
        }
    )


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the raw tables by a delivery of CSV files and workbooks."""
    load = load_delivery(warehouse, args.results, args.workbooks, args.strict)
    _show_results({"loaded": load.summary, "rejected": load.rejected_files})


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append result CSV files to the raw table as they arrive."""
    await_all(ingest_result_files(warehouse, args.results, Pace(every=args.every)))


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build the mart from the raw tables, with any corrections that were followed."""
    if warehouse.has_checkpoint(REVISIONS_STREAM):
        merge_all_latest_revisions(warehouse)
    BUILDS[args.bad_data](warehouse, Layers.loaded(warehouse))
    _show_results({"tier_totals": rows_per_tier(warehouse.read(MART))})


def _subgroups(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Build the mart per student subgroup from the raw tables."""
    _show_results(
        {
            "tier_totals": rows_per_tier(
                store_subgroup_mart(warehouse, Layers.loaded(warehouse))
            )
        }
    )


def _test(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Run the declared tests and store their outcomes."""
    results = record_test_results(warehouse, Layers.built(warehouse))
    _show_results({"tests": results})
    if not results.filter("NOT passed").isEmpty():
        raise DataQualityError("Some declared tests failed")


def _report(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Publish the eight reports of the suppression analysis."""
    _show_results(publish_reports(warehouse, Layers.built(warehouse)))


def _verify(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Verify a finished build with twenty checks."""
    expected = Expectations(
        args.assessment_rows,
        args.enrollment_rows,
        args.spot_check,
        args.mart_rows_above,
    )
    verification = verify(warehouse, expected)
    _show_results({verification.summary(): verification.report(warehouse.spark)})
    verification.raise_if_failed()


def _audit(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Reconcile a finished build and publish every audit."""
    _show_results(publish_audits(warehouse, Layers.built(warehouse)))


def _revise(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Apply a Parquet feed of corrections to the results and the mart."""
    _show_results(
        {
            "touched": apply_feed(
                warehouse, read_parquet(warehouse.spark, args.feed, REVISIONS_SCHEMA)
            )
        }
    )


def _follow(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep the mart current from a folder of corrections, and monitor their number and quality."""
    layers = Layers.loaded(warehouse)
    pace = Pace(every=args.every)
    await_all(
        start_revisions_stream(warehouse, args.feed, pace),
        count_activity(warehouse, args.feed, pace),
        monitor_quality(warehouse, args.feed, layers.raw_enrollment, pace),
    )


def _history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Store every version of each mart row under a whole feed of corrections that has not been merged yet."""
    feed = read_parquet(warehouse.spark, args.feed, REVISIONS_SCHEMA)
    _show_results(
        {"history": publish_history(warehouse, Layers.loaded(warehouse), feed)}
    )


def _recall(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the mart rows as they were known on a date, from the stored history."""
    _write_or_show(
        f"mart as of {args.day}", read_mart_as_of(warehouse, args.day), args.output
    )


def _describe(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List the layers of a warehouse and, if it is built, the columns of its models."""
    _show_results({"layers": build_layer_inventory(warehouse)})
    if warehouse.exists(MART):
        build_column_catalog(warehouse).orderBy("model", "column_no").drop(
            "model_description"
        ).show(100, truncate=False)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run Spark SQL on the named layers of a warehouse."""
    register_warehouse_views(warehouse)
    _write_or_show(args.statement, warehouse.spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a folder of input tables."""
    _write_or_show(
        args.name, all_queries()[args.name](spark, args.data_dir), args.output
    )


def _list() -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:32} {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollmark", description=__doc__)
    parser.add_argument(
        "--buckets",
        type=int,
        help="the buckets of a new warehouse's tables; by default one per core",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *positional: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for name in positional:
            own.add_argument(name)
        return own

    add(_run, "warehouse", "results", "workbooks")
    load = add(_load, "warehouse", "results", "workbooks")
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail on a workbook without the enrollment sheet",
    )
    for stream in (
        add(_watch, "warehouse", "results"),
        add(_follow, "warehouse", "feed"),
    ):
        stream.add_argument(
            "--every", help="keep watching at this interval, such as '5 minutes'"
        )
    build = add(_build, "warehouse")
    build.add_argument(
        "--bad-data",
        choices=BUILDS,
        default="stop",
        help="what to do about data that fails the tests",
    )
    for command in (_subgroups, _test, _report, _audit, _describe):
        add(command, "warehouse")
    checks = add(_verify, "warehouse")
    checks.add_argument("--assessment-rows", type=int, required=True)
    checks.add_argument("--enrollment-rows", type=int, required=True)
    checks.add_argument(
        "--mart-rows-above", type=int, default=Expectations.mart_rows_above
    )
    checks.add_argument(
        "--spot-check",
        default=SPOT_CHECK_SCHOOL,
        help="the name of a school that must be Complete",
    )
    for command in (_revise, _history):
        add(command, "warehouse", "feed")
    recall = add(_recall, "warehouse")
    recall.add_argument("day", type=date.fromisoformat)
    query = add(_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    for command in (add(_sql, "warehouse", "statement"), recall, query):
        command.add_argument(
            "--output", help="a new folder for the whole result as Parquet"
        )
    add(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        if args.command is _list:
            _list()
        elif args.command is _query:
            _query(start_session(), args)
        else:
            args.command(Warehouse(start_session(), args.warehouse, args.buckets), args)
    except (DataQualityError, FileNotFoundError) as error:
        logger.error(error)
        return 1 if isinstance(error, DataQualityError) else 2
    return 0
