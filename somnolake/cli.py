"""The command line. Every command exits with 0 only if all of its work succeeded."""

from __future__ import annotations

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from somnolake.feeds import (
    ACTIVITY_FEEDS,
    FEEDS,
    INCREMENTAL_FEEDS,
    REFERENCE_FEEDS,
    Feed,
)
from somnolake.ingestion import loader
from somnolake.ingestion.audit import SUCCESS, get_last_log_id, get_failing_sources
from somnolake.ingestion.backfill import backfill
from somnolake.ingestion.compaction import TARGET_FILE_BYTES, compact
from somnolake.plans.build import build, count_model_rows_and_ids, read_published_star
from somnolake.plans.run import (
    Step,
    last_run_succeeded,
    summarize_load_steps,
    run_pipeline,
)
from somnolake.plans.schemas import MART
from somnolake.plans.star import Star
from somnolake.privacy.erasure import erase
from somnolake.privacy.export import EXPORTS, export_by_clinic
from somnolake.privacy.roles import STANDARD_ROLES, publish_views
from somnolake.quality.suite import check_and_record, last_check_passed
from somnolake.reports import dashboard
from somnolake.session import start_session
from somnolake.sources.landing import (
    read_drop_folder,
    read_landing_folder,
    read_landing_tables,
)
from somnolake.storage.tables import list_stale_paths
from somnolake.streaming.runner import DEFAULT_INTERVAL_MINUTES, read_arrivals
from somnolake.streaming.warehouse_jobs import (
    start_ingest,
    start_refresh,
    start_pipeline_runs,
)
from somnolake.warehouse import AUDIT_TABLE, LAYERS, Warehouse

log = logging.getLogger(__name__)

LANDING_LAYOUTS = {
    "deliveries": read_landing_folder,
    "drop": read_drop_folder,
    "tables": read_landing_tables,
}
QUERY_PACKAGES = (
    "ingestion",
    "plans",
    "quality",
    "privacy",
    "history",
    "reports",
    "matching",
    "learning",
    "streaming",
)
PREVIEW_ROWS = 100
MEBIBYTE = 2**20

Command = Callable[[SparkSession, Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    start_time = time.monotonic()
    try:
        succeeded = args.command(
            SparkSession.getActiveSession() or start_session(), args
        )
    except Exception:
        log.exception("the command stopped")
        succeeded = False
    print(
        "SUCCESS" if succeeded else "FAILED",
        f"after {time.monotonic() - start_time:.1f} s",
    )
    return 0 if succeeded else 1


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"somnolake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _setup(spark: SparkSession, args: Namespace) -> bool:
    """Create the namespaces and raw tables if they are absent."""
    _warehouse(spark, args)
    return True


def _load_lists(spark: SparkSession, args: Namespace) -> bool:
    """Refresh the clinic and clinician lists."""
    warehouse = _warehouse(spark, args)
    return _report_loads(
        warehouse,
        loader.load_lists(warehouse, _read_landing(spark, args)),
        REFERENCE_FEEDS,
    )


def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Load new files of the five activity feeds, or of one feed."""
    warehouse = _warehouse(spark, args)
    landing_df = _read_landing(spark, args)
    if args.feed:
        feeds = [FEEDS[args.feed]]
        return _report_loads(
            warehouse, loader.load(warehouse, landing_df, feeds), feeds
        )
    return _report_loads(
        warehouse, loader.load_activity(warehouse, landing_df), ACTIVITY_FEEDS
    )


def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """Add the late records that the high-water marks kept out of the raw tables."""
    audit_df = backfill(
        _warehouse(spark, args), _read_landing(spark, args), INCREMENTAL_FEEDS
    )
    return _report(summarize_load_steps(audit_df))


def _compact(spark: SparkSession, args: Namespace) -> bool:
    """Rewrite each raw table's many small loads as one clustered batch."""
    warehouse = _warehouse(spark, args)
    for name in LAYERS["raw"]:
        compact(warehouse, name, args.target_mib * MEBIBYTE)
        for path in list_stale_paths(warehouse.table(name).root):
            print("superseded, safe to delete:", path)
    return True


def _erase(spark: SparkSession, args: Namespace) -> bool:
    """Erase patients' records; fails while superseded versions from earlier runs remain."""
    patient_ids_df = spark.read.text(args.ids).toDF("patient_id")
    stale_paths = erase(_warehouse(spark, args), patient_ids_df, _today(args))
    for path in stale_paths:
        print("may still hold erased records, delete it:", path)
    return not stale_paths


def _build(spark: SparkSession, args: Namespace) -> bool:
    """Publish the staging views and rebuild the analytics tables."""
    warehouse = _warehouse(spark, args)
    build(warehouse, _today(args))
    _show(count_model_rows_and_ids(warehouse))
    return True


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the quality checks on the published models, and list those that fail."""
    warehouse = _warehouse(spark, args)
    report = check_and_record(warehouse, _load_published_star(warehouse, args))
    _show(report.results.filter("NOT passed").drop("checked_at", "passed", "verdict"))
    return report.passed


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Load, build and check in one go."""
    summary = run_pipeline(
        _warehouse(spark, args), _read_landing(spark, args), _today(args)
    )
    return _report(summary.steps)


def _watch(spark: SparkSession, args: Namespace) -> bool:
    """Load the incremental feeds as delivery folders arrive."""
    warehouse = _warehouse(spark, args)
    if args.whole_runs:
        start_pipeline_runs(
            warehouse, args.landing, args.every, args.today
        ).awaitTermination()
        return last_run_succeeded(warehouse)
    last_log_id = get_last_log_id(warehouse)
    start_ingest(warehouse, args.landing, args.every).awaitTermination()
    audit_df = warehouse.read(AUDIT_TABLE).filter(f"log_id > {last_log_id}")
    return _report_loads(warehouse, audit_df, INCREMENTAL_FEEDS)


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Keep the mart and its checks current as Parquet files of appointments arrive."""
    appointments_df = read_arrivals(spark, args.inbox, FEEDS["appointments"].schema)
    warehouse = _warehouse(spark, args)
    start_refresh(warehouse, appointments_df, args.every, args.today).awaitTermination()
    return last_check_passed(warehouse)


def _publish_roles(spark: SparkSession, args: Namespace) -> bool:
    """Publish each role's views of the tables that it may see."""
    publish_views(_warehouse(spark, args), *args.roles)
    return True


def _export(spark: SparkSession, args: Namespace) -> bool:
    """Write a folder of masked rows for each clinic."""
    warehouse = _warehouse(spark, args)
    star = _load_published_star(warehouse, args)
    print(export_by_clinic(star, warehouse.root / EXPORTS).path)
    return True


def _dashboard(spark: SparkSession, args: Namespace) -> bool:
    """Show the headline figures and monthly trend of the published mart."""
    mart_df = _warehouse(spark, args).read(MART)
    if args.clinic:
        mart_df = dashboard.filter_mart_by_clinic(mart_df, args.clinic)
    _show(dashboard.compute_headline_kpis(mart_df).orderBy("clinic_id"))
    _show(dashboard.compute_monthly_trend(mart_df))
    return True


def _query(spark: SparkSession, args: Namespace) -> bool:
    """Run a ready-made query over a folder of typed extracts."""
    result_df = discover_queries()[args.query](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
    return True


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.name, latest_only=args.latest_only
    ).create()


def _load_published_star(warehouse: Warehouse, args: Namespace) -> Star:
    """Load the published star schema. Raise if not yet built, as empty models pass every check."""
    if not warehouse.table(MART).batches():
        raise LookupError(f"nothing has been built in {warehouse.root.path} yet")
    return read_published_star(warehouse, _today(args))


def _read_landing(spark: SparkSession, args: Namespace) -> DataFrame:
    return LANDING_LAYOUTS[args.layout](spark, args.landing)


def _today(args: Namespace) -> date:
    return args.today or date.today()


def _show(df: DataFrame) -> None:
    """Print a full summary. Its size is bounded by the number of models, clinics or months."""
    df.show(df.count(), truncate=False)


def _report_loads(
    warehouse: Warehouse, audit_df: DataFrame, feeds: Sequence[Feed]
) -> bool:
    """Report new audit rows. A feed keeps failing while its latest delivery is invalid."""
    return _report(
        summarize_load_steps(audit_df, get_failing_sources(warehouse, feeds))
    )


def _report(steps: Sequence[Step]) -> bool:
    for step in steps:
        row_count_text = (
            "" if step.rows_ingested is None else f"{step.rows_ingested:>12} rows"
        )
        print(f"{step.name:<24}{step.status:<8}{row_count_text}".rstrip())
    return steps[-1].status == SUCCESS


def _build_parser() -> ArgumentParser:
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "warehouse", help="the folder that holds the warehouse"
    )
    warehouse_parser.add_argument(
        "--name", default="clinic", help="the prefix of its catalog namespaces"
    )
    warehouse_parser.add_argument(
        "--today", type=date.fromisoformat, help="default: the current date"
    )
    warehouse_parser.add_argument(
        "--latest-only",
        action="store_true",
        help="build and check one current row per id",
    )

    landing_parser = ArgumentParser(add_help=False)
    landing_parser.add_argument("landing", help="the folder where files are delivered")
    layout_parser = ArgumentParser(add_help=False)
    layout_parser.add_argument(
        "--layout", choices=LANDING_LAYOUTS, default="deliveries"
    )

    schedule_parser = ArgumentParser(add_help=False)
    trigger_group = schedule_parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", type=float, default=DEFAULT_INTERVAL_MINUTES, metavar="MINUTES"
    )
    trigger_group.add_argument("--once", dest="every", action="store_const", const=None)

    parser = ArgumentParser(prog="somnolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("setup", _setup, warehouse_parser)
    add_command(
        "load-lists", _load_lists, warehouse_parser, landing_parser, layout_parser
    )
    add_command(
        "ingest", _ingest, warehouse_parser, landing_parser, layout_parser
    ).add_argument("--feed", choices=FEEDS)
    add_command("backfill", _backfill, warehouse_parser, landing_parser, layout_parser)
    add_command("compact", _compact, warehouse_parser).add_argument(
        "--target-mib",
        type=int,
        default=TARGET_FILE_BYTES // MEBIBYTE,
        help="the size of a file",
    )
    add_command("erase", _erase, warehouse_parser).add_argument(
        "ids", help="a text file of one patient id a line"
    )
    add_command("build", _build, warehouse_parser)
    add_command("check", _check, warehouse_parser)
    add_command("run", _run, warehouse_parser, landing_parser, layout_parser)
    add_command(
        "watch", _watch, warehouse_parser, landing_parser, schedule_parser
    ).add_argument(
        "--whole-runs",
        action="store_true",
        help="load every feed, then build and check",
    )
    add_command("refresh", _refresh, warehouse_parser, schedule_parser).add_argument(
        "inbox"
    )
    add_command("publish-roles", _publish_roles, warehouse_parser).add_argument(
        "--roles", nargs="+", default=STANDARD_ROLES
    )
    add_command("export", _export, warehouse_parser)
    add_command("dashboard", _dashboard, warehouse_parser).add_argument(
        "--clinic", help="default: all clinics"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("query", choices=discover_queries(), metavar="QUERY")
    query_parser.add_argument(
        "data_dir", help="a folder with one <table>.parquet per feed"
    )
    query_parser.add_argument(
        "--output", help="a new folder to write to; default: show the first rows"
    )
    query_parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="how many rows to show"
    )
    return parser
