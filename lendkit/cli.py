"""Build, load, update and query a loan warehouse."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lendkit import catalog
from lendkit.dashboards import extracts
from lendkit.functions.loans import GOOD_STATUSES
from lendkit.models import scoring, segments
from lendkit.plans import build, dimensions, feed, setup
from lendkit.quality import delivery_checks, previews, repair
from lendkit.reports import pack, views
from lendkit.schema import EXPORT, FACT, FEED, STAR_TABLES
from lendkit.session import build_session
from lendkit.sources import csv_files
from lendkit.sources.database import Database, LoadLimits
from lendkit.sources.warehouse import Warehouse, read_parquet_paths
from lendkit.streaming import ingest, monitors
from lendkit.streaming.batches import read_feed_stream

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 50

MONITORS = {
    "risk-by-grade": monitors.start_risk_by_grade,
    "payment-alerts": monitors.start_payment_alerts,
    "daily-quality": monitors.start_daily_quality,
    "watch-list": monitors.start_watch_list,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("lendkit").setLevel(logging.INFO)
    arguments.run(arguments)


def list_queries(_: Arguments) -> None:
    """List the built-in queries."""
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:<31}{query.__doc__.splitlines()[0]}")


def run_query(arguments: Arguments) -> None:
    """Run a built-in query on a warehouse and show or save the result."""
    query = catalog.get_all_queries()[arguments.name]
    result_df = query(build_session(), arguments.warehouse, **arguments.parameters)
    _show_or_save(result_df, arguments.output)


def run_sql(arguments: Arguments) -> None:
    """Run a SQL statement against a warehouse's six tables and seven report views."""
    warehouse = _open_warehouse(arguments.warehouse)
    views.register_temp_views(warehouse.star())
    views.publish_views(warehouse, temporary=True)
    _show_or_save(warehouse.spark.sql(arguments.statement), arguments.output)


def publish_views(arguments: Arguments) -> None:
    """Create the seven report views in the Spark catalog. They reflect warehouse updates."""
    views.publish_views(_open_warehouse(arguments.warehouse))


def build_star(arguments: Arguments) -> None:
    """Rebuild the star schema from a flat Parquet loan export, replacing existing tables."""
    warehouse = _open_warehouse(arguments.warehouse)
    export_df = read_parquet_paths(warehouse.spark, EXPORT, [arguments.export])
    build.build_star(export_df, warehouse, good_statuses=arguments.good_statuses)


def extend_dimensions(arguments: Arguments) -> None:
    """Add an export's new purposes, ownership types and statuses to the dimension tables."""
    warehouse = _open_warehouse(arguments.warehouse)
    export_df = read_parquet_paths(warehouse.spark, EXPORT, [arguments.export])
    members_df = dimensions.extend_dimensions(warehouse.star(), export_df, warehouse)
    _show_or_save(members_df.where("is_new"), arguments.output)


def check_csv(arguments: Arguments) -> None:
    """Report column violations and duplicate keys in a CSV directory without loading it."""
    with csv_files.open_delivery(
        build_session(), arguments.folder, required=[FACT]
    ) as delivery:
        check_results = {
            "column_violations": delivery_checks.column_violations(
                delivery.fact_lines, FACT
            ),
            "duplicate_keys": delivery_checks.duplicate_keys(delivery),
        }
        for name, df in check_results.items():
            _show_or_save(df, arguments.output and f"{arguments.output}/{name}.parquet")


def load_csv(arguments: Arguments) -> None:
    """Replace the star schema tables from a CSV directory, creating the warehouse if needed."""
    setup.set_up_warehouse(
        build_session(), arguments.folder, arguments.warehouse
    ).show()
    _open_warehouse(arguments.warehouse).read("load_report").show()


def check_feed(arguments: Arguments) -> None:
    """Preview which columns of existing loans a Parquet feed would change, without merging it."""
    warehouse = _open_warehouse(arguments.warehouse)
    feed_df = read_parquet_paths(warehouse.spark, FEED, [arguments.feed])
    _show_or_save(
        previews.feed_change_summary(warehouse.read(FACT), feed_df), arguments.output
    )


def merge_feed(arguments: Arguments) -> None:
    """Merge a Parquet loan feed into the fact table."""
    warehouse = _open_warehouse(arguments.warehouse)
    feed_df = read_parquet_paths(warehouse.spark, FEED, [arguments.feed])
    merge = feed.insert_new_loans if arguments.insert_only else feed.upsert_latest
    merge(warehouse, feed_df, warehouse)
    warehouse.read("feed_report").show()


def bucket_loans(arguments: Arguments) -> None:
    """Set the number of buckets for the fact table."""
    _open_warehouse(arguments.warehouse).bucket_loans(arguments.count)


def list_replaced(arguments: Arguments) -> None:
    """List the directories of superseded star schema tables, which can be cleaned up."""
    warehouse = _open_warehouse(arguments.warehouse)
    for table in STAR_TABLES:
        for path in warehouse.all_paths(table.name)[1:]:
            print(path)


def repair_labels(arguments: Arguments) -> None:
    """Repair corrupted dashes in the debt-to-income and income band labels."""
    warehouse = _open_warehouse(arguments.warehouse)
    repair.repair_band_labels(warehouse, warehouse, arguments.dash)
    _show_or_save(warehouse.read("label_counts"), arguments.output)


def reclassify(arguments: Arguments) -> None:
    """Update a loan status's at-risk flag and show the effect on each grade."""
    warehouse = _open_warehouse(arguments.warehouse)
    old_star = warehouse.star()
    status_df = repair.reclassify_status(
        old_star, warehouse, arguments.status, arguments.at_risk
    )
    repair.reclassification_effect(old_star, status_df).show()


def publish_reports(arguments: Arguments) -> None:
    """Write the 22 analyses, the loan detail and the slicer summary as tables."""
    star = _open_warehouse(arguments.warehouse).star()
    target = _open_warehouse(arguments.target)
    pack.write_report_pack(star, target)
    extracts.export_loan_detail(star, target)
    extracts.export_slicer_summary(star, target)


def fit_models(arguments: Arguments) -> None:
    """Fit and save the risk model, the pricing model and the borrower segments."""
    star = _open_warehouse(arguments.warehouse).star()
    target = _open_warehouse(arguments.target)
    scoring.fit_and_save(star, target)
    target.replace("borrower_segments", segments.segment_borrowers(star.fact, target))


def score_feed(arguments: Arguments) -> None:
    """Score a feed's new loans with the saved models and write scores to the model directory."""
    star = _open_warehouse(arguments.warehouse).star()
    models = _open_warehouse(arguments.models)
    feed_df = read_parquet_paths(models.spark, FEED, [arguments.feed])
    models.replace(scoring.SCORES_TABLE, scoring.score_new_loans(star, feed_df, models))


def export_csv(arguments: Arguments) -> None:
    """Export the star schema tables as CSV files to a new directory."""
    csv_files.write_star_csv(
        _open_warehouse(arguments.warehouse).star(), arguments.folder
    )


def export_database(arguments: Arguments) -> None:
    """Export the star schema over JDBC, using the password in LENDKIT_DATABASE_PASSWORD if set."""
    warehouse = _open_warehouse(arguments.warehouse)
    credentials = {
        "user": arguments.user,
        "password": os.environ.get("LENDKIT_DATABASE_PASSWORD"),
    }
    properties = {name: value for name, value in credentials.items() if value}
    limits = LoadLimits(
        arguments.max_connections, arguments.batch_size, arguments.rows_per_commit
    )
    database = Database(warehouse.spark, arguments.url, properties, limits)
    database.load_star(warehouse.star(), arguments.with_detail).show()


def stream_csv(arguments: Arguments) -> None:
    """Stage fact CSV files as they arrive in a directory."""
    target = _open_warehouse(arguments.target)
    ingest.start_csv_ingest(
        arguments.folder, target, every=arguments.every
    ).awaitTermination()


def stream_feed(arguments: Arguments) -> None:
    """Upsert each loan's latest state as feed files arrive in a directory."""
    feed_df = read_feed_stream(build_session(), arguments.feed)
    ingest.start_feed_upsert(
        feed_df, _open_warehouse(arguments.target), arguments.every
    ).awaitTermination()


def monitor_feed(arguments: Arguments) -> None:
    """Update a summary, alerts or a watch list as feed files arrive in a directory."""
    feed_df = read_feed_stream(build_session(), arguments.feed)
    star = _open_warehouse(arguments.warehouse).star()
    start_monitor = MONITORS[arguments.kind]
    start_monitor(
        feed_df, star, _open_warehouse(arguments.target), every=arguments.every
    ).awaitTermination()


def _open_warehouse(path: str) -> Warehouse:
    return Warehouse(build_session(), path)


def _show_or_save(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("list", list_queries)
    query_parser = add_command("query", run_query, "warehouse")
    query_parser.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    query_parser.add_argument(
        "--parameters", type=json.loads, default={}, help="as a JSON object"
    )
    add_command("sql", run_sql, "warehouse", "statement")

    add_command("build", build_star, "export", "warehouse").add_argument(
        "--good-statuses",
        nargs="+",
        default=GOOD_STATUSES,
        help="those that aren't at risk",
    )
    add_command("extend-dimensions", extend_dimensions, "export", "warehouse")
    add_command("check-csv", check_csv, "folder")
    add_command("load-csv", load_csv, "folder", "warehouse")
    add_command("check-feed", check_feed, "feed", "warehouse")
    add_command("merge-feed", merge_feed, "feed", "warehouse").add_argument(
        "--insert-only",
        action="store_true",
        help="add new loans and leave stored ones alone",
    )
    add_command("bucket-loans", bucket_loans, "warehouse").add_argument(
        "count", type=int, help="about one bucket per 500 MB of the fact table"
    )
    add_command("list-replaced", list_replaced, "warehouse")
    add_command("repair-labels", repair_labels, "warehouse").add_argument(
        "--dash", default="–", help="by default the en dash, which the reports expect"
    )
    add_command("reclassify", reclassify, "warehouse", "status").add_argument(
        "--at-risk", action=argparse.BooleanOptionalAction, required=True
    )

    add_command("publish-views", publish_views, "warehouse")
    add_command("publish-reports", publish_reports, "warehouse", "target")
    add_command("fit-models", fit_models, "warehouse", "target")
    add_command("score-feed", score_feed, "feed", "warehouse", "models")
    add_command("export-csv", export_csv, "warehouse", "folder")
    export_parser = add_command("export-database", export_database, "warehouse", "url")
    export_parser.add_argument("--user")
    export_parser.add_argument(
        "--with-detail", action="store_true", help="add the flat loan detail"
    )
    for name, default in vars(LoadLimits()).items():
        export_parser.add_argument(
            f"--{name.replace('_', '-')}", type=int, default=default
        )

    for name in (
        "query",
        "sql",
        "extend-dimensions",
        "check-csv",
        "check-feed",
        "repair-labels",
    ):
        subparsers.choices[name].add_argument(
            "--output",
            help=f"a new folder for the whole result; else {MAX_DISPLAY_ROWS} rows are shown",
        )

    stream_parsers = [
        add_command("stream-csv", stream_csv, "folder", "target"),
        add_command("stream-feed", stream_feed, "feed", "target"),
        add_command("monitor-feed", monitor_feed, "feed", "warehouse", "target"),
    ]
    stream_parsers[-1].add_argument("--kind", choices=MONITORS, required=True)
    for stream_parser in stream_parsers:
        stream_parser.add_argument(
            "--every", help="such as '5 minutes'; by default, catch up and end"
        )
    return parser
