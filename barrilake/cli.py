"""Run the zone jobs, the streams and the queries. Start it with ``python -m barrilake`` or ``spark-submit``."""

import argparse
import logging
import uuid
from collections.abc import Sequence
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from barrilake.catalog import discover_queries, get_short_description
from barrilake.plans.places.diagnosis import diagnose, publish_name_lists
from barrilake.plans.quality.landed import profile_landing
from barrilake.plans.zones.exploitation import exploit
from barrilake.plans.zones.feeds import DEFAULT_SCOPE, Scope
from barrilake.plans.zones.formatting import (
    FORMATTED_DATASETS,
    audit_backfill,
    audit_zone,
    backfill,
    format_landing,
)
from barrilake.schemas import TABLE_SCHEMAS
from barrilake.session import build_session
from barrilake.sources.landing import LandingPaths, stream_files
from barrilake.sources.scratch import OUTPUT_DIR_CONFIG_KEY
from barrilake.sources.tables import TableReader, stream_parquet
from barrilake.sources.zones import Zone
from barrilake.streaming import alerts, feeds, listings
from barrilake.streaming.running import run_available_now

# Limits console output only. Reports written to a directory are stored in full.
MAX_DISPLAY_ROWS = 200

stream_listings = partial(stream_parquet, schema=TABLE_SCHEMAS["listings"])

# Stream name -> (source reader, streaming job, optional reader for the static side of a stream-static join).
STREAMS = {
    "format-listings": (stream_files, feeds.format_arriving_listings, None),
    "unemployment-totals": (stream_files, feeds.total_arriving_unemployment, None),
    "enrich-listings": (
        stream_listings,
        listings.enrich_arriving_listings,
        listings.read_newest_figures,
    ),
    "weekly-market": (
        stream_listings,
        listings.total_arriving_weeks,
        itemgetter("lookup_listings"),
    ),
    "unmatched-places": (
        stream_listings,
        listings.watch_unmatched_places,
        itemgetter("lookup_listings"),
    ),
    "price-drops": (
        partial(stream_listings, ordered=True),
        alerts.alert_on_price_drops,
        None,
    ),
}


def _landing_from_options(options: argparse.Namespace) -> LandingPaths:
    return LandingPaths(
        options.landing, **{name: getattr(options, name) for name in FORMATTED_DATASETS}
    )


def _scope_from_options(options: argparse.Namespace) -> Scope:
    return Scope(options.municipality, options.file_prefix)


def _output_report(
    name: str, report_df: DataFrame, options: argparse.Namespace
) -> None:
    if options.reports:
        report_df = Zone(report_df.sparkSession, options.reports).publish(
            name, report_df
        )
    report_df.orderBy(*report_df.columns).show(MAX_DISPLAY_ROWS, truncate=60)


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    scope = Scope(file_prefix=options.file_prefix)
    _output_report(
        "landing_profile",
        profile_landing(spark, _landing_from_options(options), scope),
        options,
    )


def _diagnose(spark: SparkSession, options: argparse.Namespace) -> None:
    formatted_zone = Zone(spark, options.formatted)
    _output_report("unmatched_keys", diagnose(formatted_zone), options)
    if options.reports:
        publish_name_lists(formatted_zone, Zone(spark, options.reports))


def _format(spark: SparkSession, options: argparse.Namespace) -> None:
    formatted_zone = Zone(spark, options.formatted, options.run_id)
    format_landing(
        _landing_from_options(options),
        formatted_zone,
        scope=_scope_from_options(options),
        keep_new_fields=options.keep_new_fields,
    )
    audit_zone(formatted_zone).show(truncate=False)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = TableReader(spark, options.tables)
    formatted_zone = Zone(spark, options.formatted, options.run_id)
    backfill(tables, formatted_zone, scope=_scope_from_options(options))
    audit_df = audit_backfill(tables, formatted_zone)
    audit_df.groupBy("dataset").sum().toDF(*audit_df.drop("source_file").columns).show(
        truncate=False
    )


def _exploit(spark: SparkSession, options: argparse.Namespace) -> None:
    exploit(
        Zone(spark, options.formatted),
        Zone(spark, options.exploitation, options.run_id),
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    _format(spark, options)
    _exploit(spark, options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    read_stream, job, read_static = STREAMS[options.name]
    static_dfs = (
        [read_static(TableReader(spark, options.tables))] if read_static else []
    )
    writer = job(read_stream(spark, options.inbox), options.output, *static_dfs)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    if options.output:
        session = spark.newSession()
        session.conf.set(OUTPUT_DIR_CONFIG_KEY, options.output)
        Zone.named(session, "reports").publish(
            options.name, query(session, options.tables)
        )
    else:
        query(spark, options.tables).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barrilake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, help_text: str, *dir_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text)
        command.set_defaults(action=action)
        for dir_option in dir_options:
            command.add_argument(f"--{dir_option}", required=True, metavar="FOLDER")
        if dir_options[0] != "formatted":
            command.add_argument(
                "--file-prefix",
                default=DEFAULT_SCOPE.file_prefix,
                help="selects the listing files",
            )
        if "landing" in dir_options:
            for dataset in FORMATTED_DATASETS:
                flag = "--" + dataset.replace("_", "-")
                default = getattr(LandingPaths, dataset)
                command.add_argument(
                    flag,
                    default=default,
                    metavar="PATH",
                    help=f"in the landing folder ({default})",
                )
        return command

    def add_zone_command(name: str, action, help_text: str, *dir_options: str) -> None:
        command = add_command(name, action, help_text, *dir_options)
        command.add_argument(
            "--run-id",
            default=uuid.uuid4().hex,
            help="give it again to resume a stopped run",
        )
        if name != "exploit":
            command.add_argument("--municipality", default=DEFAULT_SCOPE.municipality)
        if "landing" in dir_options:
            command.add_argument(
                "--keep-new-fields",
                action="store_true",
                help="store undeclared listing fields too",
            )

    def add_report_command(name: str, action, help_text: str, dir_option: str) -> None:
        command = add_command(name, action, help_text, dir_option)
        command.add_argument(
            "--reports", metavar="FOLDER", help="store all findings there"
        )

    add_zone_command(
        "format", _format, "landed files to the formatted zone", "landing", "formatted"
    )
    add_zone_command(
        "backfill",
        _backfill,
        "archived rows to the formatted zone",
        "tables",
        "formatted",
    )
    add_zone_command(
        "exploit",
        _exploit,
        "formatted zone to exploitation zone",
        "formatted",
        "exploitation",
    )
    add_zone_command(
        "refresh",
        _refresh,
        "format, then exploit",
        "landing",
        "formatted",
        "exploitation",
    )
    add_report_command("profile", _profile, "what the landed files hold", "landing")
    add_report_command(
        "diagnose",
        _diagnose,
        "the keys of a formatted zone that fail to match",
        "formatted",
    )

    stream_parser = subparsers.add_parser("stream", help="run a streaming job")
    stream_parser.set_defaults(action=_stream)
    stream_subparsers = stream_parser.add_subparsers(dest="name", required=True)
    for name, (_, job, read_static) in STREAMS.items():
        command = stream_subparsers.add_parser(name, help=get_short_description(job))
        for dir_option in (
            ("inbox", "output", "tables") if read_static else ("inbox", "output")
        ):
            command.add_argument(f"--{dir_option}", required=True, metavar="FOLDER")
        command.add_argument(
            "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
        )

    query_parser = subparsers.add_parser(
        "query", help="run a query on the source tables"
    )
    query_parser.set_defaults(action=_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("--tables", required=True, metavar="FOLDER")
    query_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="keep the result there, with all that the query stores",
    )

    subparsers.add_parser("list", help="list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {get_short_description(query)}")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("barrilake").setLevel(logging.INFO)
        options.action(build_session(f"barrilake {options.command}"), options)
