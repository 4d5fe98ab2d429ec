"""Command-line interface. A topic is ``kafka://host:port/name`` or a Parquet directory."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from inspect import signature
from pathlib import Path
from zoneinfo import available_timezones

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatledger.operators import analyst, audits, cells, maintenance
from heatledger.operators.decode import decode_readings, extract_payload
from heatledger.operators.rows import TIME_PATTERNS, from_text_rows
from heatledger.plans import all_queries
from heatledger.schemas import CELLS, READINGS, SAVED_OFFSETS, TEXT_ROWS
from heatledger.session import build_session
from heatledger.sources import catalog
from heatledger.sources.files import companion_path
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.mapped_table import TableMapping
from heatledger.sources.stores import (
    load_text_store,
    open_quarantine,
    open_text_store,
    read_text_store,
)
from heatledger.sources.tables import stream_files
from heatledger.sources.topics import open_topic, read_topic
from heatledger.streaming import alerts, ingest, relays, summaries

CommandResult = DataFrame | StreamingQuery | None
Command = Callable[[SparkSession, Namespace], CommandResult]
Job = Callable[..., StreamingQuery]

_TOPIC_ARGS = ("flat_topic", "envelope_topic")

# Command name -> (streaming job, input arguments that precede the target).
STREAM_JOBS: dict[str, tuple[Job, Sequence[str]]] = {
    "ingest": (ingest.ingest_stream, ["topic"]),
    "enveloped-ingest": (ingest.ingest_enveloped, ["envelope_topic"]),
    "typed-ingest": (ingest.resume_ingest, ["topic"]),
    "device-table": (ingest.device_table_stream, ["topic"]),
    "both-formats": (ingest.ingest_both_formats, _TOPIC_ARGS),
    "payloads": (relays.deliver_payloads, ["topic"]),
    "archive": (relays.archive_topic, ["topic"]),
    "bridge": (relays.bridge_envelopes, ["envelope_topic"]),
    "drop-retries": (relays.drop_retries, ["topic"]),
    "publish-stream": (relays.publish_stream, ["readings"]),
    "latest-readings": (summaries.latest_readings, ["readings"]),
    "daily-summary": (summaries.daily_summary, ["topic"]),
    "hourly-close": (summaries.hourly_close, ["topic"]),
    "sliding-windows": (summaries.sliding_windows, ["readings"]),
    "match-topics": (summaries.match_topics, _TOPIC_ARGS),
    "sessions": (alerts.reporting_sessions, ["readings"]),
    "heat-episodes": (alerts.heat_episodes, ["readings"]),
    "record-highs": (alerts.record_highs, ["readings"]),
    "silent-devices": (alerts.silent_devices, ["topic"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a single command. Arguments are validated before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("heatledger").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(f"heatledger {args.command}"), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        error_summary = str(error).strip().partition("\n")[0]
        parser.exit(1, f"heatledger {args.command}: {error_summary}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="heatledger", description=__doc__.replace("``", ""))
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *positional: str, help_from: Callable | None = None
    ):
        summary = (help_from or handler).__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        if signature(handler).return_annotation == "DataFrame":
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
        return subparser

    stream_parsers = {
        name: add_command(
            name,
            partial(_run_stream_job, job, inputs),
            *inputs,
            "target",
            help_from=job,
        )
        for name, (job, inputs) in STREAM_JOBS.items()
    }
    for name, (job, inputs) in STREAM_JOBS.items():
        _add_stream_options(stream_parsers[name], job)
        if "readings" not in inputs:
            stream_parsers[name].add_argument(
                "--starting", choices=["earliest", "latest"], default="earliest"
            )
    for name in ("ingest", "enveloped-ingest"):
        stream_parsers[name].add_argument(
            "--zone",
            type=_validate_timezone,
            default="UTC",
            help="zone of stored times",
        )
    stream_parsers["ingest"].add_argument(
        "--pattern", choices=TIME_PATTERNS, default="local", help="form of stored times"
    )
    stream_parsers["device-table"].add_argument(
        "--mapping", type=Path, help="JSON file with a mapping"
    )

    catch_up_parser = add_command(
        "catch-up", _catch_up, "topic", "saved_offsets", "reader", "store"
    )
    _add_stream_options(catch_up_parser, ingest.catch_up_ingest)

    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    add_command("publish", _publish, "readings", "topic")
    add_command("rekey", _rekey, "topic", "target").add_argument(
        "--partitions", type=int, default=12
    )
    add_command("report", _report, "topic", "store").add_argument(
        "--day", required=True, **date_kwargs
    )
    ask_parser = add_command("ask", _run_analyst_query, "store")
    ask_parser.add_argument("question", choices=analyst.QUESTIONS)
    ask_parser.add_argument("--day", **date_kwargs)
    sql_parser = add_command("sql", _sql, "store", "statement")
    sql_parser.add_argument(
        "--name", default="readings", help="the store's name in the statement"
    )
    sql_parser.add_argument(
        "--cell-names", action="store_true", help="name the columns like the cells"
    )

    load_parser = add_command("load", _load, "export", "store")
    load_parser.add_argument(
        "--cells", action="store_true", help="the export has one row per cell"
    )
    add_command("upsert", _upsert, "readings", "store")
    add_command("backfill", _backfill, "topic", "store")
    add_command("reconcile", _reconcile, "topic", "store")
    add_command("audit", _audit, "store")
    add_command("rebuild", _rebuild, "store")
    add_command("replay-quarantine", _replay_quarantine, "store")
    add_command("migrate-times", _migrate_times, "store")
    add_command("expire", _expire, "store").add_argument(
        "--before", required=True, **date_kwargs
    )
    add_command("bulk-load", _bulk_load, "store", "target").add_argument(
        "--ranges", type=int, default=5
    )
    add_command("show", _show, "table")
    add_command("compact", _compact, "table")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir")
    return parser


def _add_stream_options(parser: ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the job's progress"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", help="time between batches (default: %(default)s)"
    )
    trigger_group.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="stop when caught up",
    )
    parser.set_defaults(interval=signature(job).parameters["interval"].default)


def _validate_timezone(name: str) -> str:
    if name != "UTC" and name not in available_timezones():
        raise ArgumentTypeError(f"unknown time zone {name}")
    return name


def _run_stream_job(
    job: Job, inputs: Sequence[str], spark: SparkSession, args: Namespace
) -> CommandResult:
    streams = [
        (
            stream_files(spark, args.readings, READINGS)
            if name == "readings"
            else read_topic(
                spark,
                open_topic(getattr(args, name)),
                f"{args.checkpoint}/{name}",
                args.starting,
            )
        )
        for name in inputs
    ]
    options = {
        name: getattr(args, name) for name in ("zone", "pattern") if name in args
    }
    if getattr(args, "mapping", None):
        options["mapping"] = TableMapping.from_json(args.mapping.read_text())
    writes_to_topic = job in (relays.bridge_envelopes, relays.publish_stream)
    target = open_topic(args.target) if writes_to_topic else args.target
    return job(*streams, target, args.checkpoint, args.interval, **options)


def _catch_up(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Resume ingestion into a text store from a consumer's last committed offsets."""
    offsets_df = spark.read.schema(SAVED_OFFSETS).parquet(args.saved_offsets)
    return ingest.catch_up_ingest(
        open_topic(args.topic),
        offsets_df,
        args.reader,
        args.store,
        args.checkpoint,
        args.interval,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of typed readings to a topic, keyed by device."""
    readings_df = spark.read.schema(READINGS).parquet(args.readings)
    relays.publish_readings(readings_df, open_topic(args.topic))


def _rekey(spark: SparkSession, args: Namespace) -> None:
    """Copy messages to a new topic, keyed by the device in each payload."""
    target = replace(open_topic(args.target), partitions=args.partitions)
    relays.rekey_topic(open_topic(args.topic).read(spark), target)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Batch-load a topic into a text store and produce a per-device report."""
    return ingest.ingest_and_report(
        open_topic(args.topic).read(spark), args.store, args.day
    )


def _run_analyst_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined analyst query on any readings table."""
    return analyst.run_analyst_query(
        KeyedTable.open(spark, args.store), args.question, args.day
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on any readings table, with daily summaries available as ``<name>_daily``."""
    if args.cell_names:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        catalog.register_with_cell_names(read_text_store(spark, args.store), args.name)
    else:
        catalog.register_table(KeyedTable.open(spark, args.store), args.name)
    return spark.sql(args.statement)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a Parquet export of rows or cells into a text store."""
    export_df = spark.read.schema(CELLS if args.cells else TEXT_ROWS).parquet(
        args.export
    )
    load_text_store(
        cells.rows_from_cells(export_df) if args.cells else export_df, args.store
    )


def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert typed readings into a text store and count the rows by outcome."""
    readings_df = spark.read.schema(READINGS).parquet(args.readings)
    merged_df = maintenance.upsert_readings(
        readings_df, open_text_store(spark, args.store)
    )
    return merged_df.groupBy("outcome").count()


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill a text store with missing readings from a topic."""
    decoded_df = decode_readings(extract_payload(open_topic(args.topic).read(spark)))
    return maintenance.backfill(decoded_df, open_text_store(spark, args.store))


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile a text store against its source topic for each device."""
    return audits.reconcile(
        open_topic(args.topic).read(spark), read_text_store(spark, args.store)
    )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows of a text store that do not match their raw message."""
    return audits.audit_rows(read_text_store(spark, args.store))


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild a text store from its raw messages and count the rows by outcome."""
    rebuilt_df = maintenance.rebuild_from_raw(open_text_store(spark, args.store))
    return rebuilt_df.groupBy("outcome").count()


def _replay_quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move enveloped messages from a text store's quarantine to ``<store>_recovered``."""
    ingested_df = from_text_rows(read_text_store(spark, args.store))
    quarantine = open_quarantine(spark, args.store)
    return maintenance.replay_quarantine(
        quarantine, ingested_df, companion_path(args.store, "recovered")
    )


def _migrate_times(spark: SparkSession, args: Namespace) -> None:
    """Migrate a text store's local timestamps to the format with a UTC offset."""
    store = open_text_store(spark, args.store)
    store.upsert(
        maintenance.migrate_time_text(store.read()).filter("migrated"), unique=True
    )


def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace a text store's expired rows with daily summaries."""
    return maintenance.expire_rows(open_text_store(spark, args.store), args.before)


def _bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Export a text store as sorted cells in balanced key ranges."""
    cells.write_bulk_load(read_text_store(spark, args.store), args.target, args.ranges)


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print or export the current rows of any table maintained by a job."""
    return KeyedTable.open(spark, args.table).read()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's changes into monthly partitions and list the superseded paths."""
    table = KeyedTable.open(spark, args.table)
    table.compact()
    for path in table.superseded():
        print(path)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on the tables in a data directory."""
    return all_queries()[args.name](spark, args.data_dir)
