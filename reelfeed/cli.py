"""Turn delivered title files and a live rating feed into a title catalog."""

import logging
import signal
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelfeed.definitions import get_all_queries, get_live_jobs
from reelfeed.operators.envelopes import BULK_ENVELOPE_SIZE
from reelfeed.plans import archive_upkeep, dumps, publishing
from reelfeed.plans.full_run import run_all_stages
from reelfeed.plans.loading import load_new_entries
from reelfeed.reporting import log_count_and_preview
from reelfeed.schemas import (
    RATING_FIELDS,
    RATINGS_FILE,
    SOURCE_COLUMN,
    TITLE_FIELDS,
    TITLES_FILE,
)
from reelfeed.session import build_session
from reelfeed.sinks.documents import MongoCollection, json_collection
from reelfeed.sinks.tables import StableTable, Table, Target
from reelfeed.sources import archives
from reelfeed.sources.dataset import follow_update_log
from reelfeed.sources.delivered import resolve_inputs
from reelfeed.sources.topics import FolderTopic, KafkaTopic, Topic
from reelfeed.streaming.archiver import archive_messages
from reelfeed.streaming.catalog import refresh_catalog
from reelfeed.streaming.runner import DEFAULT_INTERVAL, Schedule
from reelfeed.workspace import Live

logger = logging.getLogger(__name__)

# A command returns a true value if it has finished, but not all of its work succeeded.
Command = Callable[[SparkSession, Namespace], bool | None]

RECORD_KINDS = {"titles": TITLE_FIELDS, "ratings": RATING_FIELDS}


def publish(spark: SparkSession, args: Namespace) -> bool:
    """Send the records of tab-separated files to a topic as JSON messages."""
    topic = _build_topic(spark, args, args.topic)
    run = publishing.publish(
        spark, topic, args.files, args.dir, envelope_size=args.pack
    )
    return bool(run.unreadable) or not run.files


def archive(spark: SparkSession, args: Namespace) -> None:
    """Follow a topic, and append each message to the archive of its source file."""
    messages = _build_topic(spark, args, args.topic).follow()
    archive_messages(
        messages, archives.ArchiveFolder(spark, args.archives), _build_schedule(args)
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Follow the live topic, and rebuild the catalog from the archives for each micro-batch."""
    refresh_catalog(
        args.titles,
        args.ratings,
        _build_topic(spark, args, args.topic).follow(),
        _build_target(spark, args),
        _build_schedule(args),
        append=args.append,
        run_log=Table(spark, args.run_log) if args.run_log else None,
    )


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Publish, archive, send the feed and build the catalog, starting from empty topics."""
    run = run_all_stages(
        spark, args.bulk_files, args.feed_files, args.work, _build_target(spark, args)
    )
    logger.info("the topics and archives of this run are in %s", run)


def load(spark: SparkSession, args: Namespace) -> None:
    """Copy the entries of a drop folder whose names the target folder lacks."""
    load_new_entries(spark, args.source, args.target)


def publish_changes(spark: SparkSession, args: Namespace) -> None:
    """Send only what each of several successive ratings files adds or changes."""
    inputs = resolve_inputs(spark, args.files)
    topic = _build_topic(spark, args, args.topic)
    log_count_and_preview(
        "changes", dumps.publish_rating_changes(spark, inputs, topic, args.already_sent)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Reduce an archive, in place, to the last record of each key."""
    table = archives.archive_table(spark, args.archive)
    archive_upkeep.compact_in_place(table, (*RECORD_KINDS[args.kind], SOURCE_COLUMN))


def flatten(spark: SparkSession, args: Namespace) -> None:
    """Store the records of an archive as a Parquet table."""
    fields = (*RECORD_KINDS[args.kind], SOURCE_COLUMN)
    archive_upkeep.flatten_archive(args.archive, Table(spark, args.output), fields)


def export(spark: SparkSession, args: Namespace) -> None:
    """Restore tab-separated files from an archive."""
    lines = archives.read_lines(spark, args.archive)
    archive_upkeep.export_archive(lines, args.output, RECORD_KINDS[args.kind])


def reroute(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic record by record, splitting envelopes of mixed sources."""
    messages = _build_topic(spark, args, args.topic).read()
    archive_upkeep.reroute(messages, archives.ArchiveFolder(spark, args.archives))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Append the title and rating records that a topic has and the archives lack."""
    messages = _build_topic(spark, args, args.topic).read()
    folder = archives.ArchiveFolder(spark, args.archives)
    for name, fields in ((TITLES_FILE, TITLE_FIELDS), (RATINGS_FILE, RATING_FIELDS)):
        missing = archive_upkeep.backfill(messages, name, fields, folder.of_file(name))
        log_count_and_preview(f"keys of {name} that lacked records", missing)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run one of the other streaming jobs on live input."""
    given = {"bulk_messages": args.bulk_topic, "update_messages": args.live_topic}
    topics = {
        name: _build_topic(spark, args, topic) for name, topic in given.items() if topic
    }
    streams = {name: topic.follow() for name, topic in topics.items()}
    if args.update_log:
        streams["rating_updates"] = follow_update_log(spark, args.update_log)
    live = Live(args.work, streams, topics, args.interval)
    _output_result(get_live_jobs()[args.name](spark, args.data, live), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a job, audit, report or model over a folder of recorded tables."""
    _output_result(get_all_queries()[args.name](spark, args.data), args)


def _build_topic(spark: SparkSession, args: Namespace, name: str) -> Topic:
    if args.bootstrap_servers:
        options = dict(args.kafka_option)
        return KafkaTopic(
            spark, args.bootstrap_servers, name, args.max_per_batch, options
        )
    return FolderTopic(spark, name, args.max_per_batch)


def _build_target(spark: SparkSession, args: Namespace) -> Target:
    if args.mongo_uri:
        database, _, collection = args.target.partition(".")
        return MongoCollection(spark, args.mongo_uri, database, collection)
    if args.json:
        return json_collection(spark, args.target)
    return (StableTable if args.stable else Table)(spark, args.target)


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.interval)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _build_option_groups() -> dict[str, ArgumentParser]:
    names = ("broker", "topic", "timing", "stream", "target", "archive", "result")
    groups = {name: ArgumentParser(add_help=False) for name in names}

    option = groups["broker"].add_argument
    option(
        "--bootstrap-servers", help="Kafka's servers; without them, a topic is a folder"
    )
    option(
        "--max-per-batch",
        type=int,
        help="messages (Kafka) or files (folder) per micro-batch",
    )
    option(
        "--kafka-option",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="for the connector, such as kafka.security.protocol=SSL; may be repeated",
    )
    groups["topic"].add_argument(
        "--topic", required=True, help="the topic's name or folder"
    )

    option = groups["timing"].add_mutually_exclusive_group().add_argument
    option(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="time between micro-batches (%(default)s)",
    )
    option(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="catch up, then end",
    )
    groups["stream"].add_argument(
        "--checkpoint", required=True, help="folder of saved progress"
    )

    groups["target"].add_argument(
        "--target", required=True, help="folder, or DATABASE.COLLECTION"
    )
    option = groups["target"].add_mutually_exclusive_group().add_argument
    option("--mongo-uri", help="store the catalog in this MongoDB")
    option(
        "--json", action="store_true", help="store JSON documents instead of Parquet"
    )
    option(
        "--stable",
        action="store_true",
        help="let scans outlast a refresh; bars plain readers",
    )

    groups["archive"].add_argument("archive", help="the archive's path")
    groups["archive"].add_argument("--kind", choices=RECORD_KINDS, required=True)
    groups["result"].add_argument(
        "--output", help="new Parquet folder; by default, show 20 rows"
    )
    return groups


def build_parser() -> ArgumentParser:
    """One subcommand per command function, with the function's docstring as its help."""
    parser = ArgumentParser(prog="reelfeed", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    groups = _build_option_groups()

    def command(run: Command, *group_names: str) -> Callable:
        """Add a subcommand with these shared options. Returns the way to add its own ones."""
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            parents=[groups[name] for name in group_names],
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    _add_main_jobs(command)
    _add_maintenance_jobs(command)
    _add_named_jobs(command)
    commands.add_parser("list", help="Say what each query returns.").set_defaults(
        run=None
    )
    return parser


def _add_main_jobs(command: Callable) -> None:
    option = command(publish, "topic", "broker")
    option("--files", nargs="+", default=[], help="files to publish")
    option("--dir", help="folder whose .tsv files are published too")
    option(
        "--pack",
        nargs="?",
        type=int,
        const=BULK_ENVELOPE_SIZE,
        metavar="SIZE",
        help="send envelopes of SIZE records (%(const)s) instead of bare messages",
    )

    option = command(archive, "topic", "broker", "stream", "timing")
    option("--archives", required=True, help="folder of the archives")

    option = command(refresh, "topic", "broker", "stream", "timing", "target")
    option("--titles", required=True, help="the title archive")
    option("--ratings", required=True, help="the archive of the baseline ratings")
    option(
        "--append",
        action="store_true",
        help="keep the catalogs of earlier micro-batches",
    )
    option("--run-log", help="table that gets one entry per micro-batch")

    option = command(run_all, "target")
    option(
        "--bulk-files",
        nargs="+",
        required=True,
        help=f"{TITLES_FILE} and {RATINGS_FILE}",
    )
    option(
        "--feed-files",
        nargs="+",
        required=True,
        help="ratings files to send as the live feed",
    )
    option("--work", required=True, help="folder for the run's topics and archives")


def _add_maintenance_jobs(command: Callable) -> None:
    option = command(load)
    option("source", help="the drop folder")
    option("target", help="the folder in the store")

    option = command(publish_changes, "topic", "broker")
    option("files", nargs="+", help="ratings files, oldest first")
    option(
        "--already-sent",
        type=int,
        default=0,
        metavar="N",
        help="only compare the first N",
    )

    command(compact, "archive")
    command(flatten, "archive")("--output", required=True, help="the table's folder")
    command(export, "archive")(
        "--output", required=True, help="new folder for the files"
    )
    for upkeep in (reroute, backfill):
        command(upkeep, "topic", "broker")(
            "--archives", required=True, help="folder of archives"
        )


def _add_named_jobs(command: Callable) -> None:
    option = command(follow, "broker", "timing", "result")
    option("name", choices=get_live_jobs(), metavar="JOB", help="%(choices)s")
    option(
        "--work", required=True, help="folder of the job's tables and saved progress"
    )
    option(
        "--data", default=".", help="folder of the static tables, if the job needs any"
    )
    option("--bulk-topic", help="the topic of title and rating files")
    option("--live-topic", help="the topic of rating updates")
    option("--update-log", help="folder of the feed's log")

    option = command(query, "result")
    option(
        "name", choices=get_all_queries(), metavar="QUERY", help="see the list command"
    )
    option("--data", required=True, help="folder of the recorded tables")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns the exit status, which is 0 only if all of it succeeded."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, function in get_all_queries().items():
            print(f"{name:28} {function.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelfeed").setLevel(logging.INFO)
    try:
        spark = build_session(f"reelfeed {args.run.__name__}")
        # PySpark's own handler calls into the JVM, which breaks the call that awaits a stream.
        signal.signal(signal.SIGINT, signal.default_int_handler)
        return 1 if args.run(spark, args) else 0
    except KeyboardInterrupt:
        logger.info("%s was stopped", args.run.__name__)
        return 128 + signal.SIGINT
    except Exception:
        logger.exception("%s failed", args.run.__name__)
        return 1
