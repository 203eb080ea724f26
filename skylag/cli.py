"""The command line: `python -m skylag --help`."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skylag import catalog
from skylag.config import (
    RankingService,
    connector_from_config,
    mirror_from_config,
    read_toml,
)
from skylag.plans.ingest import load_csv_lines, publish_lines, replay_flights_to_topic
from skylag.scratch import temporary_scratch
from skylag.session import build_session
from skylag.sinks.stores import Stores
from skylag.sinks.tables import Table
from skylag.sources.exports import read_lines
from skylag.sources.shards import open_stream
from skylag.sources.topics import Topic, open_topic
from skylag.streaming.closing import ClosingJob
from skylag.streaming.job import StreamJob
from skylag.streaming.rankings import rank_exported_routes
from skylag.streaming.records import START_POSITIONS, subscribe
from skylag.streaming.tokens import start_token_store

MAX_DISPLAY_ROWS = 50

_ARGUMENTS = {
    "data_dir": {"help": "the folder that holds the stored tables"},
    "exports": {"help": "an export file, or a folder of them"},
    "topic": {"help": "kafka://servers/name, or a folder that stands in for a topic"},
    "folder": {"help": "the job's own folder; starting on it again resumes the job"},
    "quarantine": {"help": "the folder to which unusable lines are added"},
    "output": {"help": "a new folder for the result"},
    "application": {"help": "the name under which the read position is recorded"},
    "stream": {"help": "the name of the sharded stream"},
    "location": {"help": "the folder that holds the stream, or a connector's endpoint"},
    "table": {"help": "a table within a job's folder, such as FOLDER/stores"},
    "store": {"help": "the name of a store, such as route_carrier"},
    "prefix": {
        "nargs": "?",
        "default": "",
        "help": "show only the keys that start like this",
    },
    "config": {"type": read_toml, "help": "a TOML file like examples/rankings.toml"},
    "--config": {
        "type": read_toml,
        "default": {},
        "help": "a TOML file of connection settings",
    },
    "--folder": {"help": "where a job that maintains tables keeps them between runs"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--show": {
        "action": "store_true",
        "help": "afterwards, show some rows of the result",
    },
    "--final": {
        "action": "store_true",
        "help": "the input has ended: emit the last open days",
    },
    "--target": {
        "help": "where applications keep their folders (default: spark.checkpoint.dir)"
    },
    "--start": {"choices": START_POSITIONS, "default": "earliest"},
    "--interval": {
        "help": "keep running, say every '2 seconds' (default: drain and stop)"
    },
}


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _open_topic_from_args(given: Namespace) -> Topic:
    return open_topic(given.topic, given.config.get("topic_options"))


def _create_job(
    kind: type[StreamJob], spark: SparkSession, given: Namespace, **more: object
) -> StreamJob:
    offered = {"mirror": mirror_from_config(given.config), **more}
    extras = {
        name: value
        for name, value in offered.items()
        if catalog.accepts_parameter(kind, name)
    }
    return kind(spark, given.folder, **extras)


def run(spark: SparkSession, given: Namespace) -> None:
    """Run one job over the stored tables."""
    job = catalog.discover_table_jobs()[given.job]
    if given.folder and not catalog.accepts_parameter(job, "output_dir"):
        raise SystemExit(f"{given.job} keeps no tables; use --save for its result")
    with temporary_scratch(spark):
        result = job(
            spark,
            given.data_dir,
            **{"output_dir": given.folder} if given.folder else {},
        )
        if given.save:
            result.write.parquet(given.save)
        else:
            _show(result)


def publish(spark: SparkSession, given: Namespace) -> None:
    """Publish export files to a topic, one JSON message per line."""
    receipt = publish_lines(
        read_lines(spark, given.exports), _open_topic_from_args(given), given.quarantine
    )
    print(f"sent {receipt.sent} messages, quarantined {receipt.quarantined} lines")


def replay(spark: SparkSession, given: Namespace) -> None:
    """Publish the stored flight history to a topic again."""
    replay_flights_to_topic(spark, given.data_dir, _open_topic_from_args(given))


def load(spark: SparkSession, given: Namespace) -> None:
    """Load export files as CSV into a table, with malformed lines set aside."""
    loaded = load_csv_lines(read_lines(spark, given.exports), given.output)
    print(
        f"loaded {loaded.accepted.count()} flights, quarantined {loaded.quarantined.count()}"
    )


def chain(spark: SparkSession, given: Namespace) -> None:
    """Publish export files, then rank the carriers of the watched routes into their store."""
    job = rank_exported_routes(
        read_lines(spark, given.exports), _open_topic_from_args(given), given.folder
    )
    _show(job.stored_means().orderBy("item_key"))


def rankings(spark: SparkSession, given: Namespace) -> None:
    """Keep the delay rankings that a configuration names."""
    job = RankingService.from_settings(given.config).run(spark)
    _show(job.result().orderBy("ranking", "scope_code", "place"))


def consume(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job on the flight topic."""
    job = _create_job(
        catalog.TOPIC_JOBS[given.job], spark, given, topic=_open_topic_from_args(given)
    )
    if given.final and not isinstance(job, ClosingJob):
        raise SystemExit("--final applies only to alerts and timely-itineraries")
    job.start(
        _open_topic_from_args(given).stream(spark), given.interval
    ).awaitTermination()
    if given.final:
        job.finish()
    if given.show:
        _show(job.result())


def shards(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job on a sharded byte stream."""
    job = _create_job(catalog.SHARD_JOBS[given.job], spark, given)
    source = open_stream(
        given.stream, given.location, connector_from_config(given.config)
    )
    job.start(subscribe(job, source, given.start), given.interval).awaitTermination()
    if given.show:
        _show(job.result())


def tokens(spark: SparkSession, given: Namespace) -> None:
    """Count the tokens of a sharded byte stream, per two seconds, into the token store."""
    job, query = start_token_store(
        spark,
        given.application,
        given.stream,
        given.location,
        target=given.target,
        start=given.start,
        interval=given.interval,
        connector=connector_from_config(given.config),
        mirror=mirror_from_config(given.config),
    )
    query.awaitTermination()
    if given.show:
        _show(job.result())


def get(spark: SparkSession, given: Namespace) -> None:
    """Show items of a key-value store."""
    items = Stores(spark, f"{given.folder}/stores").store(given.store)
    _show(items.where(col("item_key").startswith(given.prefix)).orderBy("item_key"))


def unused(spark: SparkSession, given: Namespace) -> None:
    """List the folders that earlier runs left in a table and that it no longer reads."""
    print(*Table(spark, given.table, "unread string").unused_folders(), sep="\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("skylag", description="Flight on-time analytics on Spark.")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="Say what every job does.").set_defaults(
        action=None
    )

    def add(
        action: Callable[..., None], arguments: str, jobs: Sequence[str] = ()
    ) -> None:
        text = catalog.get_job_description(action)
        command = commands.add_parser(action.__name__, help=text, description=text)
        command.set_defaults(action=action)
        if jobs:
            command.add_argument(
                "job", choices=jobs, metavar="job", help="see `skylag list`"
            )
        for name in arguments.split():
            command.add_argument(name, **_ARGUMENTS[name])

    add(run, "data_dir --folder --save", list(catalog.discover_table_jobs()))
    add(publish, "exports topic quarantine --config")
    add(replay, "data_dir topic --config")
    add(load, "exports output")
    add(chain, "exports topic folder --config")
    add(rankings, "config")
    running = "--interval --config --show"
    add(consume, f"topic folder --final {running}", list(catalog.TOPIC_JOBS))
    add(shards, f"stream location folder --start {running}", list(catalog.SHARD_JOBS))
    add(tokens, f"application stream location --target --start {running}")
    add(get, "folder store prefix")
    add(unused, "table")
    return parser


def _list_jobs() -> None:
    by_command = {
        "run": catalog.discover_table_jobs(),
        "consume": catalog.TOPIC_JOBS,
        "shards": catalog.SHARD_JOBS,
    }
    for command, jobs in by_command.items():
        for name, job in jobs.items():
            print(f"{command} {name}\n    {catalog.get_job_description(job)}")


def main(arguments: Sequence[str] | None = None) -> None:
    given = _build_parser().parse_args(arguments)
    if given.action is None:
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skylag").setLevel(logging.INFO)
    name = getattr(given, "application", f"skylag {given.action.__name__}")
    settings = {
        key: value for key, _, value in (item.partition("=") for item in given.conf)
    }
    given.action(
        SparkSession.getActiveSession() or build_session(name, settings), given
    )
