"""Command-line interface with one subcommand per scheduled or ad hoc task."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyvane.plans.passengers.cleaning import clean_passenger_file
from tallyvane.plans.people.loading import (
    export_user_summaries,
    load_people_csv,
    preview,
)
from tallyvane.plans.rentals.importing import import_rentals
from tallyvane.plans.text.logs import summarise_errors
from tallyvane.plans.text.tagging import load_spacy_tagger, tag_documents
from tallyvane.plans.weather import etl, lake, places
from tallyvane.plans.weather.compaction import TARGET_FILE_BYTES
from tallyvane.plans.weather.polling import Poller
from tallyvane.plans.weather.store import WeatherStore
from tallyvane.registry import job_parameters, parse_arguments, discover_table_jobs
from tallyvane.session import build_session
from tallyvane.sources.catalog import NamedTable, ensure_database
from tallyvane.sources.csv_files import query_csv, write_csv
from tallyvane.sources.jdbc import Database
from tallyvane.sources.json_files import write_json_lines
from tallyvane.sources.parquet_files import write_parquet
from tallyvane.sources.tables import SCHEMAS
from tallyvane.sources.web import HttpFetcher
from tallyvane.streaming.channels import resolve_channel
from tallyvane.streaming.consumer import ROW_INTERVAL, WeatherConsumer
from tallyvane.streaming.producer import start_producer
from tallyvane.streaming.running import await_all

API_KEY_ENV_VAR = "TALLYVANE_API_KEY"
PASSWORD_ENV_VAR = "TALLYVANE_DB_PASSWORD"

_WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json_lines}
_ONE_LINE_HELP = "no value holds a line break, so many tasks can share one large file"
_CHANNEL_HELP = "a folder, or kafka://SERVERS/TOPIC?OPTION=VALUE"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a SparkSession if ``spark`` is not provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_table_jobs().items():
            summary = inspect.getdoc(job).splitlines()[0]
            print(f"{name}({', '.join(job_parameters(job))}): {summary}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyvane").setLevel(logging.INFO)
    options.handler(spark or build_session(f"tallyvane {options.command}"), options)


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a job on a data directory."""
    job = discover_table_jobs().get(options.job)
    if job is None:
        raise SystemExit(f"There is no job named {options.job}; see `tallyvane list`.")
    try:
        job_kwargs = parse_arguments(job, options.set)
    except ValueError as exc:
        raise SystemExit(str(exc)) from exc
    _write_or_show(job(spark, options.data, **job_kwargs), options)


def _query_csv(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query directly on CSV files."""
    result_df = query_csv(
        spark, options.csv, options.sql, one_line_rows=options.one_line_rows
    )
    _write_or_show(result_df, options)


def _build_city_list(spark: SparkSession, options: Namespace) -> None:
    """Export one country's city list from the gazetteer."""
    places.export_city_list(spark, options.gazetteer, options.output, options.country)


def _poll(spark: SparkSession, options: Namespace) -> None:
    """Poll each listed city, resuming an interrupted round; optionally store or publish results."""
    api_key = os.environ.get(API_KEY_ENV_VAR)
    poller = Poller(
        HttpFetcher(options.url, {options.key_parameter: api_key} if api_key else {}),
        calls_per_second=options.calls_per_second,
        round_pause_seconds=options.round_pause,
        workers=options.workers,
        retries=options.retries,
    )
    cities = places.read_city_list(spark, options.cities)
    channel = resolve_channel(options.channel) if options.channel else None
    poller.poll(cities, options.output, options.last_round, options.store, channel)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files for completed days in the observation and quarantine tables."""
    store = WeatherStore(spark, options.store)
    consumer = WeatherConsumer(spark, options.store)
    tables = [store.observations, store.quarantine]
    if consumer.raw.latest_version() is not None:
        tables = [consumer.raw, consumer.quarantine]
    for table in tables:
        table.compact(date.fromisoformat(options.before), options.file_bytes)


def _etl(spark: SparkSession, options: Namespace) -> None:
    """Load API responses into the observation, daily and city tables."""
    responses_df = spark.read.schema(SCHEMAS["weather_responses"]).parquet(
        options.responses
    )
    if options.publish:
        etl.run_and_publish(
            responses_df, options.store, options.publish, datetime.now(UTC)
        ).show()
    else:
        etl.run_etl(responses_df, options.store)


def _lake_append(spark: SparkSession, options: Namespace) -> None:
    """Append the daily means of an hourly CSV export to the versioned table."""
    means_df = lake.daily_means(
        lake.read_hourly_export(spark, options.csv, options.one_line_rows)
    )
    lake.lake_table(spark, options.table).append(means_df)


def _produce(spark: SparkSession, options: Namespace) -> None:
    """Stream API responses from a directory to a channel."""
    responses_df = spark.readStream.schema(SCHEMAS["weather_responses"]).parquet(
        options.responses
    )
    interval = ROW_INTERVAL if options.live else None
    await_all(
        start_producer(
            responses_df, resolve_channel(options.channel), options.output, interval
        )
    )


def _consume(spark: SparkSession, options: Namespace) -> None:
    """Consume a channel to update the raw, daily, window, monitor and current tables."""
    consumer = WeatherConsumer(spark, options.output, options.live)
    queries = consumer.start_all(
        resolve_channel(options.channel).subscribe(spark), roll_up=True
    )
    decoded_df = consumer.decoded()
    queries.append(consumer.keep_current(decoded_df))
    if options.alert_history:
        queries.append(
            consumer.raise_alerts(decoded_df, spark.read.parquet(options.alert_history))
        )
    if options.echo:
        queries.append(consumer.echo(decoded_df))
    await_all(*queries)


def _import_rentals(spark: SparkSession, options: Namespace) -> None:
    """Import a normalised rental database into a data directory for the rental jobs."""
    password = os.environ.get(PASSWORD_ENV_VAR)
    source = Database(
        options.url, {"password": password} if password else {}, quote=options.quote
    )
    import_rentals(spark, source, options.output)


def _clean_passengers(spark: SparkSession, options: Namespace) -> None:
    """Clean a passenger CSV and write it as sorted Parquet."""
    clean_passenger_file(spark, options.csv, options.output, options.one_line_rows)


def _load_people(spark: SparkSession, options: Namespace) -> None:
    """Load a people CSV into the `people` table and show its shape and first rows."""
    table = NamedTable(
        spark, ensure_database(spark, options.database, options.location), "people"
    )
    people_df = load_people_csv(options.csv, table, options.one_line_rows)
    print(f"{people_df.count()} rows of {len(people_df.columns)} columns")
    preview(people_df).show()


def _summarise_users(spark: SparkSession, options: Namespace) -> None:
    """Export the id, name and email of each JSON user record."""
    export_user_summaries(spark, options.users, options.output)


def _search_logs(spark: SparkSession, options: Namespace) -> None:
    """Search log files and save the matching lines."""
    summarise_errors(spark, options.logs, options.output, options.marker)


def _tag_corpus(spark: SparkSession, options: Namespace) -> None:
    """Run part-of-speech tagging on a corpus. Requires spaCy on the executors."""
    documents_df = spark.read.parquet(options.documents)
    tagged_df = tag_documents(documents_df, partial(load_spacy_tagger, options.model))
    write_parquet(tagged_df, options.output)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        _WRITERS[options.format](df, options.output)
    else:
        df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyvane", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that `run` accepts.")

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        if "csv" in required_options:
            subparser.add_argument(
                "--one-line-rows", action="store_true", help=_ONE_LINE_HELP
            )
        return subparser

    run = add_command("run", _run_job, data="folder of input tables")
    run.add_argument("job")
    run.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    query = add_command(
        "query-csv", _query_csv, csv="CSV file or folder", sql="reads FROM {csv}"
    )
    for command in (run, query):
        command.add_argument(
            "--output", help="new folder for the result; otherwise it is previewed"
        )
        command.add_argument("--format", choices=_WRITERS, default="parquet")

    cities = add_command(
        "city-list", _build_city_list, gazetteer="JSON array files", output="CSV folder"
    )
    cities.add_argument("--country", default="IN")

    poll = add_command(
        "poll", _poll, cities="city list", url="service address", output="folder"
    )
    poll.add_argument("--calls-per-second", type=float, default=1.0)
    poll.add_argument(
        "--last-round", type=int, help="go on until this round; otherwise do one"
    )
    poll.add_argument(
        "--round-pause", type=float, default=300.0, help="seconds between rounds"
    )
    poll.add_argument(
        "--workers", type=int, default=8, help="calls that may be open at once"
    )
    poll.add_argument(
        "--retries", type=int, default=0, help="repeats of a call that may yet work"
    )
    poll.add_argument(
        "--key-parameter", default="appid", help=f"carries ${API_KEY_ENV_VAR}"
    )
    poll.add_argument("--store", help="folder of weather tables to update")
    poll.add_argument("--channel", help=_CHANNEL_HELP)

    compact = add_command(
        "compact", _compact, store="batch or stream folder", before="first date kept"
    )
    compact.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)

    batch = add_command(
        "etl", _etl, responses="Parquet answers", store="folder of weather tables"
    )
    batch.add_argument(
        "--publish", help="new folder for this run's datasets and summary"
    )
    add_command(
        "lake-append", _lake_append, csv="hourly export", table="folder of the table"
    )

    stream_options = {
        "channel": _CHANNEL_HELP,
        "output": "folder for tables and checkpoints",
    }
    produce = add_command(
        "produce", _produce, responses="folder of Parquet answers", **stream_options
    )
    consume = add_command("consume", _consume, **stream_options)
    consume.add_argument(
        "--alert-history", help="Parquet readings to raise alerts against"
    )
    consume.add_argument(
        "--echo", action="store_true", help="print the start of each batch"
    )
    for command in (produce, consume):
        command.add_argument(
            "--live", action="store_true", help="keep running until stopped"
        )

    url_help = f"JDBC URL; a password is read from ${PASSWORD_ENV_VAR}"
    rentals = add_command(
        "import-rentals", _import_rentals, url=url_help, output="data folder"
    )
    rentals.add_argument(
        "--quote", default='"', help="what the database encloses names in"
    )

    add_command(
        "clean-passengers", _clean_passengers, csv="passenger list", output="new folder"
    )
    people = add_command(
        "load-people", _load_people, csv="people file", database="catalog database"
    )
    people.add_argument(
        "--location", help="folder of the database, if it has to be created"
    )
    add_command(
        "summarise-users",
        _summarise_users,
        users="JSON array files",
        output="new folder",
    )
    logs = add_command(
        "search-logs", _search_logs, logs="folder of logs", output="new folder"
    )
    logs.add_argument("--marker", default="ERROR")
    tag = add_command(
        "tag",
        _tag_corpus,
        documents="Parquet with doc_id and text",
        output="new folder",
    )
    tag.add_argument(
        "--model", default="en_core_web_sm", help="an installed spaCy model"
    )
    return parser
