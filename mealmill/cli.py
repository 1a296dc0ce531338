"""The command line: one command per job.

The exit status is 0 on success, 1 if the job could not run, 2 for wrong arguments, and 3 if a batch
was refused, failed or rejected while the others went on.
"""

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.errors import MealmillError
from mealmill.functions.times import STANDARD_FORMATS
from mealmill.operators.validation import REJECTION_THRESHOLD_PCT
from mealmill.plans import load, maintenance, nightly, personal_data, recovery
from mealmill.plans.end_to_end import run_end_to_end
from mealmill.plans.ingest import ingest_files
from mealmill.plans.report import Edition, publish_lake_reports, run_sql
from mealmill.plans.results import StageResult
from mealmill.plans.summary import DailySummary
from mealmill.plans.transform import transform_batches
from mealmill.queries.catalogue import queries_by_name
from mealmill.session import build_session
from mealmill.sources.inbox import Inbox
from mealmill.sources.lake import Lake
from mealmill.sources.scratch import scratch_scope
from mealmill.sources.synthetic import write_synthetic_batch
from mealmill.sources.zones import FILE_FORMATS, make_batch_id
from mealmill.streaming import monitors, queue, sales, stages

SUCCEEDED, COULD_NOT_RUN, BATCH_STOPPED = 0, 1, 3

SHOWN_ROWS = 50
TOKEN_KEY_ENV_VAR = "MEALMILL_TOKEN_KEY"

STREAM_JOBS = {
    job.name: job
    for job in (
        stages.IngestStream,
        stages.DedupStream,
        stages.CurationStream,
        stages.LoadStream,
        sales.DailyRevenueStream,
        sales.DayCloseStream,
        sales.CancellationRateStream,
        monitors.QualityMonitor,
        monitors.DeliveryMonitor,
    )
}

# The arguments that name inputs and outputs.
_ARGUMENTS = {
    "inbox": {"help": "folder with a CSV file, or a folder of them, for each batch"},
    "feed": {
        "help": "an inbox of CSV files, or Parquet orders with a batch_id and an arrival_seq"
    },
    "lake": {"help": "folder of the zones, tables and reports"},
    "source": {"help": "folder in which the job's input appears"},
    "snapshot": {"help": "folder of Parquet exports"},
    "requests": {
        "help": "Parquet file or folder with the phone of each customer who asked"
    },
    "loaded_at": {
        "type": datetime.fromisoformat,
        "help": "the stamp on the rows of the load",
    },
    "statement": {"help": "SQL text, with a :name marker for each parameter"},
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": queries_by_name(),
        "metavar": "name",
        "help": "a query listed below",
    },
    "--batch": {"action": "append", "help": "a batch to take; by default the newest"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "--all": {"action": "store_true", "help": "take every batch of the zone"},
    "--output": {"help": "write the whole result to this new folder, as Parquet"},
    "--time-format": {
        "action": "append",
        "default": list(STANDARD_FORMATS),
        "help": "a further format of order times, such as 'dd/MM/yyyy HH:mm'",
    },
}

# A command that handles batches returns whether it stopped any.
Command = Callable[[SparkSession, Namespace], bool | None]

log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mealmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            stopped = options.command(spark, options)
    except MealmillError as error:
        log.error("%s", error)
        return COULD_NOT_RUN
    return BATCH_STOPPED if stopped else SUCCEEDED


def _generate(spark: SparkSession, options: Namespace) -> None:
    """Add a batch of invented orders, some of them defective, to an inbox."""
    folder = f"{options.inbox}/{options.batch or make_batch_id(datetime.now())}"
    write_synthetic_batch(
        spark, folder, options.orders, options.dirty_share, options.seed
    )
    print(f"{options.orders} orders were written to {folder}")


def _run(spark: SparkSession, options: Namespace) -> bool:
    """Take the CSV files of an inbox through every stage to the reports."""
    inbox = Inbox(spark, options.inbox, options.multiline)
    run = run_end_to_end(inbox, _open_lake(spark, options), options.time_format)
    stopped = _show_stages(
        options, ingested=run.ingested, transformed=run.transformed, loaded=run.loaded
    )
    _show_reports(run.edition)
    return stopped


def _ingest(spark: SparkSession, options: Namespace) -> bool:
    """Land the valid records of CSV files and quarantine the rest."""
    inbox = Inbox(spark, options.inbox, options.multiline)
    ingested = ingest_files(
        _open_lake(spark, options), inbox, limit_pct=options.alert_above
    )
    return _show_stages(options, ingested=ingested)


def _transform(spark: SparkSession, options: Namespace) -> bool:
    """Turn landed batches into curated ones."""
    lake = _open_lake(spark, options)
    batch_ids = (
        None if options.all else options.batch or [lake.landing.latest_batch_id()]
    )
    transformed = transform_batches(
        lake, batch_ids, not options.lenient_times, options.time_format
    )
    return _show_stages(options, transformed=transformed)


def _load(spark: SparkSession, options: Namespace) -> bool:
    """Load curated batches into the warehouse table."""
    lake = _open_lake(spark, options)
    wanted = None if options.all else options.batch or [lake.curated.latest_batch_id()]
    if options.on_conflict == "reject":
        return _show_stages(options, loaded=load.load_batches(lake, wanted))
    lake.tokens.require_settled()
    curated = lake.curated.read(lake.curated.sizes(wanted))
    if options.on_conflict == "skip":
        return _show_stages(
            options, loaded=load.append_new_orders(lake.orders, curated)
        )
    load.upsert_orders(lake.orders, curated)
    return False


def _report(spark: SparkSession, options: Namespace) -> None:
    """Publish the seven reports on the warehouse table."""
    _show_reports(publish_lake_reports(_open_lake(spark, options), options.day))


def _nightly(spark: SparkSession, options: Namespace) -> bool:
    """Take the new batches of a feed through every stage, resuming after a stop."""
    if options.feed_format == "parquet":
        feed = nightly.OrderFeed(spark.read.parquet(options.feed))
    else:
        feed = nightly.FileFeed(Inbox(spark, options.feed, options.multiline))
    run = nightly.NightlyRun(
        _open_lake(spark, options), feed, time_formats=options.time_format
    )
    if options.stage:
        run.run_stage(options.stage, options.batch)
    else:
        run.run()
    return _show_stages(options, accounts=run.accounts())


def _release(spark: SparkSession, options: Namespace) -> bool:
    """Load the batches that the nightly run holds back for their unreadable times."""
    run = nightly.NightlyRun(_open_lake(spark, options))
    return _show_stages(options, released=run.release(options.time_format))


def _settle_queue(spark: SparkSession, options: Namespace) -> None:
    """Take the closed batches of the ingest stream through every stage to the reports."""
    stream = stages.IngestStream(_open_lake(spark, options))
    _show_reports(
        queue.process_closed_batches(stream, None if options.all else options.closed_by)
    )


def _rollback(spark: SparkSession, options: Namespace) -> None:
    """Take a load out of the warehouse table and the daily summary."""
    removed = recovery.rollback_load(_open_lake(spark, options), options.loaded_at)
    print(f"{sum(removed.values())} rows were removed from {len(removed)} dates")


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Remove the personal fields of customers who ask for it from the zones and the table."""
    personal_data.erase_customers(
        _open_lake(spark, options), spark.read.parquet(options.requests)
    )


def _rekey(spark: SparkSession, options: Namespace) -> None:
    """Replace the stored phone hashes by tokens under the key in MEALMILL_TOKEN_KEY."""
    personal_data.rekey_tokens(_open_lake(spark, options))


def _reprocess(spark: SparkSession, options: Namespace) -> bool:
    """Curate the whole landing zone again and add the orders that the table lacks."""
    return _show_stages(
        options, **recovery.reprocess_landing(_open_lake(spark, options))._asdict()
    )


def _replay_quarantine(spark: SparkSession, options: Namespace) -> None:
    """Land the quarantined orders that pass once their status is standardised."""
    batch_id = make_batch_id(datetime.now())
    replayed = recovery.replay_quarantine(
        _open_lake(spark, options), batch_id, options.feed_wide_seq
    )
    _show("replayed", replayed.groupBy("disposition").count())


def _summarise(spark: SparkSession, options: Namespace) -> None:
    """Refresh the daily summary and rank the restaurants from it."""
    summary = DailySummary(_open_lake(spark, options))
    log.info("%d dates of the summary were refreshed", len(summary.refresh()))
    _show("top_restaurants", summary.top_restaurants(options.first, options.last))


def _remask(spark: SparkSession, options: Namespace) -> None:
    """Mask personal data that has slipped into the warehouse table."""
    lake = _open_lake(spark, options)
    maintenance.remask_leaks(lake.orders, lake.tokens.checked_key())


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of the warehouse table and of its key index."""
    table = _open_lake(spark, options).orders
    maintenance.compact(table, options.file_rows)
    table.reindex()


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement that knows the table as warehouse_orders."""
    orders = _open_lake(spark, options).orders.read()
    _write_or_show(
        run_sql(orders, options.statement, dict(options.parameter)), options.output
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that appear in a folder."""
    job_class = STREAM_JOBS[options.job]
    given = {
        "grace": options.grace,
        "horizon": options.horizon,
        "limit_pct": options.alert_above,
    }
    given = {name: value for name, value in given.items() if value is not None}
    if unknown := given.keys() - inspect.signature(job_class).parameters.keys():
        raise MealmillError(
            f"the {options.job} stream has no setting {', '.join(sorted(unknown))}"
        )
    job = job_class(_open_lake(spark, options), **given)
    job.start(job.file_source(options.source), options.every).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run an analysis, or rehearse a job, on a snapshot folder."""
    _write_or_show(
        queries_by_name()[options.name](spark, options.snapshot), options.output
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="mealmill", description="Spark jobs for food-delivery orders."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, *arguments: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(command=run)
        for argument in arguments:
            added.add_argument(argument, **_ARGUMENTS[argument])
        if "lake" in arguments:
            added.add_argument("--zone-format", choices=FILE_FORMATS, default="parquet")
            added.add_argument(
                "--table-name", help="keep the table in the catalog by this name"
            )
        return added

    generate = command(_generate, "inbox")
    generate.add_argument("--orders", type=int, default=2000)
    generate.add_argument("--dirty-share", type=Fraction, default=Fraction(1, 10))
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument(
        "--batch", help="id of the batch; by default the current time"
    )

    command(_run, "inbox", "lake", "--multiline", "--time-format", "--output")
    ingest = command(_ingest, "inbox", "lake", "--multiline", "--output")
    ingest.add_argument(
        "--alert-above", type=float, default=REJECTION_THRESHOLD_PCT, metavar="PERCENT"
    )
    transform = command(
        _transform, "lake", "--batch", "--all", "--time-format", "--output"
    )
    transform.add_argument(
        "--lenient-times", action="store_true", help="take bad times as missing"
    )
    loading = command(_load, "lake", "--batch", "--all", "--output")
    loading.add_argument(
        "--on-conflict", choices=["reject", "skip", "replace"], default="reject"
    )
    report = command(_report, "lake")
    report.add_argument(
        "--day", type=date.fromisoformat, help="report on this order date only"
    )

    run_nightly = command(
        _nightly, "feed", "lake", "--multiline", "--time-format", "--output"
    )
    run_nightly.add_argument("--feed-format", choices=["csv", "parquet"], default="csv")
    run_nightly.add_argument(
        "--stage", choices=nightly.STAGES, help="run or retry this stage only"
    )
    run_nightly.add_argument(
        "--batch", help="the batch for --stage; by default the newest"
    )
    command(_release, "lake", "--time-format", "--output")
    command(_reprocess, "lake", "--output")
    replay = command(_replay_quarantine, "lake")
    replay.add_argument(
        "--feed-wide-seq", action="store_true", help="arrival_seq spans batches"
    )
    command(_rollback, "lake", "loaded_at")
    summarise = command(_summarise, "lake")
    summarise.add_argument(
        "--first", type=date.fromisoformat, help="first day of the ranking"
    )
    summarise.add_argument(
        "--last", type=date.fromisoformat, help="last day of the ranking"
    )
    command(_remask, "lake")
    command(_erase, "lake", "requests")
    command(_rekey, "lake")
    compact = command(_compact, "lake")
    compact.add_argument(
        "--file-rows", type=int, default=maintenance.TARGET_ROWS_PER_FILE
    )

    sql = command(_sql, "lake", "statement", "--output")
    sql.add_argument(
        "--parameter", type=_binding, action="append", default=[], help="name=value"
    )
    stream = command(_stream, "job", "source", "lake")
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    stream.add_argument(
        "--grace", type=_hours, metavar="HOURS", help="how long a day stays open"
    )
    stream.add_argument(
        "--horizon", help="forget message ids after a time such as '7 days'"
    )
    stream.add_argument("--alert-above", type=float, metavar="PERCENT")
    settle = command(_settle_queue, "lake", "--all")
    settle.add_argument(
        "--closed-by", type=datetime.fromisoformat, default=datetime.now()
    )
    query = command(_query, "name", "snapshot", "--output")
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {run.__doc__}" for name, run in queries_by_name().items()
    )
    return parser


def _binding(text: str) -> tuple[str, object]:
    """``floor=10`` binds a number, ``status=completed`` and ``code="10"`` bind text."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _open_lake(spark: SparkSession, options: Namespace) -> Lake:
    token_key = os.environ.get(TOKEN_KEY_ENV_VAR)
    lake = Lake(spark, options.lake, FILE_FORMATS[options.zone_format], token_key)
    if options.table_name:
        lake.orders.register(options.table_name)
    return lake


def _show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(SHOWN_ROWS, truncate=False)


def _show_stages(options: Namespace, **results: StageResult) -> bool:
    """Store every result whole, in the lake unless told otherwise, and show its newest batches."""
    folder = options.output or f"{options.lake}/runs/{datetime.now():%Y%m%d_%H%M%S_%f}"
    for title, result in results.items():
        result.batches.write.parquet(f"{folder}/{title}")
        _show(title, result.batches.orderBy(F.desc("batch_id")))
    print(f"the figures of all batches were written to {folder}")
    return not all(result.stopped.isEmpty() for result in results.values())


def _show_reports(edition: Edition) -> None:
    for name, rows in edition.reports().items():
        _show(name, rows)
    print(f"the reports were written to {edition.path}")


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(SHOWN_ROWS, truncate=False)
