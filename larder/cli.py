"""The command line: one command per job, for a person or for a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from larder.catalog import get_named_queries
from larder.ingest import audits, backfill, load
from larder.ingest.extract import get_high_watermark
from larder.learning import food_classes
from larder.matching import keywords
from larder.models.calendar import CALENDAR, Calendar
from larder.plans.daily import run_daily
from larder.plans.nutrition import (
    apply_revisions,
    get_current_nutrition,
    init_nutrition_table,
)
from larder.plans.reports import REPORTS, build_warehouse_report
from larder.plans.restatement import find_food_renames, restate_foods
from larder.plans.star_schema import MODELS, Mode, StarSchema
from larder.plans.views import run_sql
from larder.quality import sources as source_audits
from larder.quality.checks import run_checks
from larder.quality.configured import read_checks
from larder.quality.suite import declared_checks
from larder.session import build_session
from larder.sources.folders import Folder
from larder.sources.inputs import read_input, stream_files
from larder.sources.landing import read_landed_responses, stream_landing_dir
from larder.sources.warehouse import LOADED_TABLES, Warehouse
from larder.streaming import counts, loads
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# The exit status of a command that did its work and found failing data tests. A crash gives 1, so
# a scheduler can retry that and alert on this.
EXIT_DATA_TESTS_FAILED = 3

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    return args.command(args) or 0


def daily_run(args: Arguments) -> int:
    """Load the landed responses, update the models, test and report; or finish a stopped run."""
    outcome = run_daily(
        _get_spark(args),
        args.input,
        args.warehouse,
        args.run_time,
        args.vocabulary,
        args.calendar,
        args.tests,
    )
    print(json.dumps(asdict(outcome), default=str))
    return 0 if outcome.passed else EXIT_DATA_TESTS_FAILED


def build(args: Arguments) -> None:
    """Store all models, or chosen ones, in dependency order."""
    print(json.dumps(_build_star_schema(args).build(args.models, Mode(args.mode))))


def check(args: Arguments) -> int:
    """Run the declared data tests, and any of your own, on the sources and the stored models."""
    star = _build_star_schema(args)
    tables = star.warehouse.sources(args.input) | star.tables()
    results = run_checks(tables, [*declared_checks(args.calendar), *args.tests])
    print(results)
    return 0 if results.passed else EXIT_DATA_TESTS_FAILED


def check_freshness(args: Arguments) -> int:
    """Test that videos were loaded and responses fetched in the 48 hours before the run time."""
    warehouse = _get_warehouse(args)
    sources = {
        "raw_videos": warehouse.read_or_input("raw_videos", args.input),
        "search_responses": read_landed_responses(warehouse.spark, args.input),
    }
    per_source = source_audits.freshness(sources, args.run_time).collect()
    print(json.dumps([source.asDict() for source in per_source], default=str))
    return (
        0 if all(source.is_fresh for source in per_source) else EXIT_DATA_TESTS_FAILED
    )


def report(args: Arguments) -> None:
    """Answer a standing question from the stored models."""
    _write_or_show(build_warehouse_report(args.name, _build_star_schema(args)), args)


def sql(args: Arguments) -> None:
    """Run Spark SQL over the sources, the two views and whichever models are stored."""
    _write_or_show(
        run_sql(args.statement, _get_warehouse(args), args.input, args.vocabulary), args
    )


def next_requests(args: Arguments) -> None:
    """Tell the fetcher from when to search with each phrase, remembering how each has fared."""
    warehouse = _get_warehouse(args)
    table = warehouse["search_requests"]
    responses = read_landed_responses(warehouse.spark, args.input)
    mark = get_high_watermark(
        warehouse.read_or_input("raw_videos", args.input), args.run_time
    )
    earlier = table.read() if table.exists() else None
    table.replace(audits.next_requests(responses, mark, args.vocabulary, earlier))
    _write_or_show(table.read(), args)


def load_nights(args: Arguments) -> None:
    """Catch up on many nights of responses, as if each night had had its own load."""
    warehouse = _get_warehouse(args).seed(args.input, *LOADED_TABLES)
    responses = read_landed_responses(warehouse.spark, args.input)
    _write_or_show(backfill.load_nights(responses, warehouse, args.vocabulary), args)


def repair_ledger(args: Arguments) -> None:
    """Add the ledger rows that stored videos lack, and list where the two disagreed."""
    warehouse = _get_warehouse(args).seed(args.input, "processed_videos")
    _write_or_show(
        load.repair_ledger(
            warehouse.read_or_input("raw_videos", args.input), warehouse
        ),
        args,
    )


def backfill_keywords(args: Arguments) -> None:
    """Search the stored texts with the current keywords and complete their food lists."""
    warehouse = _get_warehouse(args)
    raw_videos = warehouse.read_or_input("raw_videos", args.input)
    _write_or_show(
        keywords.backfill_keywords(
            raw_videos, warehouse["raw_videos"], args.vocabulary
        ),
        args,
    )


def revise_nutrition(args: Arguments) -> None:
    """Merge the food revisions into the nutrition table, the food dimension and the mart."""
    star = _build_star_schema(args)
    revisions = read_input(star.warehouse.spark, args.input, "food_revisions")
    written = {"dim_foods": star.revise_foods(revisions), **star.build(["food_mart"])}
    nutrition = init_nutrition_table(star.warehouse, star.raw_foods)
    print(json.dumps({"nutrition": apply_revisions(nutrition, revisions), **written}))


def restate_synonyms(args: Arguments) -> None:
    """Merge the stored foods that the table of terms calls the same, and rebuild the mart."""
    star = _build_star_schema(args)
    food_terms = read_input(star.warehouse.spark, args.input, "food_terms")
    renames = find_food_renames(star.warehouse["dim_foods"].read(), food_terms)
    print(json.dumps(restate_foods(star, renames)))


def quarantine(args: Arguments) -> None:
    """Store the raw videos as clean and faulty ones, and count the faulty ones by their reasons."""
    warehouse = _get_warehouse(args)
    raw_videos = warehouse.read_or_input("raw_videos", args.input)
    _, faulty = source_audits.quarantine(raw_videos, warehouse, args.calendar)
    _write_or_show(faulty.groupBy("reasons").count(), args)


def classify_foods(args: Arguments) -> None:
    """Class the nutrition entries with a saved model, first learning one if there is none."""
    spark = _get_spark(args)
    entries = read_input(spark, args.input, "raw_foods")
    if Folder(spark, args.model).exists():
        classed = food_classes.score(entries.distinct(), args.model)
    else:
        labels = read_input(spark, args.input, "food_labels")
        classed = food_classes.classify(entries, labels, args.model).predictions
    _write_or_show(classed.select("fdc_id", "predicted_class", "confidence"), args)


def stream(args: Arguments) -> None:
    """Take the files that are new in a folder through a streaming job, then stop."""
    warehouse = _get_warehouse(args)
    vocabulary = args.vocabulary
    calendar = args.calendar
    spark = warehouse.spark

    def arriving(table: str) -> DataFrame:
        return stream_files(spark, args.source, table, args.files_per_batch)

    if args.job == "ingest":
        responses = stream_landing_dir(spark, args.source, args.files_per_batch)
        warehouse.seed(args.input, *LOADED_TABLES)
        loads.ingest_responses(responses, warehouse, args.run_time, vocabulary)
    elif args.job == "star_schema":
        sources = arriving("raw_videos"), get_current_nutrition(warehouse, args.input)
        loads.maintain_star_schema(
            *sources, warehouse, args.run_time, vocabulary, calendar
        )
    elif args.job == "nutrition":
        init_nutrition_table(warehouse, read_input(spark, args.input, "raw_foods"))
        loads.maintain_nutrition(arriving("food_revisions"), warehouse)
    else:
        counts.update_running_table(
            args.job, arriving("raw_videos"), warehouse, vocabulary, calendar
        )


def compact(args: Arguments) -> None:
    """Rewrite tables into one folder each, and list the folders that they no longer use."""
    warehouse = _get_warehouse(args)
    for name in args.tables:
        warehouse[name].compact()
        print(*warehouse[name].unused_folders(), sep="\n")


def query(args: Arguments) -> None:
    """Run a named query on the input tables."""
    _write_or_show(get_named_queries()[args.name](_get_spark(args), args.input), args)


def list_queries(args: Arguments) -> None:
    """List the named queries and what each returns."""
    for name, function in get_named_queries().items():
        print(f"{name:30}{inspect.getdoc(function)}")


def _get_spark(args: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _get_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(_get_spark(args), args.warehouse)


def _build_star_schema(args: Arguments) -> StarSchema:
    warehouse = _get_warehouse(args)
    return StarSchema(
        warehouse,
        warehouse.read_or_input("raw_videos", args.input),
        get_current_nutrition(warehouse, args.input),
        args.run_time,
        vocabulary=args.vocabulary,
        calendar=args.calendar,
    )


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _years(text: str) -> Calendar:
    first, last = map(int, text.split("-"))
    return Calendar(first, last)


def _argparse_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """`parse` as an argument type whose own error message reaches the user."""

    def parsed(text: str) -> object:
        try:
            return parse(text)
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(f"{text!r}: {error}") from error

    return parsed


def _build_parent_parsers() -> list[argparse.ArgumentParser]:
    """The options of commands that read inputs, that use a warehouse, and that return rows."""
    reads, stores, returns = [argparse.ArgumentParser(add_help=False) for _ in range(3)]
    reads.add_argument("--input", required=True, help="folder of the input tables")
    stores.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    stores.add_argument(
        "--run-time",
        type=_argparse_type(_utc_time),
        default=datetime.now(UTC).isoformat(timespec="seconds"),
        help="ISO time of the run, UTC unless it has an offset (default: now)",
    )
    stores.add_argument(
        "--vocabulary",
        type=_argparse_type(Vocabulary.from_file),
        default=DEFAULT_VOCABULARY,
        help="JSON file of word lists to use in place of the built-in ones",
    )
    stores.add_argument(
        "--calendar",
        type=_argparse_type(_years),
        default=f"{CALENDAR.first_year}-{CALENDAR.last_year}",
        help="first and last year to report on (default: %(default)s)",
    )
    returns.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    returns.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    return [reads, stores, returns]


def _build_parser() -> argparse.ArgumentParser:
    reads, stores, returns = _build_parent_parsers()
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, where spark-submit does not set it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=command)
        return added

    for command in (daily_run, check):
        add(command, reads, stores).add_argument(
            "--tests",
            type=_argparse_type(read_checks),
            default=[],
            help="JSON file of more data tests",
        )
    for command in (check_freshness, revise_nutrition, restate_synonyms):
        add(command, reads, stores)
    for command in (
        next_requests,
        load_nights,
        repair_ledger,
        backfill_keywords,
        quarantine,
    ):
        add(command, reads, stores, returns)
    building = add(build, reads, stores)
    building.add_argument("--models", nargs="+", choices=MODELS, default=MODELS)
    building.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default="rebuild"
    )
    streaming = add(stream, reads, stores)
    streaming.add_argument(
        "job", choices=["ingest", "star_schema", "nutrition", *counts.TABLES]
    )
    streaming.add_argument(
        "--source", required=True, help="folder that new files arrive in"
    )
    streaming.add_argument("--files-per-batch", type=int)
    add(classify_foods, reads, returns).add_argument(
        "--model", required=True, help="its folder"
    )
    add(compact, stores).add_argument("tables", nargs="+")
    add(report, reads, stores, returns).add_argument("name", choices=REPORTS)
    add(sql, reads, stores, returns).add_argument("statement")
    add(query, reads, returns).add_argument(
        "name", choices=get_named_queries(), metavar="name"
    )
    add(list_queries)
    return parser
