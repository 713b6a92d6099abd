"""The command line: one subcommand per job. Each writes its outputs and shows a short summary."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.domain import SEED, SENTIMENTS, SESSION_GAP_MINUTES
from footfall.jobs.clickstream_report import run_clickstream_report, format_summary
from footfall.jobs.customer_dashboard import run_customer_dashboard
from footfall.jobs.partition_trial import run_partition_benchmark
from footfall.jobs.purchase_models import run_model_comparison, run_targeting
from footfall.jobs.sentiment_report import run_sentiment_report
from footfall.jobs.sentiment_tuning import (
    FOLDS,
    INVERSE_STRENGTHS,
    run_sentiment_tuning,
)
from footfall.operators.dashboard import HISTOGRAM_BINS
from footfall.runtime.session import build_session
from footfall.sources import synthetic
from footfall.sources.corpus import english_stop_words, load_corpus
from footfall.sources.event_lines import ingest_lines
from footfall.sources.files import OutputFolder
from footfall.sources.tables import CLICKSTREAM, SCHEMAS, read_parquet_with_schema
from footfall.streaming import tracking
from footfall.streaming.feeds import watch_folder
from footfall.streaming.sinks import Destination

MAX_DISPLAY_ROWS = 50

GENERATORS = {
    "modular_clickstream": synthetic.modular_clickstream,
    "weighted_clickstream": synthetic.weighted_clickstream,
    "customers": synthetic.customers,
    "prospects": synthetic.prospects,
}

# Each streaming job, and the table whose rows it takes.
STREAMS = {
    "event_store": (tracking.store_events, "web_events"),
    "sessions": (tracking.track_sessions, "web_events"),
    "hourly_events": (tracking.track_hourly_events, "web_events"),
    "page_reach": (tracking.track_page_reach, "web_events"),
    "daily_conversion": (tracking.track_daily_conversion, "web_events"),
    "region_figures": (tracking.track_region_figures, "shoppers"),
}

_SPLIT_OPTIONS = ("key", "label", "test_share", "seed")
_CORPUS_OPTIONS = ("key", "text", "label", "key_type", "label_type")

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def clickstream_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report a clickstream's reach, revenue, conversion, sessions and peaks."""
    report = run_clickstream_report(
        spark, args.events, args.output, args.gap_minutes, exact=args.exact
    )
    return format_summary(report.summary).drop("line_no")


def partition_trial(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Time a count per page over half, the same and twice as many partitions."""
    events = read_parquet_with_schema(spark, args.events, CLICKSTREAM)
    return run_partition_benchmark(events, args.output, args.partitions).timings


def customer_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the dashboard's tables for every region selection."""
    paths = args.customers, args.selections, args.output
    return run_customer_dashboard(spark, *paths, args.bins).cards.orderBy("filter_id")


def _get_provided_options(args: argparse.Namespace, *names: str) -> dict:
    """The named options as keyword arguments, without those that were left unset."""
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def purchase_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare a logistic regression and a random forest on held-out rows."""
    options = _get_provided_options(
        args,
        *_SPLIT_OPTIONS,
        "trees",
        "max_depth",
        "max_bins",
        "max_train_rows",
        "cache_node_ids",
    )
    return run_model_comparison(spark, args.table, args.output, **options).summary


def targeting(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank held-out people by their chance of buying, and report each tenth's lift and gain."""
    return run_targeting(
        spark, args.table, args.output, **_get_provided_options(args, *_SPLIT_OPTIONS)
    ).orderBy("decile")


def _load_stop_words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.stop_words:
        return read_parquet_with_schema(spark, args.stop_words, SCHEMAS["stop_words"])
    return english_stop_words(spark)


def sentiment_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a text classifier and report on held-out documents."""
    return run_sentiment_report(
        spark,
        args.corpus,
        args.output,
        file_format=args.format,
        classes=args.classes or None,
        stop_words=_load_stop_words(spark, args),
        sentences=args.sentence,
        **_get_provided_options(args, *_CORPUS_OPTIONS, "test_share", "seed"),
    ).summary


def sentiment_tuning(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Choose a text classifier's penalty by cross-validation, and store the best model."""
    corpus = load_corpus(
        spark, args.corpus, args.format, **_get_provided_options(args, *_CORPUS_OPTIONS)
    )
    options = _get_provided_options(
        args, "inverse_strengths", "folds", "seed", "classes"
    )
    return run_sentiment_tuning(
        corpus, _load_stop_words(spark, args), args.output, **options
    ).candidates


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse raw CSV lines into an event table and a quarantine."""
    lines = read_parquet_with_schema(spark, args.lines, SCHEMAS["event_lines"])
    return (
        ingest_lines(lines, args.output)
        .quarantine.groupBy("status")
        .count()
        .orderBy("status")
    )


def generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a generated table of any size to OUTPUT/KIND."""
    seed = {} if args.seed is None else {"seed": args.seed}
    rows = GENERATORS[args.kind](spark, args.rows, partitions=args.partitions, **seed)
    return OutputFolder(args.output).parquet(args.kind, rows).limit(5)


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from the Parquet files that land in a folder."""
    job, table = STREAMS[args.job]
    rows = watch_folder(spark, args.landing, SCHEMAS[table])
    return job(rows, Destination(args.output, args.interval)).drain()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the named queries over a folder of tables, and store its result as Parquet."""
    return OutputFolder(args.output).parquet(
        args.name.__name__, args.name(spark, args.tables)
    )


def named_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"footfall.plans.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"footfall.plans has no query {name}"
        ) from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *paths: str) -> Callable:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path)
        options.add_argument("output", help="the folder to write to")
        return options.add_argument

    option = add(clickstream_report, "events")
    option("--gap-minutes", type=float, default=SESSION_GAP_MINUTES)
    option(
        "--exact", action="store_true", help="count users exactly instead of estimating"
    )

    option = add(partition_trial, "events")
    option("--partitions", type=int, default=8)

    option = add(customer_dashboard, "customers", "selections")
    option("--bins", type=int, default=HISTOGRAM_BINS)

    def add_on_features(command: Command) -> Callable:
        option = add(command, "table")
        option("--key", default="prospect_id")
        option("--label", default="purchase")
        option("--test-share", type=float, default=0.3)
        option("--seed", type=int, default=SEED)
        return option

    option = add_on_features(purchase_models)
    for setting in ("--trees", "--max-depth", "--max-bins"):
        option(setting, type=int, help="a setting of the forest")
    option(
        "--max-train-rows",
        type=int,
        help="grow the forest on a seeded sample of this many rows",
    )
    option(
        "--cache-node-ids",
        action=argparse.BooleanOptionalAction,
        help="trade the forest's memory for speed",
    )

    add_on_features(targeting)

    def add_on_corpus(command: Command) -> Callable:
        option = add(command, "corpus")
        option("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
        option("--key", default="review_id")
        option("--key-type", default="bigint", choices=["bigint", "int", "string"])
        option("--text", default="review")
        option("--label", default="sentiment")
        option(
            "--label-type",
            default="string",
            help="the type in which labels are stored, such as int",
        )
        option(
            "--stop-words",
            help="a Parquet table of stop words; by default, Spark's English list",
        )
        option("--seed", type=int, default=SEED)
        return option

    option = add_on_corpus(sentiment_report)
    option(
        "--classes",
        nargs="*",
        default=SENTIMENTS,
        help="the labels to learn; none means all",
    )
    option("--test-share", type=float, default=0.2)
    option("--sentence", action="append", default=[], help="a further text to label")

    option = add_on_corpus(sentiment_tuning)
    option("--classes", nargs=2, default=SENTIMENTS, help="the two labels to learn")
    option("--inverse-strengths", type=float, nargs="+", default=INVERSE_STRENGTHS)
    option("--folds", type=int, default=FOLDS)

    add(ingest, "lines")

    option = add(generate)
    option("--kind", choices=GENERATORS, required=True)
    option("--rows", type=int, required=True)
    option("--partitions", type=int)
    option("--seed", type=int)

    option = add(stream, "landing")
    option("--job", choices=STREAMS, required=True)
    option(
        "--interval", help='keep running, with a batch this often, such as "1 minute"'
    )

    option = add(query, "tables")
    option(
        "--name", type=named_query, required=True, help="such as traffic.daily_peaks"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    settings = dict(setting.partition("=")[::2] for setting in args.conf)
    spark = build_session(f"footfall {args.command.__name__}", settings)
    args.command(spark, args).show(MAX_DISPLAY_ROWS, truncate=False)
