"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from alertloom.jobs import archive, index, labels, snapshots, training
from alertloom.plans.catalog import QUERIES
from alertloom.session import get_session
from alertloom.sinks.console import preview
from alertloom.sinks.tables import write_table
from alertloom.streaming import (
    collector,
    episodes,
    indexer,
    live_views,
    notifications,
    scoring,
)
from alertloom.streaming.runner import Pace, StreamJob


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a named query on a data directory and show the result or write it as table NAME."""
    if name not in QUERIES:
        raise SystemExit(f"no query is called {name}; the command 'queries' lists them")
    result_df = QUERIES[name](spark, data_dir)
    if output:
        write_table(result_df, output, name)
    else:
        preview(result_df, rows)


JOBS = (
    collector.publish_responses,
    collector.clean_bus,
    collector.land_bus,
    collector.deduplicate_messages,
    indexer.index_alerts,
    indexer.upsert_alerts,
    indexer.collect_to_dashboard,
    live_views.count_classes_hourly,
    live_views.slide_heatmap,
    live_views.mark_latest_per_place,
    episodes.follow_episodes,
    notifications.notify_saved_searches,
    scoring.train_and_score,
    scoring.score_with_model_in_service,
    scoring.watch_accuracy,
    archive.clean_archive,
    archive.replay_account,
    archive.backfill_index,
    archive.decode_bus,
    labels.land_deliveries,
    labels.merge_labels,
    training.train_model,
    training.train_balanced_model,
    training.retrain_and_promote,
    training.fit_idf,
    training.export_mllib_model,
    training.import_mllib_model,
    training.copy_models,
    index.refresh_dashboard,
    index.build_tiles,
    index.conform_index,
    index.export_index,
    index.compact_index,
    index.rescore_index,
    index.archive_alerts,
    snapshots.snapshot_table,
    snapshots.list_outdated_versions,
    query,
)

# Help text is keyed by parameter name, since a name has the same meaning in every job.
OPTION_HELP = {
    "account": "the account whose posts are sent",
    "archive": "the table of old documents, divided by day",
    "bus": "the message bus: a folder, or kafka://host:port/topic",
    "checkpoint": "the job's own folder for its progress; name it again to resume",
    "clean": "drop retweets and bare screen names, and remove noise from the texts",
    "cleaned_bus": "the bus for cleaned posts: a folder, or kafka://host:port/topic",
    "compacted": "the versioned table of the compacted index",
    "counts": "the table of counts that the job keeps current",
    "cutoff": "documents posted before this ISO time are moved; UTC unless it has an offset",
    "data_dir": "a folder with the standard tables as NAME.parquet",
    "dataset": "a CSV file of labelled messages, or a folder of them",
    "documents": "the table of stored documents that the index starts from",
    "english_from": "clean, and keep only texts in the English of this table of hand labels",
    "episodes": "the table of episodes that the job keeps current",
    "figures": "the table of accuracy figures that the job keeps current",
    "folder": "the folder to write to",
    "forget_after": "close counts this far behind the newest, such as '7 days', to bound the state",
    "free_form": "also resolve reworded and misspelt places, not only exact names",
    "gazetteer": "the table of place names and coordinates",
    "index": "the table of search documents",
    "interval_seconds": "start a batch this often and keep running",
    "kind": f"which table it is: {', '.join(snapshots.MAINTAINED_TABLES)}",
    "label_files": "the table of delivered CSV files",
    "labels": "a folder in which Parquet files of hand labels arrive",
    "late_after_seconds": "a record is late if it was sent longer than this after its post",
    "late_records": "the side table for late records",
    "location": "the folder of a model in MLlib's own format",
    "markers": "the table of map markers that the job keeps current",
    "max_files": "the most files that a batch takes from a folder",
    "max_records": "the most records in a batch",
    "max_zoom": "the finest zoom level",
    "merged": "the versioned table of the merged training set",
    "models": "the folder of saved models; the newest is in service",
    "name": "the name of a query, as the command 'queries' lists it",
    "notifications": "the table that gets a row for each search and post that meets it",
    "output": "the folder to write to",
    "penalty": "the strength of the L2 penalty",
    "posts": "the archive of scraped posts",
    "quarantine": "the folder for rows that the job cannot use",
    "records": "a table of bus records",
    "responses": "a folder in which Parquet files of search responses arrive",
    "rows": "how many rows to show",
    "search_url": "also send the documents to http[s]://host:port/index",
    "searches": "the table of saved searches",
    "step": "how far apart the windows start",
    "table": "the location of the table",
    "test_from": "labels from this ISO time on judge the candidate; UTC unless it has an offset",
    "topic": "the topic named in the records of a bus folder",
    "training_set": "the table of hand labels",
    "window": "how long a window lasts",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Streaming jobs block until termination."""
    options = vars(build_parser().parse_args(arguments))
    job = options.pop("job")
    if job is None:
        print(
            "\n".join(f"{name}: {_get_summary(func)}" for name, func in QUERIES.items())
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("alertloom").setLevel(logging.INFO)
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = Pace(
            **{field.name: options.pop(field.name) for field in fields(Pace)}
        )
    result = job(get_session(f"alertloom {job.__name__}"), **options)
    if isinstance(result, StreamJob):
        result.wait()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="alertloom",
        description="Collect, locate, classify and index public alerts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        job=None
    )
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_summary(job),
            description=_get_description(job),
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        flag = "--" + name.replace("_", "-")
        if param_type is Pace:
            _add_arguments(
                parser.add_argument_group("pace", _get_description(Pace)), Pace
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true", help=OPTION_HELP[name])
        elif param_type is not SparkSession:
            has_default = parameter.default not in (parameter.empty, None)
            parser.add_argument(
                flag,
                type=_instant if param_type is datetime else param_type,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=OPTION_HELP[name]
                + (" (default: %(default)s)" if has_default else ""),
            )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_description(func: Callable) -> str:
    return inspect.getdoc(func).replace("``", "'")


def _get_summary(func: Callable) -> str:
    return _get_description(func).partition("\n")[0]
