"""Command-line interface with one subcommand per job, exposing job parameters as options."""

import argparse
import inspect
import json
import logging
import re
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from pantrylens.plans import (
    end_to_end,
    exploration,
    ingest,
    inspection,
    mart,
    predictions,
    scoring,
    training,
)
from pantrylens.plans.reporting import Report, logger, report
from pantrylens.queries.index import all_queries, find_query
from pantrylens.session import build_session
from pantrylens.sources.store import StoredTable, VersionedFolder
from pantrylens.streaming import centres, exports, labels, retraining, statistics
from pantrylens.streaming.runner import TriggerConfig

MAX_DISPLAY_ROWS = 20


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    show: int = MAX_DISPLAY_ROWS,
) -> Report:
    """Run a predefined query against a data folder.

    Args:
        name: The name of one of the queries listed below.
        data_dir: The folder containing the input Parquet tables.
        output: The table to write the result to. If omitted, the first rows are printed.
        show: How many rows to print.
    """
    result_df = find_query(name)(spark, data_dir)
    if output is not None:
        return report(
            "query", name=name, rows=StoredTable(spark, output).replace(result_df)
        )
    result_df.show(show, truncate=False)
    return report("query", name=name)


def describe_store(spark: SparkSession, location: str) -> Report:
    """Show the version of a stored table or mart, and the folders that it no longer uses.

    Args:
        location: The folder of the table or mart.
    """
    store = VersionedFolder(spark, location)
    version = store.written_version()
    folders = [store.folder.child(part.folder) for part in version.parts]
    return report(
        "store", version=version.number, folders=folders, unused=store.unused_folders()
    )


COMMANDS: dict[str, Callable[..., Report | StreamingQuery]] = {
    "ingest": ingest.ingest_export,
    "audit-export": ingest.audit_export,
    "apply-updates": ingest.apply_updates,
    "clean": mart.write_clean_table,
    "write-training-files": mart.write_training_files,
    "freeze-rules": mart.freeze_rules,
    "publish-mart": mart.publish_mart,
    "fetch-slice": mart.fetch_slice,
    "explore": exploration.explore_export,
    "train": training.train_model,
    "train-mllib": training.train_mllib_model,
    "select-k": training.select_cluster_count,
    "train-restarts": training.train_best_of_restarts,
    "refit": training.refit_model,
    "retrain": training.retrain_catalogue,
    "predict": scoring.predict_files,
    "score-mart": scoring.score_mart,
    "score-fetches": scoring.score_fetches,
    "refresh-labels": scoring.refresh_labels,
    "score-unlabelled": scoring.score_unlabelled,
    "import-labels": predictions.import_labels,
    "store-posts": predictions.store_posts,
    "upsert-labels": predictions.upsert_labels,
    "export-payloads": predictions.export_payloads,
    "cluster-catalogue": end_to_end.cluster_catalogue,
    "profile": inspection.profile_collection,
    "describe-clusters": inspection.describe_clusters,
    "audit-labels": inspection.audit_labels,
    "follow-exports": exports.follow_exports,
    "follow-fetches": labels.follow_fetches,
    "follow-posts": labels.follow_posts,
    "follow-documents": labels.follow_documents,
    "follow-moments": statistics.follow_moments,
    "follow-daily-counts": statistics.follow_daily_counts,
    "follow-words": statistics.follow_words,
    "follow-centres": centres.follow_centres,
    "follow-and-retrain": retraining.follow_and_retrain,
    "query": run_query,
    "describe-store": describe_store,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving options and help from job signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="pantrylens")
    parser.add_argument(
        "--master", help="The Spark master, unless spark-submit names it."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).split("\nArgs:")[0]
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        _add_options(subparser, job)
    subparsers.choices["query"].epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )
    return parser


def run_command(spark: SparkSession, command: str, **options: object) -> Report:
    """Run a job with parsed options. Streaming jobs block until they catch up or are stopped."""
    trigger_options = {
        field.name: options.pop(field.name)
        for field in fields(TriggerConfig)
        if field.name in options
    }
    result = COMMANDS[command](
        spark,
        **options,
        **({"pace": TriggerConfig(**trigger_options)} if trigger_options else {}),
    )
    if not isinstance(result, StreamingQuery):
        return result
    result.awaitTermination()
    progress = result.lastProgress
    return report(
        "stream", id=result.id, last_batch=progress.batchId if progress else None
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as a line of JSON."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"pantrylens {options['command']}", options.pop("master"))
    try:
        print(json.dumps(run_command(spark, **options)))
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"pantrylens {options['command']}: {error}") from error


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    documented_params = re.findall(
        r"^    (\w+): (.*(?:\n {8}.*)*)", inspect.getdoc(function), re.M
    )
    for name, help_text in documented_params:
        parameter = inspect.signature(function).parameters[name]
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        is_required = parameter.default is parameter.empty
        if not is_required and parameter.default is not None:
            help_text += f" Default: {parameter.default}."
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            help=help_text,
            required=is_required,
            default=None if is_required else parameter.default,
            **(
                {"action": argparse.BooleanOptionalAction}
                if param_type is bool
                else {"type": param_type}
            ),
        )
    if "pace" in inspect.signature(function).parameters:
        _add_options(parser, TriggerConfig)
