"""Command-line interface with one subcommand per job or report.

Each subcommand's arguments are derived from its function's signature. Required parameters become
positional arguments, the rest become options, and the function's docstring is the help text.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators import (
    alerting,
    bursts,
    deliveries,
    evaluation,
    monitoring,
    reporting,
    search,
)
from txnrisk.plans import (
    alerts,
    ingest,
    profiling,
    renewal,
    reports,
    store,
    training,
    upkeep,
)
from txnrisk.queries import all_queries
from txnrisk.session import build_session
from txnrisk.sources.csv_files import read_transactions_csv, write_report_csv
from txnrisk.sources.datasets import read_dataset, read_raw_lines, read_transactions
from txnrisk.sources.stores import (
    read_alerts,
    read_predictions_by_date_range,
    read_predictions,
)
from txnrisk.sources.topics import Topic, open_topic
from txnrisk.streaming import landing, monitors, rates, rehearsals, scoring


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory containing the standard tables."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


# Jobs write to the destinations passed as arguments.
JOBS: dict[str, Callable[..., Any]] = {
    "ingest": ingest.ingest_csv,
    "combine": ingest.combine_files,
    "profile": profiling.write_profile,
    "patterns": profiling.write_pattern_report,
    "explore": profiling.write_exploration,
    "train": training.train_and_compare,
    "export-models": training.export_models,
    "train-and-export": training.train_and_export,
    "tune-depth": renewal.tune_forest_depth,
    "renew-models": renewal.retrain_and_promote,
    "publish": ingest.publish_file,
    "score-topic": scoring.score_topic,
    "rehearse-restart": rehearsals.rehearse_restart,
    "preview-topic": landing.preview_topic,
    "land-topic": landing.ingest_transactions,
    "quarantine-topic": landing.quarantine_topic,
    "watch-health": monitors.monitor_topic_health,
    "watch-quality": monitors.monitor_model_quality,
    "watch-totals": monitors.monitor_sliding_totals,
    "track-hours": rates.track_hourly_counts,
    "track-merchants": rates.track_merchant_rates,
    "score-file": store.score_file,
    "create-store": store.create_store,
    "apply-writes": store.apply_writes,
    "backfill-predictions": store.backfill_predictions,
    "rescore": store.rescore_predictions,
    "raise-alerts": alerts.raise_alerts,
    "backfill-alerts": alerts.backfill_alerts,
    "notify": alerts.queue_notifications,
    "refresh-dashboard": reports.refresh_dashboard,
    "refresh-bi": reports.refresh_bi_dataset,
    "export-report": reports.export_window,
    "compact": upkeep.compact_table,
    "unused-folders": upkeep.unused_folders,
}

# Reports are read-only. Results are printed or written to --output.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "kpis": monitoring.overview_kpis,
    "hourly": monitoring.hourly_fraud_rate,
    "rate-by": monitoring.fraud_rate_by_attributes,
    "rate-by-amount": monitoring.fraud_rate_by_amount,
    "rate-by-age": reporting.fraud_by_age_group,
    "rate-by-time": reporting.fraud_by_time_of_day,
    "amount-by-status": reporting.amount_by_status,
    "trend": reporting.fraud_trend,
    "drill-down": reporting.decomposition_tree,
    "feed": search.list_transactions,
    "search": search.search_transactions,
    "detail": search.transaction_detail,
    "bursts": bursts.sessionize_flagged_transactions,
    "recent-alerts": alerting.recent_alerts,
    "reconcile-alerts": alerting.reconcile_alerts,
    "rank-cards": alerting.rank_cards,
    "audit-files": deliveries.audit_files,
    "infer-types": deliveries.infer_types,
    "evaluate-later": training.evaluate_out_of_time,
    "explain-flags": store.explain_predictions,
    "thresholds": evaluation.threshold_sweep,
    "weekly-quality": evaluation.weekly_quality,
    "sliding-totals": monitors.read_sliding_totals,
    "tracked-hours": rates.read_hourly_counts,
    "tracked-merchants": rates.read_merchant_rates,
    "read-csv": read_transactions_csv,
    "table": read_dataset,
    "query": run_query,
}

# Readers that load a path or URI argument as a DataFrame, keyed by parameter name.
_READERS = {
    "alerts": read_alerts,
    "transactions": read_transactions,
    "lines": read_raw_lines,
    "holdout": read_dataset,
}
_NON_CLI_PARAMETERS = ("spark", "schema")

# Help text for parameters shared by several commands.
_PARAMETER_HELP = {
    "alerts": "the alert table: a path, or cassandra://keyspace/table",
    "anchor": "whether the window starts at the earliest time or ends at the latest",
    "checkpoint": "the folder that records the job's progress; give the same one to resume",
    "folder": "the folder that holds the job's tables",
    "full_features": "derive all 14 model inputs as in training, instead of setting seven to 0",
    "hours": "the length of the time window",
    "interval": "run without end, with a batch this often, such as '10 seconds'",
    "limit": "how many rows to list",
    "lines": "delivered CSV files",
    "models": "a folder of trained models, or a table of exported ones",
    "names": "the models to use",
    "outbox": "the table of notifications to send",
    "partitions": "how many tasks fit a tree model, by default set by its rows; like the seed, decides what it samples",
    "predictions": "the prediction store: a path, or cassandra://keyspace/table",
    "quarantine": "the table for rows that are set aside",
    "recording": "a Parquet file or folder of messages",
    "rejects": "the table for messages that cannot be scored",
    "scores": "the table for each prediction's inputs and probability",
    "source": "transactions as CSV, Parquet or a table",
    "sources": "transactions as CSV, Parquet or tables",
    "start_from": "existing predictions to begin with",
    "state_partitions": "how many tasks hold the stream's state; fixed once it has a checkpoint",
    "store": "the prediction store: a path, or cassandra://keyspace/table",
    "table": "the path of the table",
    "topic": "kafka://host:port/name, or a folder of messages",
    "writes": "numbered writes to the prediction store, as Parquet",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "txnrisk",
        description="Card-transaction risk analytics on Apache Spark.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in (JOBS | REPORTS).items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            epilog=_format_query_list() if function is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, function)
        if name in REPORTS:
            if "predictions" in inspect.signature(function).parameters:
                subparser.add_argument(
                    "--model", help="use only this model's predictions"
                )
                date_range_options = {
                    "nargs": 2,
                    "type": date.fromisoformat,
                    "metavar": ("FIRST", "LAST"),
                }
                subparser.add_argument(
                    "--days",
                    help="use only the predictions of these event dates",
                    **date_range_options,
                )
            subparser.add_argument(
                "--rows",
                type=int,
                default=100,
                help="how many rows to print (default: 100)",
            )
            subparser.add_argument(
                "--output",
                help="a new folder for all rows: CSV if it ends in .csv, else Parquet",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"txnrisk {args.command}")
    try:
        _run(spark, args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"txnrisk {args.command}: {error}\n")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = _call_with_args((JOBS | REPORTS)[args.command], spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif args.command in REPORTS:
        _output_report(result, args.output, args.rows)


def _format_query_list() -> str:
    lines = (
        f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in sorted(all_queries().items())
    )
    return "\n".join(["queries:", *lines])


def _iter_cli_parameters(
    function: Callable[..., Any],
) -> Iterator[tuple[inspect.Parameter, Any]]:
    """Yield each parameter exposed on the CLI with its type, unwrapping ``T | None`` to ``T``."""
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name not in _NON_CLI_PARAMETERS:
            type_args = get_args(hints[name])
            yield parameter, type_args[0] if NoneType in type_args else hints[name]


def _add_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., Any]
) -> None:
    for parameter, param_type in _iter_cli_parameters(function):
        if dataclasses.is_dataclass(param_type):
            _add_arguments(parser, param_type)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name,
                help=_PARAMETER_HELP.get(parameter.name),
                **_get_argparse_options(param_type),
            )
        else:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            display_default = (
                " ".join(map(str, default)) if isinstance(default, tuple) else default
            )
            help_text = _PARAMETER_HELP.get(parameter.name, "") + (
                f" (default: {display_default})" if display_default else ""
            )
            parser.add_argument(
                option,
                default=default,
                help=help_text.strip(),
                **_get_argparse_options(param_type),
            )


def _get_argparse_options(param_type: Any) -> dict[str, Any]:
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        return {"nargs": "+", "type": get_args(param_type)[0]}
    if get_origin(param_type) is Mapping:
        return {"nargs": "+", "type": _parse_key_value, "metavar": "NAME=VALUE"}
    return {"type": {int: int, float: float, Topic: open_topic}.get(param_type, str)}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _call_with_args(
    function: Callable[..., Any], spark: SparkSession, args: argparse.Namespace
) -> Any:
    kwargs = (
        {"spark": spark} if "spark" in inspect.signature(function).parameters else {}
    )
    for parameter, param_type in _iter_cli_parameters(function):
        value = (
            _call_with_args(param_type, spark, args)
            if dataclasses.is_dataclass(param_type)
            else getattr(args, parameter.name)
        )
        if param_type is DataFrame:
            value = _read(spark, parameter.name, value, args)
        elif value and get_origin(param_type) is Mapping:
            value = dict(value)
        kwargs[parameter.name] = value
    return function(**kwargs)


def _read(
    spark: SparkSession, param_name: str, uri: str, args: argparse.Namespace
) -> DataFrame:
    if param_name != "predictions":
        return _READERS[param_name](spark, uri)
    df = (
        read_predictions_by_date_range(spark, uri, *args.days)
        if args.days
        else read_predictions(spark, uri)
    )
    return df.where(df.model == args.model) if args.model else df


def _output_report(
    report_df: DataFrame, output_path: str | None, num_rows: int
) -> None:
    if output_path is None:
        report_df.show(num_rows, truncate=False)
    elif output_path.endswith(".csv"):
        write_report_csv(report_df, output_path)
    else:
        report_df.write.parquet(output_path)
