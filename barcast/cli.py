"""Run a barcast job or query.

Each job's options are derived from its function signature: a path for each input table, a target
directory, and the job's settings.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial, reduce
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.elastic_net import Penalty
from barcast.jobs import (
    dashboard,
    documents,
    feed,
    history,
    index,
    locations,
    models,
    training,
)
from barcast.market import Timing
from barcast.queries.catalogue import QUERIES
from barcast.session import build_session
from barcast.sinks.table import Table
from barcast.sources.inputs import read_input
from barcast.sources.kafka import read_topic
from barcast.streaming import bars as live_bars
from barcast.streaming import dashboard as live_dashboard
from barcast.streaming import feed as live_feed
from barcast.streaming import forecasts as live_forecasts
from barcast.streaming.at_once import forecast_at_once
from barcast.streaming.catch_up import PartitionOffsets, catch_up
from barcast.streaming.chain import run_live_chain
from barcast.streaming.event_time import decoded_once
from barcast.streaming.refit import refit_models
from barcast.streaming.retraining import DEFAULT_POLICY, forecast_and_retrain
from barcast.streaming.source import follow, replay, read_input_stream

JobFunction = Callable[..., DataFrame | None]

JOBS: dict[str, JobFunction] = {
    "flatten-payloads": feed.flatten_payloads,
    "publish-feed": feed.publish_feed,
    "publish-posts": feed.publish_posts,
    "relay-posts": live_feed.relay_posts,
    "forward-to-kafka": live_feed.forward_to_kafka,
    "publish-changes": live_feed.publish_changes,
    "quarantine-messages": feed.quarantine_messages,
    "load-locations": locations.load_locations,
    "assemble-histories": history.assemble_histories,
    "upsert-history": history.upsert_history,
    "write-examples": training.write_examples,
    "train": training.train_models,
    "train-from-slices": training.train_from_slices,
    "train-on-everything": training.train_on_everything,
    "train-close-baseline": training.train_close_baseline,
    "train-forecasters": training.train_forecasters,
    "tune-penalties": training.tune_penalties,
    "train-and-forecast": training.train_and_forecast,
    "forecast-with-fallback": training.forecast_with_fallback,
    "publish-registry": models.publish_registry,
    "promote-models": models.promote_models,
    "export-ml-model": models.export_ml_model,
    "forecast-live": live_forecasts.forecast_live,
    "forecast-at-once": forecast_at_once,
    "catch-up": catch_up,
    "run-live-chain": run_live_chain,
    "forecast-and-retrain": forecast_and_retrain,
    "forecast-with-model-in-force": live_forecasts.forecast_with_model_in_force,
    "keep-forecast-board": live_forecasts.keep_forecast_board,
    "monitor-errors": live_forecasts.monitor_errors,
    "refit-models": refit_models,
    "archive-bars": live_bars.archive_bars,
    "roll-up-hours": live_bars.roll_up_hours,
    "track-sessions": live_bars.track_sessions,
    "catch-late-bars": live_bars.catch_late_bars,
    "backfill": documents.backfill,
    "payloads-to-chart": documents.payloads_to_chart,
    "replay-into-index": index.replay_into_index,
    "compact-index": index.compact_index,
    "export-index": index.export_index,
    "forward-to-index": live_dashboard.forward_to_index,
    "publish-charts": dashboard.publish_charts,
    "publish-map": dashboard.publish_map,
    "refresh-charts": live_dashboard.refresh_charts,
    "refresh-map": live_dashboard.refresh_map,
}

# Streaming jobs that accept unordered input, and those whose window size is not a CLI option.
_IN_ANY_ORDER = {
    live_forecasts.forecast_with_model_in_force,
    live_forecasts.keep_forecast_board,
    live_dashboard.forward_to_index,
    live_dashboard.refresh_charts,
    live_dashboard.refresh_map,
}
_FIXED_WINDOWS = {
    live_bars.roll_up_hours: 60,
    forecast_and_retrain: DEFAULT_POLICY.cycle_minutes,
}

# Maps job parameter names to input tables.
INPUTS = {
    "payloads": "vendor_payloads",
    "posts": "shipper_posts",
    "messages": "wire_messages",
    "slices": "history_slices",
    "history": "history_bars",
    "models": "saved_models",
    "read_models": "saved_models",
    "locations": "symbol_locations",
    "documents": "forecast_docs",
}


def _parse_penalty(text: str) -> Penalty:
    reg_param, elastic_net_param = map(float, text.split(","))
    return Penalty(reg_param, elastic_net_param)


def _parse_timing(text: str) -> Timing:
    bar_minutes, lateness_minutes = map(int, text.split(","))
    return Timing(bar_minutes, lateness_minutes)


def _parse_positions(text: str) -> PartitionOffsets:
    return dict(map(int, pair.split(":")) for pair in text.split(","))


# Maps each setting type to its argparse converter and metavar.
_SETTING_FORMS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    int | None: (int, "N"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime | None: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    Penalty: (_parse_penalty, "STRENGTH,MIX"),
    PartitionOffsets | None: (_parse_positions, "PARTITION:POSITION,..."),
    Timing: (_parse_timing, "BAR_MINUTES,LATENESS_MINUTES"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_options(job_parser, job)

    query_parser = subparsers.add_parser(
        "query", help="Run any query on a folder of input tables."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "--target",
        help="the table to publish the result as; without it, some rows are shown",
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: JobFunction) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.removeprefix("read_").replace("_", "-")
        if name in INPUTS:
            parser.add_argument(
                flag,
                dest=name,
                required=True,
                nargs="+",
                metavar="PATH",
                help=INPUTS[name],
            )
        elif name == "target":
            parser.add_argument(
                flag,
                required=True,
                metavar="FOLDER",
                help="where tables and checkpoints go",
            )
        elif name == "live":
            run_mode = parser.add_mutually_exclusive_group()
            run_mode.add_argument(
                flag, action="store_true", help="keep running when the input is used up"
            )
            run_mode.add_argument(
                "--close",
                action="store_true",
                help="finish all windows when the input is used up",
            )
            run_mode.add_argument(
                "--replay",
                action="store_true",
                help="take an archive in any form once, and close",
            )
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.annotation in _SETTING_FORMS:
            converter, metavar = _SETTING_FORMS[parameter.annotation]
            required = parameter.default is inspect.Parameter.empty
            help_text = None if required else f"default: {parameter.default}"
            parser.add_argument(
                flag, type=converter, metavar=metavar, required=required, help=help_text
            )


def run_job(
    spark: SparkSession, job: JobFunction, options: argparse.Namespace
) -> DataFrame | None:
    """Load a job's inputs and run it. For streaming jobs, the first input is read as a stream."""
    parameters = list(inspect.signature(job).parameters)
    job_kwargs = {
        name: value
        for name in parameters
        if (value := getattr(options, name, None)) is not None
    }
    stream_paths = job_kwargs.pop(parameters[0]) if "live" in parameters else None
    for name in INPUTS.keys() & job_kwargs.keys():
        reader = partial(_read_batch_inputs, spark, INPUTS[name], job_kwargs[name])
        job_kwargs[name] = reader if name.startswith("read_") else reader()
    if stream_paths is None:
        return job(**job_kwargs)

    table = INPUTS[parameters[0]]
    bounded_job = partial(job, **job_kwargs | {"live": False})
    input_opts = _get_input_options(bounded_job, table)
    if options.replay:
        return replay(
            _read_batch_inputs(spark, table, stream_paths),
            table,
            options.target,
            bounded_job,
            **input_opts,
        )
    source = _open_streams(spark, table, stream_paths, job in _IN_ANY_ORDER)
    if job in _IN_ANY_ORDER:
        return job(source, **job_kwargs)
    return follow(
        source,
        table,
        options.target,
        bounded_job,
        close=options.close,
        live=options.live,
        **input_opts,
    )


def _get_input_options(job: partial, table: str) -> dict[str, object]:
    """Return a job's input preprocessing and the event-time gap that closes its windows; empty if it has no timing."""
    settings = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    if not (timing := settings.get("timing")):
        return {}
    window_minutes = (
        _FIXED_WINDOWS.get(job.func)
        or settings.get("window_minutes")
        or settings.get("gap_minutes", 0)
    )
    decode_opts = (
        {"prepare": partial(decoded_once, timing=timing)}
        if table == "wire_messages"
        else {}
    )
    return {"closing_minutes": timing.closing_minutes(window_minutes), **decode_opts}


def _read_batch_inputs(
    spark: SparkSession, table: str, paths: Sequence[str]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName, (read_input(spark, table, path) for path in paths)
    )


def _open_streams(
    spark: SparkSession, table: str, paths: Sequence[str], in_any_order: bool
) -> DataFrame:
    """Union streams from directories or Kafka topics given as ``kafka://<servers>/<topic>?<option>=<value>&...``."""

    def open_stream(path: str) -> DataFrame:
        url = urlsplit(path)
        if url.scheme == "kafka":
            return read_topic(
                spark, url.netloc, url.path[1:], **dict(parse_qsl(url.query))
            )
        return read_input_stream(spark, path, table, in_any_order)

    return reduce(DataFrame.unionByName, map(open_stream, paths))


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    if options.command == "query":
        result = QUERIES[options.name](spark, options.data_dir)
        if options.target:
            result = Table(spark, options.target).publish(result).read()
    else:
        result = run_job(spark, JOBS[options.command], options)
    if result is not None:
        result.show()
