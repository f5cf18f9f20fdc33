"""CLI argument definitions. Help text comes from the docstrings of commands, jobs and queries."""

import inspect
from argparse import ArgumentParser as Parser
from argparse import RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping
from dataclasses import fields

from crosstick.cli import commands
from crosstick.jobs.daily import DAILY_JOBS
from crosstick.plans.catalog import QUERIES
from crosstick.settings import CLOCKS, DEFAULTS, Settings
from crosstick.sinks import keyed_server
from crosstick.sources.days import calendar_day, today, yesterday
from crosstick.streaming.catalog import LIVE_JOBS
from crosstick.streaming.job import CONTINUOUS
from crosstick.streaming.signals import QuoteSignals


def build_parser() -> Parser:
    """Build the argument parser. The parsed namespace exposes the selected command as ``run``."""
    batch_adders = (_add_source, _add_output, _add_settings)
    add_live_job = _make_choice_adder("job", LIVE_JOBS)
    adders_by_command = {
        commands.daily: (
            _make_choice_adder("job", DAILY_JOBS),
            _add_day,
            *batch_adders,
            _add_catalog,
            _add_store,
        ),
        commands.catch_up: (*batch_adders, _add_days, _add_catalog, _add_store),
        commands.reprocess: (*batch_adders, _add_days, _add_catalog, _add_store),
        commands.merge_late: (*batch_adders, _add_days),
        commands.rollup: (_add_output, _add_days),
        commands.normalize: (_add_captures, _add_text_archive, _add_output),
        commands.register: (_add_text_archive, _add_database),
        commands.validate: (*batch_adders, _add_days),
        commands.compact: (_add_source, _add_output, _add_days),
        commands.sketch_trades: (*batch_adders, _add_days),
        commands.live: (
            add_live_job,
            _add_stream,
            _add_output,
            _add_settings,
            _add_store,
        ),
        commands.replay_captures: (
            add_live_job,
            _add_captures,
            _add_output,
            _add_settings,
        ),
        commands.apply_puts: (_add_captures, _add_output, _add_batches),
        commands.serve: (_add_view, _add_output),
        commands.query: (_make_choice_adder("name", QUERIES), _add_captures, _add_save),
    }
    parser = Parser(
        prog="crosstick", description="Cross-venue market analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for handler, adders in adders_by_command.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for add_arguments in adders:
            add_arguments(subparser)
        subparser.add_argument(
            "--rows", type=int, default=100, help="most rows of a result to print"
        )
    return parser


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _make_choice_adder(
    name: str, choices: Mapping[str, object]
) -> Callable[[Parser], None]:
    def add_choice_argument(parser: Parser) -> None:
        parser.add_argument(
            name,
            choices=choices,
            metavar=name.upper(),
            help="one of those listed below",
        )
        parser.formatter_class = RawDescriptionHelpFormatter
        parser.epilog = "\n".join(
            f"{choice}\n    {_docstring_summary(obj)}"
            for choice, obj in choices.items()
        )

    return add_choice_argument


def _add_source(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--archive", metavar="DIR", help="text files under DIR/DATASET/dt=DAY"
    )
    source.add_argument(
        "--captures",
        metavar="DIR",
        help="the Parquet tables raw_bbo, raw_depth and raw_trades",
    )
    source.add_argument("--database", help="the catalog tables raw_DATASET_json")


def _add_captures(parser: Parser) -> None:
    parser.add_argument(
        "--captures",
        metavar="DIR",
        required=True,
        help="the folder of captured Parquet tables",
    )


def _add_text_archive(parser: Parser) -> None:
    parser.add_argument(
        "--archive",
        metavar="DIR",
        required=True,
        help="text files under DIR/DATASET/dt=DAY",
    )


def _add_output(parser: Parser) -> None:
    parser.add_argument(
        "--output",
        metavar="DIR",
        required=True,
        help="the folder that holds the jobs' tables",
    )


def _add_database(parser: Parser) -> None:
    parser.add_argument(
        "--database", default="default", help="where the tables raw_DATASET_json go"
    )


def _add_day(parser: Parser) -> None:
    parser.add_argument(
        "day",
        nargs="?",
        metavar="DAY",
        type=calendar_day,
        help="yyyy-MM-dd; default: today in UTC",
    )


def _add_days(parser: Parser) -> None:
    parser.add_argument(
        "--from",
        dest="first",
        metavar="DAY",
        type=calendar_day,
        help="yyyy-MM-dd; open if left out",
    )
    # Several commands never reprocess a day, so the current, incomplete day must be requested explicitly.
    parser.add_argument(
        "--to",
        dest="last",
        metavar="DAY",
        type=calendar_day,
        default=yesterday(),
        help="inclusive; default: yesterday",
    )


def _add_store(parser: Parser) -> None:
    parser.add_argument(
        "--hbase", metavar="HOST", help="also send keyed results to this Thrift gateway"
    )
    parser.add_argument("--hbase-port", type=int, default=keyed_server.THRIFT_PORT)
    parser.add_argument(
        "--hbase-table",
        nargs=2,
        action="append",
        metavar=("STORE", "TABLE"),
        help="rename a store",
    )


def _add_catalog(parser: Parser) -> None:
    parser.add_argument(
        "--expose",
        metavar="DATABASE",
        help="from now on, keep the results as tables there",
    )


def _add_settings(parser: Parser) -> None:
    group = parser.add_argument_group("business parameters")
    for field in fields(Settings):
        flag = f"--{field.name.replace('_', '-')}"
        default = getattr(DEFAULTS, field.name)
        if field.type is bool:
            group.add_argument(flag, action="store_true")
        else:
            choices = CLOCKS if field.name == "clock" else None
            group.add_argument(
                flag,
                type=field.type,
                default=default,
                choices=choices,
                help=f"default: {default}",
            )


def _add_stream(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--broker", metavar="SERVERS", help="Kafka bootstrap servers")
    source.add_argument(
        "--captures",
        metavar="DIR",
        help="captured tables to which files are added in arrival order",
    )
    parser.add_argument(
        "--topic",
        action="append",
        help="one for each input, in place of its usual topic",
    )
    parser.add_argument(
        "--offsets",
        default="latest",
        help="where a new checkpoint starts reading the broker",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most messages that one micro-batch takes from the broker",
    )
    parser.add_argument(
        "--trigger", default=CONTINUOUS.trigger, help="pause between micro-batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )
    parser.add_argument(
        "--checkpoint", default=CONTINUOUS.checkpoint, help="a new name starts afresh"
    )
    parser.add_argument(
        "--partition-ms",
        type=int,
        default=CONTINUOUS.partition_ms,
        help="least span of a part",
    )
    parser.add_argument(
        "--disorder-ms",
        type=int,
        default=5_000,
        help="how far the source's partitions may drift",
    )
    parser.add_argument(
        "--route-to",
        metavar="SERVERS",
        help="let the router publish to Kafka instead of files",
    )


def _add_batches(parser: Parser) -> None:
    parser.add_argument(
        "--batches", type=int, default=1, help="apply the log in this many steps"
    )


def _add_view(parser: Parser) -> None:
    signal_jobs = [
        name for name, job_cls in LIVE_JOBS.items() if issubclass(job_cls, QuoteSignals)
    ]
    parser.add_argument(
        "view", choices=("signals", "confirmed", "overview", "merged", "agreement")
    )
    parser.add_argument(
        "--limit", type=int, default=5, help="how many signals or confirmed trades"
    )
    parser.add_argument(
        "--per-symbol", action="store_true", help="apply the limit to each symbol"
    )
    parser.add_argument(
        "--by-time",
        action="store_true",
        help="newest first by the time in the key, not in key order",
    )
    parser.add_argument(
        "--open-day",
        type=calendar_day,
        default=today(),
        help="where the merged view turns live",
    )
    parser.add_argument(
        "--from-puts",
        action="store_true",
        help="read the cells that apply-puts has merged",
    )
    parser.add_argument(
        "--signals-of",
        choices=signal_jobs,
        default=QuoteSignals.name,
        help="the live job to read",
    )


def _add_save(parser: Parser) -> None:
    parser.add_argument(
        "--save", metavar="DIR", help="write the result to this new Parquet folder"
    )
