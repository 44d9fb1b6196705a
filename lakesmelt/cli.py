"""Run loads and checks from config files. A scheduler calls this once for each task."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from datetime import date

from lakesmelt.audit.code_log import logged_to_table
from lakesmelt.jobs.index import all_jobs
from lakesmelt.plans.chain import run_chain
from lakesmelt.plans.config import LayerConfig, load_config
from lakesmelt.plans.file_config import read_uploads
from lakesmelt.plans.file_loader import FileLoader, LoadRequest
from lakesmelt.plans.layers import run_layer
from lakesmelt.plans.path_checks import run_release_gate_on_files
from lakesmelt.plans.tracker import FAILED
from lakesmelt.run import Run
from lakesmelt.session import build_session
from lakesmelt.settings import validate_choice
from lakesmelt.streaming import run_stream
from lakesmelt.streaming.deliveries import deliver_new_rows
from lakesmelt.tables import Lake

_LAYERS = ("bronze", "silver", "gold")

Command = Callable[[argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakesmelt").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.command(args) or 0


def _layer(args: argparse.Namespace) -> None:
    """Run one layer's config. With --checkpoint, process only new input."""
    config = load_config(args.config, dict(args.var))
    with _opened(args) as (lake, run):
        if args.checkpoint:
            run_stream(lake, args.layer, config, run, args.checkpoint)
        else:
            run_layer(lake, args.layer, config, run)


def _chain(args: argparse.Namespace) -> None:
    """Run configs in order. Rerun with the same --correlation-id to resume after a failure."""
    variables = dict(args.var)
    tasks = [
        (validate_choice(layer, _LAYERS, "layer"), load_config(path, variables))
        for layer, path in args.task
    ]
    with _opened(args) as (lake, run):
        run_chain(lake, tasks, run)


def _load_files(args: argparse.Namespace) -> int:
    """Load a category's landing files using the file config. Exit with 1 if any file fails."""
    request = LoadRequest(
        **{field.name: getattr(args, field.name) for field in fields(LoadRequest)}
    )
    with _opened(args) as (lake, run):
        uploads = None
        if args.config_csv:
            uploads = read_uploads(lake.spark, args.config_csv, dict(args.var))
        tracker_df = FileLoader(lake, run).load(request, uploads)
        status_counts = dict(tracker_df.groupBy("load_status").count().collect())
    print(status_counts)
    return 1 if FAILED in status_counts else 0


def _deliver(args: argparse.Namespace) -> None:
    """Export the rows added to a table since the last delivery as files."""
    with _opened(args) as (lake, run):
        deliver_new_rows(
            lake, load_config(args.config, dict(args.var)), run, args.checkpoint
        )


def _compact(args: argparse.Namespace) -> None:
    """Compact a table's data files and list the folders it no longer uses."""
    with _opened(args) as (lake, _):
        table = lake.table(args.table)
        table.compact()
        print(*table.unused_folders(), sep="\n")


def _validate(args: argparse.Namespace) -> None:
    """Validate configs without starting Spark."""
    for path in args.config:
        LayerConfig(load_config(path, dict(args.var))).validate()
        print(f"{path}: ok")


def _release_gate(args: argparse.Namespace) -> int:
    """Validate each environment's event and manual path configs. Exit with 1 if any check fails."""
    config_files = {}
    for env, event_csv, manual_csv in args.env:
        config_files |= {(env, "event"): event_csv, (env, "manual"): manual_csv}
    results = run_release_gate_on_files(build_session(), config_files).collect()
    for result in results:
        print(result.asDict())
    return 0 if all(result.passed for result in results) else 1


def _jobs(args: argparse.Namespace) -> None:
    """List the card issuer's jobs."""
    for name, job in all_jobs().items():
        print(f"{name}: {_get_docstring_summary(job)}")


def _job(args: argparse.Namespace) -> None:
    """Run one of the card issuer's jobs, and show its result or write it as Parquet."""
    jobs = all_jobs()
    result_df = jobs[validate_choice(args.name, jobs, "job")](
        build_session(), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


@contextmanager
def _opened(args: argparse.Namespace) -> Iterator[tuple[Lake, Run]]:
    run_args = {field.name: getattr(args, field.name) for field in fields(Run)}
    run = Run(**{name: value for name, value in run_args.items() if value})
    lake = Lake(build_session(), args.lake, args.landing, args.prefix)
    with logged_to_table(lake, run):
        yield lake, run


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an equals sign")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    var_parser = argparse.ArgumentParser(add_help=False)
    var_parser.add_argument(
        "--var",
        type=_parse_key_value,
        action="append",
        default=[],
        help="NAME=VALUE for ${NAME} in a config",
    )
    run_parser = argparse.ArgumentParser(add_help=False, parents=[var_parser])
    run_parser.add_argument(
        "--lake", required=True, help="the folder that holds the tables"
    )
    run_parser.add_argument(
        "--landing", help="where source files arrive; <lake>/landing by default"
    )
    run_parser.add_argument(
        "--prefix", default="", help="put before every database name"
    )
    for name in (
        "run-id",
        "correlation-id",
        "job-id",
        "user-id",
        "manual-intervention-reason",
    ):
        run_parser.add_argument(
            f"--{name}", help="recorded in lineage columns and audit rows"
        )
    run_parser.add_argument(
        "--today", type=date.fromisoformat, help="the last day of a look-back"
    )

    parser = argparse.ArgumentParser("lakesmelt", description=__doc__)
    subparsers = parser.add_subparsers(dest="entry_point", required=True)

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(command), parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    layer_parser = add_command("layer", _layer, run_parser)
    layer_parser.add_argument("layer", choices=_LAYERS)
    layer_parser.add_argument("config")
    layer_parser.add_argument(
        "--checkpoint", help="this job's own folder for its progress"
    )

    add_command("chain", _chain, run_parser).add_argument(
        "task", type=_parse_key_value, nargs="+", help="LAYER=CONFIG"
    )

    load_parser = add_command("load-files", _load_files, run_parser)
    load_parser.add_argument("category")
    load_parser.add_argument(
        "--config-csv", help="a release's rows for the file config"
    )
    for name in ("subcategory", "file-name", "begin-date", "end-date"):
        load_parser.add_argument(f"--{name}", default="")

    deliver_parser = add_command("deliver", _deliver, run_parser)
    deliver_parser.add_argument("config")
    deliver_parser.add_argument(
        "--checkpoint", required=True, help="this job's folder for its progress"
    )

    add_command("compact", _compact, run_parser).add_argument("table")
    add_command("validate", _validate, var_parser).add_argument("config", nargs="+")
    add_command("release-gate", _release_gate).add_argument(
        "--env",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "EVENT", "MANUAL"),
    )

    add_command("jobs", _jobs)
    job_parser = add_command("job", _job)
    job_parser.add_argument("name")
    job_parser.add_argument("data_dir", help="the folder of the source tables")
    job_parser.add_argument("--output", help="a new folder for the result")
    return parser
