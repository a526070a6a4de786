"""Command-line interface with one subcommand per job, plus ``query`` and ``stream`` groups."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from propensa import plans, streaming
from propensa.jobs.ablation import base_score_ablation
from propensa.jobs.bucketing import store_by_client
from propensa.jobs.dialog_scoring import dialog_scoring_job
from propensa.jobs.event_order import event_order_scores
from propensa.jobs.field_embeddings import event_field_embeddings
from propensa.jobs.final_scoring import final_scoring_job
from propensa.jobs.refresh import refresh_month
from propensa.jobs.restatement import apply_late_events, build_restatable_features
from propensa.jobs.saved_models import (
    explain_from_saved,
    fit_and_save,
    score_from_saved,
)
from propensa.jobs.saved_sequences import fit_and_save_sequences, score_saved_sequences
from propensa.jobs.sequence_scoring import (
    sequence_scoring_job,
    sequence_summary_vectors,
)
from propensa.jobs.stacked import stacked_propensity_job
from propensa.session import build_session
from propensa.settings import DEFAULTS, Settings
from propensa.sources.tables import overwrite_table

JOBS = {
    "stacked": stacked_propensity_job,
    "dialogs": dialog_scoring_job,
    "sequences": sequence_scoring_job,
    "summaries": sequence_summary_vectors,
    "final": final_scoring_job,
    "fit": fit_and_save,
    "score": score_from_saved,
    "explain": explain_from_saved,
    "fit-sequences": fit_and_save_sequences,
    "score-sequences": score_saved_sequences,
    "event-order": event_order_scores,
    "ablation": base_score_ablation,
    "embeddings": event_field_embeddings,
    "by-client": store_by_client,
    "refresh": refresh_month,
    "build-restatable": build_restatable_features,
    "restate": apply_late_events,
}

# Job-specific options, keyed by the job parameter they map to.
_OPTIONS = {
    "score_dir": ("--scores", str, "the output folder of the dialog and sequence jobs"),
    "model_dir": ("--models", str, "the folder for fitted models and encoders"),
    "month": ("--month", date.fromisoformat, "the month-end to add, as yyyy-MM-dd"),
    "cutoff": ("--cutoff", date.fromisoformat, "the month-end to score, as yyyy-MM-dd"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("propensa").setLevel(logging.INFO)

    handler = options["run"]
    params = inspect.signature(handler).parameters
    result = handler(
        build_session(), **{name: options[name] for name in params if name in options}
    )
    if "output_dir" not in params:
        overwrite_table(result, f"{options['output_dir']}/{handler.__name__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="propensa", description="Product propensities on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in JOBS.items():
        _add_subcommand(subparsers, name, job)
    for group, package in (("query", plans), ("stream", streaming)):
        command_group = subparsers.add_parser(group, help=_get_help_summary(package))
        command_group = command_group.add_subparsers(required=True, metavar="name")
        for query in _discover_queries(package):
            _add_subcommand(
                command_group, query.__name__.removeprefix("stream_"), query
            )
    return parser


def _add_subcommand(subparsers: argparse.Action, name: str, handler: Callable) -> None:
    parser = subparsers.add_parser(
        name, help=_get_help_summary(handler), description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    parser.add_argument(
        "--input", dest="input_dir", required=True, help="the raw tables' folder"
    )
    parser.add_argument(
        "--output", dest="output_dir", required=True, help="the results' folder"
    )
    params = inspect.signature(handler).parameters
    for param, (flag, arg_type, help_text) in _OPTIONS.items():
        if param in params:
            parser.add_argument(
                flag, dest=param, type=arg_type, required=True, help=help_text
            )
    if "settings" in params:
        help_text = "a TOML file that overrides default settings"
        parser.add_argument(
            "--settings", type=_read_settings, default=DEFAULTS, help=help_text
        )


def _discover_queries(package: ModuleType) -> list[Callable[..., DataFrame]]:
    """Return the public functions in a package's modules that take an ``input_dir`` parameter."""
    modules = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    return [
        function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and not name.startswith("_")
        and "input_dir" in inspect.signature(function).parameters
    ]


def _get_help_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("%", "%%")


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text())
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc
