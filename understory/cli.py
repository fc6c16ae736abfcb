"""Command-line interface: ``python -m understory`` or ``spark-submit understory/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields

from understory import plans
from understory.from_files import train, train_records
from understory.operators.centers import get_model_width
from understory.operators.centroids import compute_assignment_costs
from understory.operators.nearest import with_nearest_center
from understory.record_model import RecordModel
from understory.session import build_session
from understory.settings import TrainingSettings
from understory.sources.folders import write_and_read_back
from understory.sources.models import load_centers, save_centers
from understory.sources.text_points import TAB, read_points

MAX_DISPLAYED_CLUSTERS = 1_000


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="understory", description="Canopy k-means on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    files_parser = argparse.ArgumentParser(add_help=False)
    files_parser.add_argument(
        "path", help="a file, folder or glob of headerless lines of numbers"
    )
    files_parser.add_argument(
        "output", help="the folder for results and quarantined lines"
    )
    files_parser.add_argument("--separator", default=TAB, help="a tab unless given")
    files_parser.add_argument(
        "--strict", action="store_true", help="fail on a line that is no point"
    )

    settings_parser = argparse.ArgumentParser(add_help=False)
    for setting in fields(TrainingSettings):
        flag = f"--{setting.name.replace('_', '-')}"
        default = setting.default
        settings_parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )

    train_parser = subparsers.add_parser(
        "train", parents=[files_parser, settings_parser], help=_train.__doc__
    )
    train_parser.add_argument(
        "--shard-by-file", action="store_true", help="build canopies per file"
    )
    train_parser.set_defaults(command=_train)

    score_parser = subparsers.add_parser(
        "score", parents=[files_parser], help=_score.__doc__
    )
    score_parser.add_argument(
        "--model", required=True, help="the folder of a saved model"
    )
    score_parser.set_defaults(command=_score)

    records_parser = argparse.ArgumentParser(add_help=False)
    records_parser.add_argument(
        "path", help="a file, folder or glob of tab-separated records"
    )
    records_parser.add_argument(
        "output", help="the folder for results and quarantined records"
    )

    parser_kwargs = {
        "parents": [records_parser, settings_parser],
        "help": _train_records.__doc__,
    }
    train_parser = subparsers.add_parser("train-records", **parser_kwargs)
    train_parser.add_argument(
        "--metadata", required=True, help="the file of name,flag,flatten lines"
    )
    train_parser.set_defaults(command=_train_records)

    parser_kwargs = {"parents": [records_parser], "help": _label_records.__doc__}
    label_parser = subparsers.add_parser("label-records", **parser_kwargs)
    label_parser.add_argument(
        "--model", required=True, help="the folder of a saved record model"
    )
    label_parser.set_defaults(command=_label_records)

    run_parser = subparsers.add_parser("run", help=_run_job.__doc__)
    run_parser.add_argument("job", choices=plans.get_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "output", help="the folder for the job's tables and its result"
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )
    return parser


def _train(options: argparse.Namespace) -> None:
    """Train on text files, save the model and print its centers."""
    spark = build_session()
    read_options = {
        "separator": options.separator,
        "quarantine": _get_quarantine_path(options),
    }
    read_options["shard_by_file"] = options.shard_by_file
    model = train(
        spark, options.path, _build_training_settings(options), **read_options
    )
    save_centers(spark, model.centers, f"{options.output}/model")
    print(*model.clusterCenters(), sep="\n")


def _score(options: argparse.Namespace) -> None:
    """Label text files with a saved model and print each cluster's size and cost."""
    spark = build_session()
    centers = load_centers(spark, options.model)
    width = get_model_width(centers)
    points_df = read_points(
        spark, options.path, width, options.separator, _get_quarantine_path(options)
    )
    labeled_df = write_and_read_back(
        with_nearest_center(points_df, centers, width), f"{options.output}/labeled"
    )
    compute_assignment_costs(labeled_df, ["cluster_id"]).orderBy("cluster_id").show(
        MAX_DISPLAYED_CLUSTERS
    )


def _train_records(options: argparse.Namespace) -> None:
    """Train on mixed-type records using a metadata file, and save the model and its dimensions."""
    spark = build_session()
    settings = _build_training_settings(options)
    train_records(spark, options.metadata, options.path, settings, options.output)


def _label_records(options: argparse.Namespace) -> None:
    """Label mixed-type records with a saved record model and show the first rows."""
    labeled_df = RecordModel.load(build_session(), options.model).label(options.path)
    write_and_read_back(labeled_df, f"{options.output}/labeled").show()


def _run_job(options: argparse.Namespace) -> None:
    """Run a built-in job, save its result and show the first rows."""
    job = plans.get_jobs()[options.job]
    output_args = (
        [options.output] if "output" in inspect.signature(job).parameters else []
    )
    write_and_read_back(
        job(build_session(), options.data_dir, *output_args), f"{options.output}/result"
    ).show()


def _list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in plans.get_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_training_settings(options: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        *(getattr(options, field.name) for field in fields(TrainingSettings))
    )


def _get_quarantine_path(options: argparse.Namespace) -> str | None:
    return None if options.strict else f"{options.output}/quarantine"
