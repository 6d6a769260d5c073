"""Command-line entry point: ``python -m fieldseries <job> <settings file>``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fieldseries.jobs import experiments, predict, prepare, train
from fieldseries.jobs.answer import answer
from fieldseries.jobs.compile import backfill_features, compile_features
from fieldseries.jobs.harmonise import harmonise, load_sensor_files
from fieldseries.jobs.project import Project
from fieldseries.jobs.refresh_features import load_scenes, refresh_features
from fieldseries.jobs.stages import run_stages
from fieldseries.session import build_session
from fieldseries.settings import Settings

JOBS: dict[str, Callable[[Project], DataFrame]] = {
    "run": run_stages,
    "harmonise": harmonise,
    "compile": compile_features,
    "backfill": backfill_features,
    "load-sensors": load_sensor_files,
    "load-scenes": load_scenes,
    "refresh": refresh_features,
    "answer": answer,
    "prepare": prepare.write_sequences,
    "train": train.train,
    "predict": predict.predict,
    "evaluate": predict.evaluate_model,
    "tune": lambda project: experiments.tune_settings(
        project, prepare.open_dataset(project)
    ),
    "compare-layers": lambda project: experiments.compare_layer_types(
        project, prepare.open_dataset(project)
    ),
    "cross-validate": lambda project: experiments.cross_validate(
        project, prepare.open_dataset(project)
    ),
    "size-curve": lambda project: experiments.fit_growing_shares(
        project, prepare.open_dataset(project)
    ),
    "map": lambda project: predict.write_maps(
        project, *predict.load_trained_model(project)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the settings, run one job and show the first rows of its main output."""
    parser = argparse.ArgumentParser(
        prog="fieldseries", description="Estimate soil moisture on Spark."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("settings", help="a TOML, JSON or YAML file")
    args = parser.parse_args(argv)
    try:
        settings = Settings.from_file(args.settings)
    except (OSError, TypeError, ValueError) as exc:
        parser.error(str(exc))
    JOBS[args.job](Project(build_session(f"fieldseries {args.job}"), settings)).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
