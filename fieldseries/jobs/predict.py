"""Run batch inference with a trained model and write the predictions."""

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.functions.units import fraction_to_percent
from fieldseries.jobs.compile import stored_features
from fieldseries.jobs.prepare import open_dataset
from fieldseries.jobs.project import Project
from fieldseries.jobs.train import is_trained
from fieldseries.model.dataset import Dataset
from fieldseries.model.maps import build_moisture_maps
from fieldseries.model.network import Model
from fieldseries.model.saved import load_model
from fieldseries.model.scoring import predict_rows, score_sequences
from fieldseries.plans.panel import LABEL, Scaler, pack_sequences
from fieldseries.plans.scenes import OBS_MONTH_EXPR
from fieldseries.session import run_concurrently


def load_trained_model(project: Project) -> tuple[Scaler, Model]:
    """Load the scaler and model from ``model_dir`` if set, otherwise from the last training run with these settings."""
    if not (project.settings.model_dir or is_trained(project)):
        raise FileNotFoundError(
            f"no model with these settings is trained in {project.path(project.modelled)}"
        )
    return load_model(
        project.spark,
        project.settings.model_dir or project.path(f"{project.modelled}/model"),
    )


def evaluate_model(project: Project) -> DataFrame:
    """Evaluate the model from :func:`load_trained_model` on the stored feature table, possibly from an unseen source.

    Each site's rows form one sequence regardless of their dates, and nothing is refitted. Overwrites the daily
    estimates, the overall errors (in percent, across observed days) and the per-site errors, and returns the latter.
    """
    settings, (scaler, model) = project.settings, load_trained_model(project)
    if missing_features := [
        feature for feature in scaler.features if feature not in settings.variables
    ]:
        raise ValueError(
            f"invalid settings: the model needs the variables {missing_features}"
        )
    keys = settings.keys
    output_dir = f"{settings.source}/evaluation"
    features = stored_features(project).selectExpr("*", f"double(NULL) AS {LABEL}")
    estimates = predict_rows(
        features, keys, scaler, model, calendar=None, carry=["swc"]
    )
    estimates = estimates.selectExpr(
        "* EXCEPT (prediction)", f"{fraction_to_percent('prediction')} AS predicted_swc"
    )
    estimates, error_expr = (
        project.publish(f"{output_dir}/estimates", estimates),
        "predicted_swc - swc",
    )
    count_exprs = {"total_days": "count(*)", "observed_days": "count(swc)"}
    metrics = named_columns(
        **count_exprs, mae=f"avg(abs({error_expr}))", mse=f"avg(pow({error_expr}, 2))"
    )
    site_errors, _ = run_concurrently(
        project.spark,
        lambda: project.publish(
            f"{output_dir}/site_errors", estimates.groupBy(*keys).agg(*metrics)
        ),
        lambda: project.publish(f"{output_dir}/errors", estimates.agg(*metrics)),
    )
    return site_errors


def predict(project: Project) -> DataFrame:
    """Run :func:`write_predictions` on the configured dataset with the model from :func:`load_trained_model`."""
    return write_predictions(
        project, open_dataset(project), *load_trained_model(project)
    )


def write_predictions(
    project: Project, dataset: Dataset, scaler: Scaler, model: Model
) -> DataFrame:
    """Write a prediction for every site and calendar day in the dataset."""
    keys = [*dataset.keys, "split"]
    predictions = score_sequences(
        pack_sequences(dataset.panel, keys, scaler.standardised(), dataset.calendar),
        keys,
        model,
    )
    return project.publish(
        f"{project.modelled}/predictions", predictions.drop("target", "observed")
    )


def write_maps(project: Project, scaler: Scaler, model: Model) -> DataFrame:
    """Write daily moisture maps, partitioned by month so that date-range reads can prune partitions."""
    maps = build_moisture_maps(project.scenes(), scaler, model, project.settings.remote)
    maps_by_month = maps.selectExpr("*", OBS_MONTH_EXPR).hint("rebalance", "obs_month")
    return project.publish("maps", maps_by_month, partition_by=["obs_month"]).drop(
        "obs_month"
    )
