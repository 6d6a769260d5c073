"""Queries that prepare the panel, apply the stored model and train new ones."""

from pyspark.sql import DataFrame, SparkSession

from fieldseries.jobs import experiments
from fieldseries.jobs.predict import evaluate_model, write_maps, write_predictions
from fieldseries.jobs.stages import run_stages
from fieldseries.jobs.train import continue_training
from fieldseries.model import baseline, scoring
from fieldseries.model.dataset import Dataset
from fieldseries.model.network import Model
from fieldseries.model.saved import save_model
from fieldseries.model.training import TrainingConfig
from fieldseries.model.weights import load_latest, load_models
from fieldseries.plans import panel
from fieldseries.queries import create_scratch_project
from fieldseries.queries.features import harmonise_and_compile
from fieldseries.sources.files import create_scratch_folder
from fieldseries.sources.tables import read_table


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.clean_panel(read_table(spark, data_dir, "model_panel"))


def _load_split_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.with_splits(
        _load_panel(spark, data_dir), read_table(spark, data_dir, "holdout_sites")
    )


def _load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset.from_file_rows(
        *(
            read_table(spark, data_dir, name)
            for name in ("model_panel", "holdout_sites")
        )
    )


def _load_stored_model(spark: SparkSession, data_dir: str) -> Model:
    return load_latest(read_table(spark, data_dir, "model_weights"))[1]


def rejected_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows dropped during cleaning: invalid rows and duplicates of an earlier row."""
    return panel.rejected_rows(
        read_table(spark, data_dir, "model_panel"), _load_panel(spark, data_dir)
    )


def split_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's split assignment and any errors in the holdout list."""
    return panel.split_sites(
        _load_panel(spark, data_dir), read_table(spark, data_dir, "holdout_sites")
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and standard deviation on the training sites."""
    return panel.scaler_statistics(
        panel.filter_training_rows(_load_split_panel(spark, data_dir))
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each site's standardised features and targets into date-ordered arrays."""
    return _load_dataset(spark, data_dir).sequences.drop("start_date")


def panel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and amount of padding of each split."""
    return panel.panel_stats(_load_split_panel(spark, data_dir))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with soil moisture at lags from zero days to two weeks."""
    return panel.lagged_correlation(_load_panel(spark, data_dir))


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's prediction for every site and day."""
    project = create_scratch_project(spark, data_dir)
    dataset = _load_dataset(spark, data_dir)
    return write_predictions(
        project, dataset, dataset.scaler, _load_stored_model(spark, data_dir)
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error metrics per split."""
    model = _load_stored_model(spark, data_dir)
    scored = scoring.score_sequences(
        _load_dataset(spark, data_dir).sequences, ["split"], model
    )
    return scoring.evaluate_predictions(scored, model.penalty(scoring.L2_DECAY))


def site_skill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error metrics per site."""
    keys = ["site", "split"]
    scored = scoring.score_sequences(
        _load_dataset(spark, data_dir).sequences,
        keys,
        _load_stored_model(spark, data_dir),
    )
    return scoring.site_skill_scores(scored, keys)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training and validation error for every stored epoch, and flag the best epoch."""
    models = load_models(read_table(spark, data_dir, "model_weights"))
    return scoring.learning_curve(
        _load_dataset(spark, data_dir).sequences, models
    ).drop("train_days")


def fill_moisture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each site's moisture series with the stored model's predictions."""
    dataset = _load_dataset(spark, data_dir)
    return scoring.fill_moisture_gaps(
        dataset.panel, dataset.scaler, _load_stored_model(spark, data_dir)
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in the stored model's holdout error when each feature is ablated."""
    return scoring.feature_ablation(
        _load_dataset(spark, data_dir).sequences, _load_stored_model(spark, data_dir)
    )


def map_soil_moisture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's daily prediction for every 100 m block that has optical imagery."""
    project = create_scratch_project(spark, data_dir)
    return write_maps(
        project,
        _load_dataset(spark, data_dir).scaler,
        _load_stored_model(spark, data_dir),
    )


def transfer_model_to_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-tower errors, in percent, for the stored model, which was trained on other sites and another source."""
    model_dir = create_scratch_folder(spark, "model")
    project = create_scratch_project(
        spark, data_dir, source="towers", model_dir=model_dir
    )
    save_model(
        spark,
        model_dir,
        panel.fit_scaler(_load_split_panel(spark, data_dir)),
        _load_stored_model(spark, data_dir),
    )
    harmonise_and_compile(project)
    return evaluate_model(project)


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the stored model for five more epochs, resuming from a checkpoint after two, and return its errors."""
    dataset = _load_dataset(spark, data_dir)
    checkpoint_dir = create_scratch_folder(spark, "checkpoints")
    weights = read_table(spark, data_dir, "model_weights")
    continue_training(dataset, weights, TrainingConfig(epochs=2), checkpoint_dir)
    models = continue_training(
        dataset, weights, TrainingConfig(epochs=5), checkpoint_dir
    )
    return scoring.learning_curve(dataset.stored_sequences, models.items()).drop("best")


def tune_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four combinations of dropout, weight decay and learning rate, selecting by validation error."""
    candidates = experiments.tune_settings(
        create_scratch_project(spark, data_dir), _load_dataset(spark, data_dir)
    )
    return candidates.drop("layer_type", "depth", "units", "weights")


def compare_layer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default model with GRU and convolutional models of several depths and sizes."""
    candidates = experiments.compare_layer_types(
        create_scratch_project(spark, data_dir), _load_dataset(spark, data_dir)
    )
    return candidates.drop("dropout", "l2_decay", "max_rate")


def cross_validate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from five-fold cross-validation grouped by site."""
    return experiments.cross_validate(
        create_scratch_project(spark, data_dir), _load_dataset(spark, data_dir)
    )


def training_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from models trained on 1/8, 1/4, 1/2 and all of the training sites."""
    return experiments.fit_growing_shares(
        create_scratch_project(spark, data_dir), _load_dataset(spark, data_dir)
    )


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a same-day linear model with absolute-error loss and return its coefficients and training error."""
    return baseline.fit_linear_baseline(_load_dataset(spark, data_dir))


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from raw readings and images through training, and return daily station predictions."""
    return run_stages(create_scratch_project(spark, data_dir))
