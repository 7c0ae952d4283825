"""Train and compare forecasters on the same holdout split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillcast.columns import FEATURES, TARGET
from tillcast.models.base import Forecaster
from tillcast.models.baseline import MeanBaseline
from tillcast.models.evaluation import BASELINE, RANDOM_FOREST, RIDGE, score_models
from tillcast.models.ridge import Ridge
from tillcast.models.trees import STANDARD_FOREST, ForestSettings, RandomForest
from tillcast.operators.features import active_features, model_inputs
from tillcast.operators.holdout import VALIDATION_WEEKS, Holdout
from tillcast.session import eager_shuffle_cleanup
from tillcast.sources.storage import materialize

LEARNED_MODELS = (RIDGE, RANDOM_FOREST)


@dataclass(frozen=True)
class Experiment:
    """The models to compare with the baseline and the features to use. Features missing from the input are skipped."""

    models: Sequence[str] = LEARNED_MODELS
    forest: ForestSettings = STANDARD_FOREST
    features: Sequence[str] = tuple(FEATURES)

    def __post_init__(self) -> None:
        unknown = [name for name in self.models if name not in LEARNED_MODELS]
        if unknown:
            raise ValueError(
                f"No model is called {', '.join(unknown)}. There are: {', '.join(LEARNED_MODELS)}."
            )
        if TARGET in self.features:
            raise ValueError(
                f"{TARGET} is what the models forecast, so it cannot be a feature."
            )


STANDARD_EXPERIMENT = Experiment()


@dataclass(frozen=True)
class Comparison:
    """The fitted models by name, the features they were trained on, and one row of metrics per model."""

    models: dict[str, Forecaster]
    features: list[str]
    results: DataFrame


def split_model_inputs(
    features_df: DataFrame,
    weeks: int = VALIDATION_WEEKS,
    features: Sequence[str] = FEATURES,
) -> Holdout:
    """Materialize the model inputs once and hold out the last ``weeks`` weeks for validation.

    The inputs are written unpartitioned, since partitioning them would sort the wide rows.

    Features are built before the split, so a validation row's lags use the actual sales that precede it. The
    metrics therefore measure one-step-ahead forecasts.
    """
    with eager_shuffle_cleanup(features_df.sparkSession):
        inputs_df = materialize(
            model_inputs(features_df, features), "model-inputs", compact=True
        )
    return Holdout.last_weeks(inputs_df, weeks)


def compare_models(
    holdout: Holdout, experiment: Experiment = STANDARD_EXPERIMENT
) -> Comparison:
    """Fit the baseline and the learned models on the training set and score them on the validation set."""
    features = active_features(holdout.rows, experiment.features)
    if not features:
        raise ValueError(
            f"The table has none of the features {', '.join(experiment.features)}."
        )
    baseline = MeanBaseline.fit(holdout.train)
    models: dict[str, Forecaster] = {BASELINE: baseline}
    if RIDGE in experiment.models:
        models[RIDGE] = Ridge.fit(holdout.train, features)
    if RANDOM_FOREST in experiment.models:
        models[RANDOM_FOREST] = RandomForest.fit(
            holdout.train, features, experiment.forest
        )
    results = score_models(holdout.validation, models).select(
        "model",
        "mae",
        "rmse",
        lit(baseline.n_rows).cast("bigint").alias("n_train"),
        col("n_obs").alias("n_validation"),
    )
    return Comparison(models, features, results)
