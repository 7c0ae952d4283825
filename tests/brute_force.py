"""Single-node reference implementations of the models, written for clarity and used to validate the Spark jobs."""

import statistics

import numpy as np
import pandas as pd

from tests.support import run_sql
from tillcast.columns import FEATURES, SALES_FEATURES, TARGET
from tillcast.queries.features_sql import MODEL_INPUTS


def build_model_inputs(data_dir: str) -> pd.DataFrame:
    """Return the model inputs sorted by id, with each sale's keys, segment and ``age`` in days."""
    query = f"""
    SELECT m.*, date, s.store_nbr AS store, item_nbr AS item, products.family AS family_name,
           stores.cluster AS store_cluster, max(date) OVER () - date AS age
    FROM daily_sales s LEFT JOIN stores USING (store_nbr) LEFT JOIN products USING (item_nbr)
    JOIN ({MODEL_INPUTS}) m USING (id)
    ORDER BY id
    """
    return run_sql(query, data_dir).to_pandas()


def filter_known_sales(df: pd.DataFrame) -> pd.DataFrame:
    """Return the rows with non-null sales."""
    return df[df[TARGET].notna()]


class Ridge:
    """Ridge regression solved as ordinary least squares, augmented with one row per penalised weight."""

    def __init__(
        self, train_df: pd.DataFrame, alpha: float = 1.0, features=FEATURES
    ) -> None:
        self.features = list(features)
        x = filter_known_sales(train_df)[self.features].to_numpy()
        y = filter_known_sales(train_df)[TARGET].to_numpy()
        is_constant = np.ptp(x, axis=0) == 0
        self.mean = np.where(is_constant, x[0], x.mean(axis=0))
        self.scale = np.where(is_constant, 1, x.std(axis=0))
        self.intercept = y.mean()
        design_matrix = np.vstack(
            [(x - self.mean) / self.scale, np.sqrt(alpha) * np.eye(len(self.features))]
        )
        self.weights = np.linalg.lstsq(
            design_matrix, np.r_[y - y.mean(), np.zeros(len(self.features))]
        )[0]

    def forecast(self, feature_values: np.ndarray) -> np.ndarray:
        """Return the forecast for one or more feature vectors, clipped at zero."""
        return np.maximum(
            self.intercept + (feature_values - self.mean) / self.scale @ self.weights, 0
        )

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        """Return the forecast for each row."""
        return self.forecast(df[self.features].to_numpy())


def baseline(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Predict the training mean of each row's series, falling back to the global training mean."""
    means = (
        filter_known_sales(train_df).groupby(["store", "item"])[TARGET].mean().to_dict()
    )
    return np.array(
        [
            means.get(key, train_df[TARGET].mean())
            for key in zip(df.store, df.item, strict=True)
        ]
    )


def compute_error_metrics(
    prediction: np.ndarray, df: pd.DataFrame
) -> tuple[float, float]:
    """Return MAE and RMSE over the rows with non-null sales, rounded to four decimal places."""
    errors = (prediction - df[TARGET]).dropna()
    return round(errors.abs().mean(), 4), round(np.sqrt((errors**2).mean()), 4)


def compute_sales_features(history: list[float]) -> list[float]:
    """Compute the next step's lag and rolling features from a sales history (oldest first, NaN for missing values)."""

    def get_window(n: int) -> list[float]:
        return [value for value in history[-n:] if not np.isnan(value)]

    lags = [
        np.nan_to_num(history[-n]) if len(history) >= n else 0.0 for n in (1, 7, 14, 28)
    ]
    means = [statistics.fmean(get_window(n) or [0]) for n in (7, 28)]
    return [
        *lags,
        *means,
        statistics.stdev(get_window(7)) if len(get_window(7)) > 1 else 0.0,
    ]


def recursive_forecast(inputs: pd.DataFrame) -> pd.DataFrame:
    """Forecast each series recursively, one row at a time, and return ``step`` and ``prediction`` indexed by id."""
    ridge = Ridge(inputs[inputs.split == "train"])
    feature_indices = [FEATURES.index(name) for name in SALES_FEATURES]
    forecasts = {}
    for _, series in inputs.sort_values(["date", "id"]).groupby(["store", "item"]):
        history = series[TARGET][series.split == "train"].tolist()
        val_df = series[series.split == "validation"]
        for step, (row_id, values) in enumerate(
            zip(val_df.id, val_df[FEATURES].to_numpy(copy=True), strict=True), 1
        ):
            values[feature_indices] = compute_sales_features(history)
            history.append(float(ridge.forecast(values)))
            forecasts[row_id] = step, history[-1]
    return pd.DataFrame.from_dict(
        forecasts, orient="index", columns=["step", "prediction"]
    ).sort_index()


def estimate_fixed_effect(df: pd.DataFrame) -> float | None:
    """Estimate the promotion effect by regression with an explicit dummy variable for every series and date."""
    series_ids = df.groupby(["store_nbr", "item_nbr"]).ngroup()
    dummies = np.hstack([pd.get_dummies(series_ids), pd.get_dummies(df.date)]).astype(
        float
    )
    values = np.column_stack([df.onpromotion, np.log(df[TARGET])])
    x, y = (values - dummies @ np.linalg.lstsq(dummies, values, rcond=1e-9)[0]).T
    return x @ y / (x @ x) if x @ x >= 0.01 else None


def fit_isotonic(values, weights) -> np.ndarray:
    """Fit isotonic regression by the max-min formula: max over starts of the min over ends of the weighted mean."""
    cum_weight = np.r_[0, np.cumsum(weights)]
    cum_sum = np.r_[0, np.cumsum(np.multiply(values, weights))]
    return np.array(
        [
            max(
                (
                    (cum_sum[i + 1 :] - cum_sum[start])
                    / (cum_weight[i + 1 :] - cum_weight[start])
                ).min()
                for start in range(i + 1)
            )
            for i in range(len(values))
        ]
    )
