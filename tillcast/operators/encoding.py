"""Label encoding for categorical columns: labels map to their 0-based rank in code point order, and null to -1."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit

from tillcast.columns import CATEGORICAL_COLUMNS
from tillcast.operators.enrich import look_up
from tillcast.operators.ordered import with_running_total
from tillcast.sources.storage import materialize

UNKNOWN_CODE = -1
MAX_INLINE_LABELS = 256


def string_category_columns(
    df: DataFrame, candidates: Sequence[str] = CATEGORICAL_COLUMNS
) -> list[str]:
    """Return the candidates that are string columns of ``df``. Numeric categories, e.g. cluster, need no encoding."""
    dtypes = dict(df.dtypes)
    return [name for name in candidates if dtypes.get(name) == "string"]


def _assign_label_codes(labels: DataFrame) -> DataFrame:
    """Add ``code`` to distinct labels. Null sorts first and does not increment the running count, so it gets -1."""
    non_null_flag = col("label").isNotNull().cast("int")
    ranked = with_running_total(
        materialize(labels, "labels"), ["column_name"], ["label"], non_null_flag, "code"
    )
    return ranked.withColumn("code", (col("code") - 1).cast("int"))


def category_codes(
    df: DataFrame, candidates: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return ``column_name, code, label, n_rows`` for each distinct label in ``df``, including null."""
    columns = string_category_columns(df, candidates)
    labels = (
        df.groupBy(*columns)
        .count()
        .unpivot("count", columns, "column_name", "label")
        .groupBy("column_name", "label")
        .agg(F.sum("count").alias("n_rows"))
    )
    return _assign_label_codes(labels).select("column_name", "code", "label", "n_rows")


@dataclass(frozen=True)
class CategoryEncoder:
    """Label encoder that is fitted once, so codes are consistent across DataFrames.

    Each column's dictionary is a sorted list of labels or, at high cardinality, a lookup table with ``_code``.
    """

    dictionaries: Mapping[str, list[str] | DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        candidates: Sequence[str] = CATEGORICAL_COLUMNS,
        max_inline: int = MAX_INLINE_LABELS,
    ) -> "CategoryEncoder":
        """Learn the labels of all categorical string columns in one pass.

        Up to ``max_inline`` labels in total are inlined as literals in the query plan, which avoids a join. Above
        that limit, codes are assigned on the executors and joined as a lookup table.
        """
        columns = string_category_columns(df, candidates)
        if not columns:
            return cls({})
        labels = (
            df.select(*columns)
            .distinct()
            .unpivot([], columns, "column_name", "label")
            .dropna()
            .distinct()
        )
        label_rows = labels.limit(max_inline + 1).collect()
        if len(label_rows) <= max_inline:
            return cls(
                {
                    name: sorted(
                        label for column, label in label_rows if column == name
                    )
                    for name in columns
                }
            )
        codes = materialize(_assign_label_codes(labels), "codes").withColumnRenamed(
            "code", "_code"
        )
        return cls(
            {
                name: codes.where(codes.column_name == name).select(
                    codes.label.alias(name), "_code"
                )
                for name in columns
            }
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode the fitted columns present in ``df``. Unseen labels and nulls map to ``UNKNOWN_CODE``."""
        for name in string_category_columns(df, list(self.dictionaries)):
            dictionary = self.dictionaries[name]
            if isinstance(dictionary, DataFrame):
                df = look_up(df, dictionary, [name])
                code = col("_code")
            else:
                code = (
                    array_position(
                        lit(dictionary).cast("array<string>"), col(name)
                    ).cast("int")
                    - 1
                )
            df = df.withColumn(name, coalesce(code, lit(UNKNOWN_CODE))).drop("_code")
        return df


def encode_categories(
    df: DataFrame, candidates: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Fit an encoder on ``df`` and use it to encode the categorical string columns."""
    return CategoryEncoder.fit(df, candidates).encode(df)
