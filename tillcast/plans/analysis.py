"""Build the elasticity and pricing chart data using only the saved outputs of a completed run."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillcast.columns import SEGMENT_KEY
from tillcast.operators import summaries
from tillcast.operators.ordered import with_running_total
from tillcast.plans import outputs
from tillcast.plans.report import figure_section, gather_sections, segment_label

ANALYSIS_SCHEMA = "section string, position int, label string, x double, value double"
SUMMARY_STATISTICS = ["n_segments", "mean", "std", "min", "q25", "median", "q75", "max"]


def build_analysis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``section, position, label, x, value`` rows. Sections for a missing output are skipped with a notice.

    Elasticities feed ``summary``, ``histogram`` and ``families``; recommendations feed ``discounts`` and ``uplift``.
    """
    section_builders = {
        outputs.ELASTICITY: _elasticity_sections,
        outputs.RECOMMENDATIONS: _pricing_sections,
    }
    return gather_sections(spark, output_dir, section_builders, ANALYSIS_SCHEMA)


def _section(
    name: str,
    df: DataFrame,
    order_by: Sequence,
    value_col: str,
    label: Column | str | None = None,
    x: str | None = None,
) -> DataFrame:
    keyed = df.withColumns({"section": lit(name), "_order": struct(*order_by)})
    ranked = with_running_total(keyed, ["section"], ["_order"], lit(1), "position")
    display_cols = (lit(None) if column is None else column for column in (label, x))
    return ranked.select(
        "section",
        col("position").cast("int"),
        *display_cols,
        col(value_col).cast("double")
    )


def _elasticity_sections(elasticities: DataFrame) -> Iterator[DataFrame]:
    metrics = {name: name for name in SUMMARY_STATISTICS}
    summary = figure_section(
        "summary", summaries.elasticity_summary(elasticities), metrics
    )
    yield summary.toDF("section", "position", "label", "value").selectExpr(
        "* EXCEPT (value)", "NULL", "value"
    )
    yield _section(
        "histogram",
        summaries.elasticity_histogram(elasticities),
        ["bin_low"],
        "n_segments",
        x="bin_low",
    )
    family_order = [-col("mean_elasticity"), "family"]
    yield _section(
        "families",
        summaries.family_elasticity(elasticities),
        family_order,
        "mean_elasticity",
        "family",
    )


def _pricing_sections(recommendations: DataFrame) -> Iterator[DataFrame]:
    discount = "recommended_discount_pct"
    uplift = "revenue_delta_pct"
    yield _section(
        "discounts",
        summaries.discount_distribution(recommendations),
        [discount],
        "n_segments",
        x=discount,
    )
    promoted = summaries.promoted_segments(recommendations)
    yield _section(
        "uplift",
        promoted,
        [-col(uplift), *SEGMENT_KEY],
        uplift,
        segment_label(),
        x="elasticity",
    )
