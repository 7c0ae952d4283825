"""Discover and run the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.outputs import output_path
from tillcast.queries import exploration, features, forecasting, preparation, promotions
from tillcast.sources.storage import scratch_scope, write_table

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all ``(spark, data_dir) -> DataFrame`` functions in the query modules, keyed by name."""
    return {
        name: function
        for module in (preparation, features, exploration, forecasting, promotions)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and _is_query(inspect.signature(function))
    }


def _is_query(signature: inspect.Signature) -> bool:
    param_names = [name for name in signature.parameters if name != "output_dir"]
    return (
        param_names == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a query. If ``output_dir`` is set, write the result (as ``name``) and any intermediate outputs there."""
    query = all_queries()[name]
    if output_dir is None:
        return query(spark, data_dir)
    query_kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    with scratch_scope(spark):
        return write_table(
            query(spark, data_dir, **query_kwargs), output_path(output_dir, name)
        )


def describe_queries() -> str:
    """Return one line per query with its name and docstring summary."""
    return "\n".join(
        f"{name:<29}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )
