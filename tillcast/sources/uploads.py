"""Parse and validate sales CSV files uploaded by stores, each stored in full in a table's ``content`` column.

Each file has its own header and any line may be malformed, which Spark's CSV reader cannot report line by line.
Files are therefore exploded into lines and validated with string functions, without a shuffle or a Python worker.
A file is a single value, so no task processes more data than it already had to read. Parsing is strict: values are
never trimmed or inferred, and lines that do not parse exactly are rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    when,
)

from tillcast.columns import SALE_KEY, TARGET
from tillcast.functions.sales import units_sold
from tillcast.sources.csv_inputs import REQUIRED_SALES_COLUMNS, UNIT_SALES_ALIAS

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
CSV_FIELD_PATTERN = r"""(?x)
    "? (
        (?<=") (?:[^"]++|"")*+ (?=",)  # the inside of a properly quoted field,
      | (?<!") [^,]*                   # or else everything up to the next comma
    ) "? ,
"""

# Accepted formats for field values.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
PROMOTED = ["True", "1", "1.0"]
NOT_PROMOTED = ["False", "0", "0.0", ""]

HEADER_VALIDATION_COLUMNS = ["accepted", "renamed", "missing_columns"]


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. Most lines have no quotes and use a plain split."""
    unquoted_fields = regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN))
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so predicate pushdown cannot inline and re-evaluate them."""
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    """Split each file into ``_lines``, validate its header and record the index of each required column."""
    content = replace(coalesce("content", lit("")), lit("\r\n"), lit("\n"))
    split_df = _with_columns_evaluated_once(files_df, _lines=split(content, "\n")).drop(
        "content"
    )
    header_df = _with_columns_evaluated_once(
        split_df,
        _names=_split_fields(
            regexp_replace(get("_lines", 0), f"^{BYTE_ORDER_MARK}", "")
        ),
    )

    uses_alias = array_contains("_names", UNIT_SALES_ALIAS) & ~array_contains(
        "_names", TARGET
    )
    positions = {
        name: array_position("_names", name) for name in REQUIRED_SALES_COLUMNS
    }
    positions[TARGET] = when(
        uses_alias, array_position("_names", UNIT_SALES_ALIAS)
    ).otherwise(positions[TARGET])
    missing_columns = concat_ws(
        ",", *(when(position == 0, name) for name, position in positions.items())
    )
    return header_df.withColumns(
        {
            "accepted": missing_columns == "",
            "renamed": uses_alias,
            "missing_columns": missing_columns,
            "_n_fields": size("_names"),
            "_index": struct(
                *(
                    (position - 1).cast("int").alias(name)
                    for name, position in positions.items()
                )
            ),
        }
    )


def read_lines(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per line, with its 1-based number, cleaned values and first error in ``problem``.

    ``is_data`` is false for headers and empty lines. A data line is valid if ``problem`` is null.
    """
    lines_df = (
        _with_header(files_df)
        .select("*", posexplode("_lines").alias("_position", "line"))
        .drop("_lines")
    )
    raw_fields = {
        name: get("_fields", col("_index")[name]) for name in REQUIRED_SALES_COLUMNS
    }

    def parse_field(name: str, pattern: str, data_type: str) -> Column:
        return when(
            raw_fields[name].rlike(pattern), raw_fields[name].try_cast(data_type)
        )

    parsed_df = _with_columns_evaluated_once(
        _with_columns_evaluated_once(lines_df, _fields=_split_fields(col("line"))),
        date=parse_field("date", DATE_PATTERN, "date"),
        store_nbr=parse_field("store_nbr", INTEGER_PATTERN, "bigint"),
        item_nbr=parse_field("item_nbr", INTEGER_PATTERN, "bigint"),
        unit_sales=parse_field(TARGET, DECIMAL_PATTERN, "double"),
    )
    validation_error = (
        when(~col("accepted"), "file refused")
        .when(size("_fields") != col("_n_fields"), "wrong number of fields")
        .when(col("date").isNull(), "unreadable date")
        .when(col("store_nbr").isNull(), "unreadable store_nbr")
        .when(col("item_nbr").isNull(), "unreadable item_nbr")
        .when(
            col(TARGET).isNull() & (raw_fields[TARGET] != ""), "unreadable unit_sales"
        )
        .when(
            ~raw_fields["onpromotion"].isin(PROMOTED + NOT_PROMOTED),
            "unreadable onpromotion",
        )
    )
    return parsed_df.select(
        *(name for name in files_df.columns if name != "content"),
        *HEADER_VALIDATION_COLUMNS,
        (col("_position") + 1).alias("line_no"),
        "line",
        ((col("_position") > 0) & (col("line") != "")).alias("is_data"),
        validation_error.alias("problem"),
        *SALE_KEY,
        units_sold(col(TARGET)).alias(TARGET),
        raw_fields["onpromotion"].isin(PROMOTED).cast("int").alias("onpromotion"),
    )


def valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the valid sales records from the output of ``read_lines``, with their source file and line number."""
    return lines_df.where(col("is_data") & col("problem").isNull()).drop(
        *HEADER_VALIDATION_COLUMNS, "line", "is_data", "problem"
    )


def invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty data lines that failed validation, with their raw text and rejection reason."""
    return lines_df.where(col("is_data") & col("problem").isNotNull()).select(
        "file_id", "line_no", "line", "problem"
    )


def rejected_files(lines_df: DataFrame) -> DataFrame:
    """Return the files whose header lacks required columns, with the missing column names."""
    return lines_df.where((col("line_no") == 1) & ~col("accepted")).select(
        "file_id", "file_name", "missing_columns"
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's header validation result and its valid and invalid line counts."""
    is_data = col("is_data")
    is_valid = col("problem").isNull()
    return (
        read_lines(files_df)
        .groupBy("file_id", *HEADER_VALIDATION_COLUMNS)
        .agg(
            count_if(is_data).alias("n_lines"),
            count_if(is_data & is_valid).alias("n_good"),
        )
        .withColumn("n_bad", col("n_lines") - col("n_good"))
    )
