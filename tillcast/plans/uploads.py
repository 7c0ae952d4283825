"""Ingest sales files uploaded by stores and upsert their corrections into the sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillcast.columns import SALE_KEY, TARGET
from tillcast.operators.enrich import clean_sales
from tillcast.plans.outputs import BAD_LINES, REFUSED_FILES, UPLOADED_SALES, output_path
from tillcast.sources.storage import cached, write_table
from tillcast.sources.uploads import (
    invalid_lines,
    valid_lines,
    read_lines,
    rejected_files,
)
from tillcast.sources.upsert_table import PARTITION_BY_MONTH, UpsertTable


def load_uploads(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the valid lines of ``files`` to a typed table and return it. Each file is parsed once.

    Rejected files and invalid lines are quarantined alongside it with the reason, so they can be resubmitted.
    """
    with cached(read_lines(files)) as lines:
        write_table(rejected_files(lines), output_path(output_dir, REFUSED_FILES))
        write_table(invalid_lines(lines), output_path(output_dir, BAD_LINES))
        sales = valid_lines(lines).select(
            "file_id", "line_no", *SALE_KEY, TARGET, "onpromotion"
        )
        return write_table(sales, output_path(output_dir, UPLOADED_SALES))


class CorrectedSales:
    """A sales table with one row per date, store and item, in which uploads override point-of-sale records.

    Conflicts are resolved by latest ``received_at``, then highest file id, then highest line number. Without an
    upload, the sales row with the highest id is kept. Precedence does not depend on merge time, so upserts are
    idempotent and batches can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(
            spark,
            path,
            schema=(
                "date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion int, "
                "received_at timestamp, file_id bigint, line_no int, id bigint, in_sales boolean"
            ),
            keys=SALE_KEY,
            # The first three columns are null for sales rows. Nulls sort lowest, so uploads take precedence.
            precedence=["received_at", "file_id", "line_no", "id"],
            combined={"in_sales": F.max},
            partition=PARTITION_BY_MONTH,
        )

    def add_sales(self, sales: DataFrame) -> None:
        """Upsert raw sales rows into the table."""
        self.table.upsert(
            self.table.merge(clean_sales(sales)).withColumn("in_sales", lit(True))
        )

    def add_files(self, files: DataFrame) -> None:
        """Upsert the valid lines from a batch of uploaded files into the table."""
        self.table.upsert(self.table.merge(valid_lines(read_lines(files))))

    def read(self) -> DataFrame:
        """Return the current rows with their source ``file_id`` and change type (kept, updated or inserted)."""
        change_type = (
            when(col("file_id").isNull(), "kept")
            .when(col("in_sales"), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(
            *SALE_KEY, TARGET, "onpromotion", "file_id", change_type.alias("change")
        )
