"""Streaming ingestion of uploaded sales files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, sha2

from tillcast.functions.sales import total_units
from tillcast.sources.storage import cached
from tillcast.sources.uploads import (
    invalid_lines,
    valid_lines,
    read_lines,
    rejected_files,
)
from tillcast.sources.upsert_table import UpsertTable
from tillcast.streaming.job import UpsertJob

FILE_DEDUP_KEYS = ["file_name", "digest"]


class UploadTotalsStream(UpsertJob):
    """Maintains running totals of the uploaded sales per store and day.

    Files are deduplicated by name and content. ``seen`` stores a digest of every file, and content is compared
    by digest only, so the copies of a repeatedly uploaded file are never shuffled to a single task.
    Rejected files are written to ``refused`` and invalid lines to ``quarantine`` without failing the stream.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.totals = UpsertTable(
            spark,
            self.path("upload_totals"),
            "store_nbr bigint, date date, n_files bigint, n_lines bigint, n_promoted bigint, total_sales double",
            keys=["store_nbr", "date"],
            combined=dict.fromkeys(
                ["n_files", "n_lines", "n_promoted", "total_sales"], F.sum
            ),
        )
        self.seen = UpsertTable(
            spark,
            self.path("seen_files"),
            "file_name string, digest string, file_id bigint",
            FILE_DEDUP_KEYS,
        )
        self.refused = UpsertTable(
            spark,
            self.path("refused_files"),
            "file_id bigint, file_name string, missing_columns string",
            ["file_id"],
        )
        self.quarantine = UpsertTable(
            spark,
            self.path("bad_lines"),
            "file_id bigint, line_no int, line string, problem string",
            keys=["file_id", "line_no"],
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        digest = coalesce(sha2("content", 256), lit("")).alias("digest")
        distinct_files_df = batch_df.groupBy("file_name", digest).agg(
            F.min("file_id").alias("file_id")
        )
        with cached(
            distinct_files_df.join(
                self.seen.versions(before=batch_id), FILE_DEDUP_KEYS, "left_anti"
            )
        ) as new_files_df:
            self.seen.upsert(new_files_df, batch_id)
            self._load(batch_df.join(new_files_df, "file_id", "left_semi"), batch_id)

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        with cached(read_lines(files_df)) as lines_df:
            totals_df = (
                valid_lines(lines_df)
                .groupBy(*self.totals.keys)
                .agg(
                    count_distinct("file_id").alias("n_files"),
                    count("*").alias("n_lines"),
                    F.sum("onpromotion").alias("n_promoted"),
                    total_units().alias("total_sales"),
                )
            )
            self.refused.upsert(rejected_files(lines_df), batch_id)
            self.quarantine.upsert(invalid_lines(lines_df), batch_id)
            self.totals.upsert(totals_df, batch_id)
