"""The cleaning plan shared by every report: landed records in, clean table out.

``CleanedFeed`` holds the lazily built DataFrames of each cleaning step for
one input. Nothing runs until a result is used, and every report built on
it is one plan, so Catalyst prunes the columns that report does not need
right down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.schema import TEXT_FIELDS


class CleanedFeed:
    """Cleaning steps over a DataFrame of landed records (file_path, line_no, 16 fields).

    ``weeks`` keeps only records of these batch ids.
    """

    def __init__(self, records: DataFrame, tagged: bool = False, spread: bool = True, weeks: Iterable[str] | None = None):
        self._wanted = F.lit(True) if weeks is None else F.col("batch_id").isin(list(weeks))
        self._landed = records
        records = cleaning.spread_small_input(records) if spread else records
        records = records if tagged else cleaning.tag_batch_id(records)
        self.records = records if weeks is None else records.where(self._wanted)

    @cached_property
    def kept(self) -> DataFrame:
        """Records that are not repeated headers, batch or not."""
        return cleaning.drop_repeated_headers(self.records)

    @cached_property
    def normalized(self) -> DataFrame:
        return cleaning.normalize_fields(self.kept)

    @cached_property
    def validated(self) -> DataFrame:
        return cleaning.validate_rows(self.normalized)

    @cached_property
    def classified(self) -> DataFrame:
        """Every row of a known batch with is_valid and quality_score."""
        return cleaning.classify(self.validated)

    @cached_property
    def scored(self) -> DataFrame:
        """Valid rows with their quality_score."""
        return self.classified.where("is_valid")

    @cached_property
    def best(self) -> DataFrame:
        return cleaning.best_records(self.classified)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean transactions table: one typed row per (batch_id, transaction_id)."""
        return cleaning.cast_clean_records(self.best)

    @cached_property
    def clean_by_week(self) -> DataFrame:
        """The clean table with the rows of a week in few tasks, ready to be written as partitions."""
        return cleaning.cast_clean_records(cleaning.best_records_by_week(self.classified, self.sizes))

    @cached_property
    def sizes(self) -> DataFrame:
        """``records`` of each week, repeated headers included."""
        paths = self._landed.groupBy("file_path").agg(F.count(F.lit(1)).alias("records"))
        return cleaning.tag_batch_id(paths).where(self._wanted).groupBy("batch_id").agg(F.sum("records").alias("records"))

    @cached_property
    def invalid(self) -> DataFrame:
        return cleaning.rejected_records(self.validated)

    @cached_property
    def duplicates(self) -> DataFrame:
        losers = cleaning.losing_records(self.scored, self.best)
        return losers.select("file_path", "line_no", "batch_id", *TEXT_FIELDS)

    @cached_property
    def duplicates_by_week(self) -> DataFrame:
        """``duplicates`` with the rows of a week in few tasks, ready to be written."""
        fated = cleaning.fates_by_week(self.scored, self.sizes)
        return fated.where("fate = 'duplicate'").select("file_path", "line_no", "batch_id", *TEXT_FIELDS)

    @cached_property
    def fated(self) -> DataFrame:
        """Every row of a known batch with its ``fate``: clean, invalid or duplicate.

        The fate comes from the skew-safe winner window and an outer join on
        the unique record id, so all three outputs follow from one pass.
        """
        winners = self.best.select(*cleaning.RECORD_ID, F.lit(True).alias("_won"))
        fate = F.when(~F.col("is_valid"), "invalid").when(F.col("_won"), "clean").otherwise("duplicate")
        joined = self.classified.join(winners, cleaning.RECORD_ID, "left")
        return joined.withColumn("fate", fate).drop("_won")

    def fate_counts(self) -> DataFrame:
        """Clean, invalid and duplicate rows per batch, from one classification."""
        return self.fated.groupBy("batch_id").agg(
            F.count_if(F.col("fate") == "clean").alias("clean_records"),
            F.count_if(F.col("fate") == "invalid").alias("invalid_records"),
            F.count_if(F.col("fate") == "duplicate").alias("duplicate_records"),
        )

    @cached_property
    def winners(self) -> DataFrame:
        return cleaning.keep_best_record(self.scored)

    def raw_counts(self) -> DataFrame:
        """Records per batch except repeated headers, counted from the input itself.

        A batch that holds nothing but repeated headers has 0.
        """
        tagged = self.records.where(F.col("batch_id").isNotNull())
        return tagged.groupBy("batch_id").agg(F.count_if(~cleaning.is_repeated_header()).alias("raw_records"))
