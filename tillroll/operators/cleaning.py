"""Cleaning: from landed records to one validated, deduplicated row per transaction.

The steps, in order:

1. ``tag_batch_id``          the week named by each record's file path
2. ``drop_repeated_headers`` header lines repeated inside concatenated files
3. ``normalize_fields``      16 non-null stripped text fields
4. ``validate_rows``         the nine data-quality rules, with every rule a row breaks
5. ``completeness_score``    0-2 points for a present age and rating
6. ``best_records``          one winner per (batch_id, transaction_id)
7. ``losing_records``        valid rows that lost deduplication
8. ``cast_clean_records``    typed columns of the clean table

Deduplication is skew-safe: the winner of a key is found with a top-1
window that Spark limits on the map side before the shuffle, so a
transaction id repeated a million times still sends at most one row per
input task. Losers are found by an anti-join on the unique record id
(file_path, line_no), which spreads evenly whatever the key skew. Where whole
rows are written per week, ``best_records_by_week`` and ``fates_by_week`` move
each row once, straight to the task that writes it.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.batch import batch_id_from_path
from tillroll.functions.text import full_match, strip_controls, strip_number_text
from tillroll.session import checkpoint_root
from tillroll.schema import (
    AMOUNT_TOLERANCE,
    CLEAN_COLUMNS,
    NUMERIC_FIELDS,
    RAW_FIELDS,
    REJECT_REASONS,
    TEXT_FIELDS,
    text_name,
)

DATE_PATTERN = r"[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
DIGITS_PATTERN = r"[0-9]+"
DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"

RECORD_ID = ["file_path", "line_no"]
DEDUP_KEY = ["batch_id", "transaction_id"]
# Records of a week that one task deduplicates and writes, about.
ROWS_PER_PART = 500_000
# Fewer are not worth a task of their own.
SMALL_PART = 2_000


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer tasks than half the cluster's cores.

    A single large file stored as one row group is read by one task; the
    per-record text work after it would then run on one core. Such an input
    is hash-partitioned by its record id. Other inputs are left as they are:
    moving every whole record costs more than the idle cores would save.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores, *RECORD_ID)


def file_batches(paths: DataFrame, path_col: str = "file_path") -> DataFrame:
    """One row per distinct path with its batch id."""
    return paths.select(path_col).distinct().select(path_col, batch_id_from_path(F.col(path_col)).alias("batch_id"))


def tag_batch_id(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``batch_id``, the week named by the record's path (null when it names none).

    The week is exploded from an array of one, so that filters on it use the
    value: Spark would search each path anew for them.
    """
    return df.withColumn("batch_id", F.explode(F.array(batch_id_from_path(F.col(path_col)))))


def is_repeated_header() -> Column:
    """A record whose order_id and transaction_id fields are the column names."""
    oid = F.lower(strip_controls(F.col("order_id")))
    tid = F.lower(strip_controls(F.col("transaction_id")))
    return F.coalesce((oid == "order_id") & (tid == "transaction_id"), F.lit(False))


def drop_repeated_headers(df: DataFrame) -> DataFrame:
    """Keep every record except repeated header lines; blank lines stay."""
    return df.where(~is_repeated_header())


def normalize_fields(df: DataFrame) -> DataFrame:
    """16 non-null text fields: null becomes '', ends stripped of U+0000..U+0020.

    The five numeric fields also lose surrounding double quotes and carry a
    ``_str`` suffix. Other columns of ``df`` are kept in front.
    """
    extra = [c for c in df.columns if c not in RAW_FIELDS]
    fields = []
    for f in RAW_FIELDS:
        value = F.coalesce(F.col(f), F.lit(""))
        value = strip_number_text(value) if f in NUMERIC_FIELDS else strip_controls(value)
        fields.append(value.alias(text_name(f)))
    return df.select(*extra, *fields)


def _number_ok(text: str, pattern: str, kind: str) -> Column:
    col = F.col(text)
    return F.coalesce(full_match(col, pattern) & (col.try_cast(kind) > 0), F.lit(False))


def _rule_checks() -> list[Column]:
    """One boolean per validation rule, true when the normalised record breaks it."""
    qty_ok = _number_ok("quantity_str", DIGITS_PATTERN, "int")
    price_ok = _number_ok("unit_price_str", DECIMAL_PATTERN, "double")
    total_ok = _number_ok("total_amount_str", DECIMAL_PATTERN, "double")
    gap = F.abs(
        F.col("total_amount_str").try_cast("double")
        - F.col("quantity_str").try_cast("int") * F.col("unit_price_str").try_cast("double")
    )
    mismatch = qty_ok & price_ok & total_ok & ~F.coalesce(gap < AMOUNT_TOLERANCE, F.lit(False))
    return [
        F.col("order_id") == "",
        F.col("transaction_id") == "",
        F.col("customer_id") == "",
        F.col("product_id") == "",
        ~full_match(F.col("transaction_date"), DATE_PATTERN),
        ~qty_ok,
        ~price_ok,
        ~total_ok,
        mismatch,
    ]


def reject_reasons() -> Column:
    """Every validation rule a normalised record breaks, in rule order."""
    named = [F.when(c, F.lit(name)) for c, name in zip(_rule_checks(), REJECT_REASONS)]
    # Removing the nulls with array_except keeps first-seen order and stays in generated code.
    return F.array_except(F.array(*named), F.array(F.lit(None).cast("string")))


def is_valid() -> Column:
    """True when the normalised record breaks none of the rules."""
    broken = F.lit(False)
    for check in _rule_checks():
        broken = broken | check
    return ~broken


def validate_rows(normalized: DataFrame) -> DataFrame:
    """Rows of a known batch with ``is_valid``; rows without a batch leave."""
    return normalized.where(F.col("batch_id").isNotNull()).withColumn("is_valid", is_valid())


def completeness_score() -> Column:
    """One point for a present age text, one for a present rating text."""
    return ((F.col("customer_age_str") != "").cast("int") + (F.col("rating_str") != "").cast("int")).alias(
        "quality_score"
    )


def classify(validated: DataFrame) -> DataFrame:
    """Rows of a known batch with ``is_valid`` and ``quality_score`` as columns, none dropped."""
    return validated.withColumn("quality_score", completeness_score())


def _best_first() -> Window:
    return Window.partitionBy(*DEDUP_KEY).orderBy(
        F.desc("is_valid"), F.desc("quality_score"), "file_path", "line_no"
    )


def best_records(classified: DataFrame) -> DataFrame:
    """The winner of each (batch_id, transaction_id): highest score, then earliest valid record.

    Valid rows rank before invalid ones, and the validity test is applied to
    the top row after the window. ``row_number() == 1`` lets Spark keep only
    the best row per key inside each task before the shuffle, so a hot key
    costs no more than a cold one, and validation runs once per row in the
    tasks that read the data.
    """
    ranked = classified.withColumn("_rank", F.row_number().over(_best_first()))
    return ranked.where((F.col("_rank") == 1) & F.col("is_valid")).drop("_rank")


def _dealt_by_week(classified: DataFrame, sizes: DataFrame, rows_per_part: int) -> DataFrame:
    """Classified rows in even parts, each in a task of its own; ``_part`` numbers them.

    The weeks lie one after another, and a part is a stretch of about
    ``rows_per_part`` records, so what a task holds grows neither with the
    weeks nor with the whole input. A small input is cut to use all cores.
    Valid records lie in their week by transaction id, so all of one
    transaction are in one part. Invalid ones, which never win, lie by their
    line, as many of them may lack a transaction id.
    """
    spark = classified.sparkSession
    # One row per week: a short list.
    weeks = [(r["batch_id"], max(r["records"], 1)) for r in sizes.where("batch_id is not null").orderBy("batch_id").collect()]
    ends = list(accumulate(n for _, n in weeks)) or [1]
    rows = min(rows_per_part, max(SMALL_PART, ceil(ends[-1] / spark.sparkContext.defaultParallelism)))
    starts = spark.createDataFrame([(week, end - n, n) for (week, n), end in zip(weeks, ends)], "batch_id string, _start long, _records long")
    key = F.when(F.col("is_valid"), F.xxhash64("transaction_id")).otherwise(F.xxhash64(*RECORD_ID))
    place = F.coalesce(F.col("_start") + F.pmod(key, F.col("_records")), F.lit(0))
    dealt = classified.join(F.broadcast(starts), "batch_id", "left").withColumn("_part", F.floor(place / rows).cast("int"))
    return dealt.drop("_start", "_records").repartitionById(ceil(ends[-1] / rows), F.col("_part"))


def _best_first_in_part() -> Window:
    return Window.partitionBy("batch_id", "_part", "transaction_id").orderBy(F.desc("is_valid"), F.desc("quality_score"), *RECORD_ID)

def best_records_by_week(classified: DataFrame, sizes: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """The rows of ``best_records``, those of a week in as few tasks as its size allows.

    ``sizes`` has the number of ``records`` of each batch_id, about.
    Each record moves once, to the task that deduplicates its part and can
    then write it. Records are not sorted before they move, so the memory of a
    task follows from the size of a part, not of an input file. All valid
    records of one transaction id meet in one task; best_records doesn't need that.
    """
    ranked = _dealt_by_week(classified, sizes, rows_per_part).withColumn("_rank", F.row_number().over(_best_first_in_part()))
    return ranked.where((F.col("_rank") == 1) & F.col("is_valid")).drop("_rank", "_part")


def fates_by_week(classified: DataFrame, sizes: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Every row with its ``fate``, clean, invalid or duplicate; rows move and lie as in best_records_by_week."""
    best = F.first(F.struct(*RECORD_ID)).over(_best_first_in_part())
    dealt = _dealt_by_week(classified, sizes, rows_per_part).withColumn("_best", best)
    return dealt.withColumn("fate", _fate()).drop("_best", "_part")


def fates_by_winners(classified: DataFrame, winners: DataFrame, sizes: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Every row with its ``fate`` as in fates_by_week, where the winners are known already.

    ``winners`` has ``best``, a struct that names a record, for the keys of its
    transactions. If it has several, the smallest counts. Of copies of a winner one is clean.
    """
    known = winners.select(*DEDUP_KEY, "best", F.lit(True).alias("is_valid"))
    both = classified.withColumn("_is_row", F.lit(True)).unionByName(known, allowMissingColumns=True)
    whole = _best_first_in_part().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dealt = _dealt_by_week(both, sizes, rows_per_part).withColumn("_best", F.min("best").over(whole)).where("_is_row")
    copy = F.row_number().over(_best_first_in_part())
    fated = dealt.withColumn("fate", _fate()).withColumn("_copy", copy)
    return fated.where((F.col("fate") != "clean") | (F.col("_copy") == 1)).drop("best", "_best", "_is_row", "_copy", "_part")


def _fate() -> Column:
    won = (F.col("file_path") == F.col("_best.file_path")) & (F.col("line_no") == F.col("_best.line_no"))
    return F.when(~F.col("is_valid"), "invalid").when(won, "clean").otherwise("duplicate")


def keep_best_record(scored: DataFrame) -> DataFrame:
    """Winner id, score and candidate count per key, by a partial aggregate."""
    best = F.min(F.struct((-F.col("quality_score")).alias("neg_score"), "file_path", "line_no"))
    agg = scored.groupBy(*DEDUP_KEY).agg(best.alias("w"), F.count(F.lit(1)).alias("candidates"))
    return agg.select(
        *DEDUP_KEY,
        F.col("w.file_path").alias("file_path"),
        F.col("w.line_no").alias("line_no"),
        (-F.col("w.neg_score")).cast("int").alias("quality_score"),
        "candidates",
    )


def losing_records(scored: DataFrame, winners: DataFrame) -> DataFrame:
    """Valid rows that are not their key's winner."""
    return scored.join(winners.select(*RECORD_ID), RECORD_ID, "left_anti")


def cast_clean_records(best: DataFrame) -> DataFrame:
    """Typed clean columns; an age or rating that is not a plain number becomes null."""
    typed = {
        "quantity": F.col("quantity_str").try_cast("int"),
        "unit_price": F.col("unit_price_str").try_cast("double"),
        "total_amount": F.col("total_amount_str").try_cast("double"),
        "customer_age": F.when(full_match(F.col("customer_age_str"), DIGITS_PATTERN), F.col("customer_age_str").try_cast("int")),
        "rating": F.when(full_match(F.col("rating_str"), DECIMAL_PATTERN), F.col("rating_str").try_cast("double")),
    }
    return best.select(*[typed.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS])


def rejected_records(validated: DataFrame) -> DataFrame:
    """Invalid rows as normalised text with the rules each broke."""
    return validated.where(~F.col("is_valid")).select(
        "file_path", "line_no", "batch_id", *TEXT_FIELDS, reject_reasons().alias("reject_reasons")
    )


def source_order(valid: DataFrame) -> DataFrame:
    """1-based position of each valid row in its batch, by file_path then line_no.

    A window over a whole batch would put the batch in one task. Instead rows
    are range-partitioned over (batch_id, file_path, line_no) so a large batch
    spans many tasks, numbered inside each task, and shifted by the row
    counts of the earlier tasks of the same batch. The numbered rows are
    checkpointed so both uses of the task numbering see the same rows.
    """
    spark = valid.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = (
        valid.select("file_path", "line_no", "batch_id")
        .repartitionByRange(parts, "batch_id", "file_path", "line_no")
        .sortWithinPartitions("batch_id", "file_path", "line_no")
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    # monotonically_increasing_id puts the task number in the upper 31 bits.
    keyed = keyed.withColumn("_task", F.shiftright("_pos", 33))
    per_task = keyed.groupBy("_task", "batch_id").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("batch_id").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (task, batch) pair: at most tasks + batches rows, safe to broadcast.
    numbered = keyed.join(F.broadcast(offsets.select("_task", "batch_id", "_first", "_offset")), ["_task", "batch_id"])
    return numbered.select(
        "file_path",
        "line_no",
        "batch_id",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long").alias("source_order"),
    )
