"""Shards that all hold the corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are put in a
seeded random order, each row's rank is divided by its source's size, and all
rows are sorted by that fraction. Any run of consecutive rows then holds the
sources in proportion, so cutting the order into equal pieces gives shards that
match the mixture.

Both orders are global, yet no task sorts a whole source or the whole corpus:
rows are dealt to buckets whose order is known (by the leading bits of the
random key, then by the fraction), ranked inside their bucket, and shifted by
the number of rows in the buckets before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from baristat.llm.common import comparable_columns

#: Rows that one task sorts at a time.
ROWS_PER_BUCKET = 50_000


def _bucket_starts(rows: DataFrame, groups: list[str], bucket: str) -> DataFrame:
    """Rows in earlier buckets of the same group, and in the group as a whole."""
    counts = rows.groupBy(*groups, bucket).agg(F.count("*").alias("in_bucket"))
    group = Window.partitionBy(*groups)
    before = group.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *groups,
        bucket,
        F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("before"),
        F.sum("in_bucket").over(group).alias("in_group"),
    )


def interleaved_shards(
    docs: DataFrame,
    n_shards: int,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 42,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (from 0) and ``slot`` in the shard (from 0).

    Shards differ by one row at most. Pass only the columns that should travel:
    all of them are shuffled. A null source is a source of its own and a null id
    an id like any other; rows with equal ids are ordered by their other
    columns. Texts play no part, so empty and very long ones are rows like all
    others. Input columns named ``shard`` or ``slot`` are replaced. An empty
    table gives an empty table.
    """
    n_rows = docs.count()
    n_buckets = max(1, -(-n_rows // rows_per_bucket))
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.col(source_col).isNull().alias("no_source"),
        F.pmod(F.shiftrightunsigned(key, 20), F.lit(n_buckets)).alias("bucket"),
        key.alias("key"),
        F.xxhash64(*comparable_columns(docs)).alias("tie"),
    )
    source = ["no_source", "source"]
    in_source = Window.partitionBy(*source, "bucket").orderBy("key", "tie")
    ranked = (
        rows.withColumn("rank", F.row_number().over(in_source))
        .join(_bucket_starts(rows, source, "bucket"), [*source, "bucket"])
        .withColumn("fraction", (F.col("before") + F.col("rank") - 0.5) / F.col("in_group"))
        .withColumn("part", F.floor(F.col("fraction") * n_buckets))
        .select("row", "fraction", *source, "key", "tie", "part")
    )
    in_part = Window.partitionBy("part").orderBy("fraction", *source, "key", "tie")
    starts = _bucket_starts(ranked.withColumn("all", F.lit(0)), ["all"], "part")
    placed = (
        ranked.withColumn("position", F.row_number().over(in_part))
        .join(starts.select("part", "before"), "part")
        .withColumn("place", F.col("before") + F.col("position") - 1)
        .withColumn("shard", F.expr(f"place * {n_shards}L div {max(1, n_rows)}L"))
    )
    shard_start = F.expr(f"(shard * {n_rows}L + {n_shards - 1}L) div {n_shards}L")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(
        *kept, F.col("shard").cast("int").alias("shard"), (F.col("place") - shard_start).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard under ``path``.

    A shard's files are each sorted by slot and follow one another, so a large
    shard is written by many tasks.
    """
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
