"""Data-quality profiles of the transaction table.

The grain is checked before any measure: how many rows, how many distinct ids,
how many ids are shared by several lines, how many rows are exact copies, and
which store names are spelt in more than one way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from baristat.functions.calendar import month_start
from baristat.functions.numeric import round_ratio
from baristat.schema import TRANSACTION_COLUMNS

# Leading or trailing white space of a text value.
EDGE_SPACE = r"^\s+|\s+$"
# Size of the bitmap of repeated row hashes: at most two million words.
HASH_BITS = 2**27


def grain_profile(sales: DataFrame) -> DataFrame:
    """One row: rows, NULL-id rows, distinct ids, ids on several rows, distinct and repeated rows, date span.

    Only ids are shuffled for the figures about ids, and only rows that may have
    copies for those about repeated rows (see ``exact_duplicate_rows``).
    """
    has_id = F.col("transaction_id").isNotNull()
    n_rows = F.col("n_rows")
    ids = sales.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n_rows")).agg(
        F.coalesce(F.sum(n_rows), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(~has_id, n_rows)), F.lit(0)).alias("null_id_rows"),
        F.count("transaction_id").alias("distinct_ids"),
        F.count(F.when(has_id & (n_rows >= 2), F.lit(1))).alias("ids_on_several_rows"),
    )
    repeated = exact_duplicate_rows(sales).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_row_copies"))
    span = sales.agg(F.min("transaction_date").alias("min_date"), F.max("transaction_date").alias("max_date"))
    return ids.crossJoin(repeated).crossJoin(span).select(
        "row_count",
        "null_id_rows",
        "distinct_ids",
        "ids_on_several_rows",
        (F.col("row_count") - F.col("repeated_row_copies")).alias("distinct_rows"),
        "repeated_row_copies",
        "min_date",
        "max_date",
    )


def column_null_profile(sales: DataFrame) -> DataFrame:
    """Per column: NULLs, distinct non-NULL values and, for text, padded and empty values.

    Each column is reduced to its distinct values by an aggregate of its own,
    which reads that column alone; together they read the table once.
    """

    def profile(position: int, name: str) -> DataFrame:
        value, n = F.col("value"), F.col("n")
        number_of = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")
        if isinstance(sales.schema[name].dataType, StringType):
            padded, empty = number_of((value != "") & (F.regexp_replace(value, EDGE_SPACE, "") != value)), number_of(value == "")
        else:
            padded = empty = F.lit(None).cast("bigint")
        values = sales.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            number_of(value.isNull()).alias("null_count"),
            F.count("value").alias("distinct_values"),
            padded.alias("padded_count"),
            empty.alias("empty_count"),
        )

    profiles = (profile(i, name) for i, name in enumerate(TRANSACTION_COLUMNS))
    return reduce(DataFrame.unionByName, profiles).orderBy("position").drop("position")


def exact_duplicate_rows(sales: DataFrame) -> DataFrame:
    """Rows that occur more than once (all eleven columns equal, NULL equal to NULL), with their copy count.

    Whole rows are wide, so rows that surely have no copy are left out before
    rows are compared. The hashes that occur more than once are marked in a
    bitmap of ``HASH_BITS`` bits, held as 64-bit words. It is small enough to
    broadcast however many copies there are. A row whose hash is marked by
    chance only costs its shuffle.
    """
    bit = F.pmod(F.xxhash64(*TRANSACTION_COLUMNS), F.lit(HASH_BITS))
    several = sales.groupBy(F.xxhash64(*TRANSACTION_COLUMNS).alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    marked = several.select(F.pmod("hash", F.lit(HASH_BITS)).alias("bit"))
    words = marked.groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
    rows = sales.select(*TRANSACTION_COLUMNS, bit.alias("bit"))
    may_repeat = rows.join(F.broadcast(words), F.expr("bit div 64 = word and getbit(bits, int(bit % 64)) = 1"), "left_semi")
    return may_repeat.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def store_name_variants(sales: DataFrame) -> DataFrame:
    """Every spelling of each store id's location name with row counts.

    ``is_main`` marks the spelling with the most rows (the first by byte order
    on a tie); ``variants`` counts the spellings of the store id.
    """
    pairs = sales.groupBy("store_id", "store_location").agg(F.count(F.lit(1)).alias("lines"))
    store = Window.partitionBy("store_id")
    main = F.row_number().over(store.orderBy(F.desc("lines"), F.asc("store_location"))) == 1
    return pairs.select(
        "store_id",
        "store_location",
        "lines",
        F.count(F.lit(1)).over(store).alias("variants"),
        main.alias("is_main"),
    )


def lines_per_record(sales: DataFrame) -> DataFrame:
    """How many product lines a transaction record holds, per store and calendar month.

    The basket-size view that record counts hide. Rows need an id and a date; an
    id is counted within each store and month it appears in, repeated rows each
    count as a line. One row per (store, month, lines per record) with the
    number of records of that size and their share of the store-month's records.

    Two aggregates: lines per (store, month, id), combined map-side so a
    many-line id costs one partial row per input partition, then records per
    basket size. The share window runs over that small result only.
    """
    d = F.col("transaction_date")
    baskets = (
        sales.where(F.col("transaction_id").isNotNull() & d.isNotNull())
        .groupBy("store_location", month_start(d).alias("month_start"), "transaction_id")
        .agg(F.count(F.lit(1)).alias("lines_per_record"))
    )
    sizes = baskets.groupBy("store_location", "month_start", "lines_per_record").agg(
        F.count(F.lit(1)).alias("records")
    )
    store_month = Window.partitionBy("store_location", "month_start")
    return sizes.select(
        "store_location",
        "month_start",
        "lines_per_record",
        "records",
        round_ratio(F.col("records") * F.lit(100), F.sum("records").over(store_month)).alias(
            "share_pct"
        ),
    )


def store_trading_gaps(sales: DataFrame) -> DataFrame:
    """Each store's trading span and every run of calendar days without rows inside it.

    One row per gap: the store's first and last trading day, its number of
    trading days, and the gap's first and last empty day and length. A store
    with no gap gets one row with the gap columns NULL. A long gap suggests a
    closure, scattered one-day gaps missing data.

    The table of trading days (one row per store and date) is bounded by the
    calendar, not by the number of rows, so the per-store window stays small
    however many lines a busy store rings up.
    """
    days = (
        sales.where(F.col("transaction_date").isNotNull())
        .select("store_location", "transaction_date")
        .distinct()
    )
    store = Window.partitionBy("store_location")
    previous = F.lag("transaction_date").over(store.orderBy("transaction_date"))
    stepped = days.select(
        "store_location",
        "transaction_date",
        F.date_diff(F.col("transaction_date"), previous).alias("_step"),
        F.min("transaction_date").over(store).alias("first_trading_day"),
        F.max("transaction_date").over(store).alias("last_trading_day"),
        F.count(F.lit(1)).over(store).alias("trading_days"),
    )
    is_gap = F.coalesce(F.col("_step") > 1, F.lit(False))
    flagged = stepped.select(
        "*",
        is_gap.alias("_gap"),
        F.sum(is_gap.cast("int")).over(store).alias("_gaps"),
    )
    kept = flagged.where(
        F.col("_gap")
        | ((F.col("_gaps") == 0) & (F.col("transaction_date") == F.col("first_trading_day")))
    )
    gap = F.col("_gap")
    return kept.select(
        "store_location",
        "first_trading_day",
        "last_trading_day",
        "trading_days",
        F.when(gap, F.date_sub("transaction_date", F.col("_step") - 1)).alias("gap_start"),
        F.when(gap, F.date_sub("transaction_date", 1)).alias("gap_end"),
        F.when(gap, F.col("_step") - 1).alias("gap_days"),
    )
