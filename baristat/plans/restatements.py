"""How exports that arrive late change figures that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from baristat.functions.measures import MONEY, revenue, rows
from baristat.sources.pos_export import ingest_pos_export

#: An export's folder is named by its date: exports/20240131/branch_00001.csv.
DATED_FOLDER = r"(?:^|/)([0-9]{8})/"


def restated_store_days(lines: DataFrame) -> DataFrame:
    """Each store-day's revenue as it was known after every export that had lines for it.

    ``known_pct`` is the part of the final revenue that a report made from the
    exports so far shows; null if the final revenue is 0. Every export after a
    store-day's first one restates it. Only valid lines count, once each, and only
    those from a folder that is named by a real date.
    """
    store_day = ["store_id", "transaction_date"]
    export_date = F.try_to_date(F.regexp_extract("source_file", DATED_FOLDER, 1), "yyyyMMdd")
    exports = (
        ingest_pos_export(lines)
        .withColumn("export_date", export_date)
        .where("export_date is not null")
        .groupBy(*store_day, "export_date")
        .agg(rows().alias("lines"), revenue().alias("revenue"))
    )
    so_far = Window.partitionBy(*store_day).orderBy("export_date")
    final = F.sum("revenue").over(Window.partitionBy(*store_day)).cast("double")
    known = F.sum("revenue").over(so_far).cast(MONEY)
    return exports.withColumns(
        {
            "revenue_known": known,
            "known_pct": F.try_divide(known.cast("double"), final) * 100,
            "is_restatement": F.row_number().over(so_far) > 1,
        }
    )
