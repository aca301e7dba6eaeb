"""Import of the raw sales extract from delimited text files.

Files may have their columns in any order: every file is read by its own header,
and files with the same header are read together. A value is kept as it was
written, with its spaces, quotes, backslashes and line breaks. Lines that don't
fit, because a value is not of its column's type or the number of fields is
wrong, are set aside with their text.

Files are parsed once. Good and bad lines go to one folder, partitioned by
``fits``, so a reader of the transactions never touches the others.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from baristat.schema import TRANSACTION_COLUMNS, TRANSACTIONS
from baristat.session import few_partitions

BROKEN_LINE = "_broken_line"


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The first line of each non-empty file under ``path``, with the files that have it."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("line")).alias("place"),
        "value",
    )
    firsts = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return {r["header"]: r["files"] for r in firsts.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def column_names(header: str, sep: str) -> list[str]:
    """The names in a header line, in lower case and without white space around them."""
    return [name.strip().lower() for name in next(csv.reader([header.lstrip("\ufeff")], delimiter=sep), [])]


def _typed(name: str, date_format: str) -> Column:
    """The text column ``name`` as its type in the transaction table; NULL if it doesn't fit."""
    text, kind = F.col(name), TRANSACTIONS[name].dataType
    if isinstance(kind, DateType):
        return F.try_to_date(text, date_format)
    if isinstance(kind, DecimalType):
        exact = text.try_cast("decimal(38,18)")
        value = text.try_cast(kind)
        return F.when(value == exact, value)
    return text if isinstance(kind, StringType) else text.try_cast(kind)


def read_fields(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """The transaction columns of every line of the files under ``path``, as text.

    Adds ``source_file`` and, for lines with too few or too many fields, the whole
    line as ``_broken_line``. Columns are found by name in each file's header, in
    any order and case; further columns are left out. Text stays as it is, but
    empty text becomes NULL. Raises ``ValueError`` if a file lacks a column,
    before any line is read.

    In files whose lines end in CR LF, line breaks inside values become LF.
    Quoted fields may span lines, so each file is read by one task. Files without
    such fields can be read with ``multi_line=False``, which splits large ones.
    """
    groups = {header: (column_names(header, sep), files) for header, files in files_by_header(spark, path).items()}
    for names, files in groups.values():
        missing = [name for name in TRANSACTION_COLUMNS if names.count(name) != 1]
        if missing:
            raise ValueError(f"{', '.join(sorted(files))}: the header must have one column {', '.join(missing)}")
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("columnPruning", False)
        .option("columnNameOfCorruptRecord", BROKEN_LINE)
    )
    empty = StructType([StructField(name, StringType()) for name in [*TRANSACTION_COLUMNS, "source_file", BROKEN_LINE]])
    lines = [] if groups else [spark.createDataFrame([], empty)]
    for names, files in groups.values():
        # A further column may have any name, so it gets one by its position.
        fields = [name if name in TRANSACTION_COLUMNS else f"_further_{i}" for i, name in enumerate(names)]
        schema = StructType([StructField(name, StringType()) for name in [*fields, BROKEN_LINE]])
        text = [F.nullif(F.col(name), F.lit("")).alias(name) for name in TRANSACTION_COLUMNS]
        lines.append(reader.schema(schema).csv(files).select(*text, F.col("_metadata.file_path").alias("source_file"), BROKEN_LINE))
    return reduce(DataFrame.unionByName, lines)


def read_extract(
    spark: SparkSession, path: str, sep: str = ",", date_format: str = "yyyy-MM-dd", multi_line: bool = True
) -> DataFrame:
    """The lines of ``read_fields`` as typed transaction rows.

    Adds ``source_file``, ``fits`` and, for lines that don't fit, ``fields``, an
    array of their texts in the order of the transaction table, and ``line``, the
    whole line if it has too few or too many fields.
    """
    values = {name: _typed(name, date_format) for name in TRANSACTION_COLUMNS}
    misfits = [F.col(name).isNotNull() & value.isNull() for name, value in values.items()]
    fits = F.col(BROKEN_LINE).isNull() & ~reduce(Column.__or__, misfits)
    return read_fields(spark, path, sep, multi_line).select(
        *(value.alias(name) for name, value in values.items()),
        "source_file",
        fits.alias("fits"),
        F.when(~fits, F.array(*TRANSACTION_COLUMNS)).alias("fields"),
        F.col(BROKEN_LINE).alias("line"),
    )


def import_sales_csv(
    spark: SparkSession, path: str, table_path: str, sep: str = ",", date_format: str = "yyyy-MM-dd", multi_line: bool = True
) -> DataFrame:
    """Write the extract under ``path`` as a new table at ``table_path``; returns its transactions.

    See ``read_extract`` for the arguments and ``misfit_lines`` for what was set
    aside. Nothing is written over: an existing table is an error.
    """
    with few_partitions(spark, 2):
        read_extract(spark, path, sep, date_format, multi_line).write.partitionBy("fits").parquet(table_path)
    return spark.read.parquet(table_path).where("fits = 'true'").select(*TRANSACTION_COLUMNS)


def misfit_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """``source_file``, ``fields`` and ``line`` (see ``read_extract``) of the lines that an import set aside."""
    return spark.read.parquet(table_path).where("fits = 'false'").select("source_file", "fields", "line")
