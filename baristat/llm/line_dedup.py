"""Removal of lines that many documents repeat: menus, footers, licence notices.

Most lines occur once, and only lines that may occur more often need exact
work. Two Bloom filters find them without moving any text: the first holds the
hashes seen once, the second those seen again in another document. Every task
fills a pair over its documents, and pairs merge bit by bit (twice = twice or
twice, or once and once), so a line that two documents hold is always in the
second filter. Only the lines found there are shuffled, counted exactly by
their text, and given to the document that may keep them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F, types as T

from baristat.session import checkpointed

#: Filter bits for each document, and the largest filter: 2**30 bits are 128 MiB.
BITS_PER_DOCUMENT = 512
LEAST_FILTER_BITS = 2**20
MOST_FILTER_BITS = 2**30
#: Bytes of a filter that travel as one row.
SLICE_BYTES = 2**16
#: Documents whose lines a task holds at a time.
BATCH_ROWS = 1000
_PROBES = 3


def line_keys(text: str | None) -> list[bytes]:
    """The lines of a text as they are compared: without outer ASCII space, A-Z lower-cased."""
    return [line.strip() for line in (text or "").encode(errors="replace").lower().split(b"\n")]


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``BATCH_ROWS`` at most."""
    return (batch.slice(start, BATCH_ROWS) for batch in batches for start in range(0, batch.num_rows, BATCH_ROWS))


def _hash(key: bytes, min_chars: int) -> int:
    """A line's hash; 0 for one with fewer than ``min_chars`` characters."""
    long_enough = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
    return (xxhash.xxh64_intdigest(key) or 1) if long_enough else 0


def _bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """The filter positions of each hash, one row for each probe."""
    low = hashes.view(np.uint64) & np.uint64(0xFFFFFFFF)
    high = (hashes.view(np.uint64) >> np.uint64(32)) | np.uint64(1)
    return np.stack([(low + np.uint64(i) * high) & np.uint64(n_bits - 1) for i in range(_PROBES)])


def _holds(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    set_bits = (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
    return set_bits.all(axis=0)


def _add(bitmap: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, at.ravel() >> np.uint64(3), np.uint8(1) << (at.ravel() & np.uint64(7)).astype(np.uint8))


def _merge(once: np.ndarray, twice: np.ndarray, more_once: np.ndarray, more_twice: np.ndarray) -> None:
    twice |= more_twice | (once & more_once)
    once |= more_once


def _fill_filters(n_bits: int, min_chars: int):
    """A pair of filters over one task's documents, as rows of (slice, once, twice)."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)
        for batch in _small(batches):
            lines = [h for text in batch.column(0).to_pylist() for h in {_hash(k, min_chars) for k in line_keys(text)} if h]
            hashes, copies = np.unique(np.array(lines, np.uint64), return_counts=True)
            at = _bits(hashes, n_bits)
            again = (copies > 1) | _holds(once, at)
            _add(twice, at[:, again])
            _add(once, at)
        once, twice = once.reshape(-1, min(SLICE_BYTES, once.size)), twice.reshape(-1, min(SLICE_BYTES, twice.size))
        for i in np.flatnonzero(once.any(axis=1)):
            yield pa.RecordBatch.from_pydict(
                {"slice": pa.array([i], pa.int32()), "once": [once[i].tobytes()], "twice": [twice[i].tobytes()]}
            )

    return fill


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter of all tasks, for the slices that this task gets."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for i, once, twice in zip(*(column.to_pylist() for column in batch.columns)):
            once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
            if i in merged:
                _merge(*merged[i], once, twice)
            else:
                merged[i] = once.copy(), twice.copy()
    for i, (_, twice) in merged.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "twice": [twice.tobytes()]})


def repeated_line_filter(texts: DataFrame, n_bits: int, min_chars: int) -> np.ndarray:
    """The bitmap of the filter for lines that two rows of ``texts`` (one column) or more hold.

    Its size is ``n_bits`` / 8 bytes whatever the input. As many tasks fill
    filters as the cluster runs at a time, so what they send grows with the
    cluster and not with the corpus.
    """
    tasks = 4 * texts.sparkSession.sparkContext.defaultParallelism
    parts = texts.coalesce(tasks).mapInArrow(_fill_filters(n_bits, min_chars), "slice int, once binary, twice binary")
    merged = parts.repartition("slice").mapInArrow(_merge_filters, "slice int, twice binary")
    bitmap = np.zeros(n_bits // 8, np.uint8)
    width = min(SLICE_BYTES, bitmap.size)
    for row in merged.toLocalIterator():
        bitmap[row["slice"] * width : (row["slice"] + 1) * width] = np.frombuffer(row["twice"], np.uint8)
    return bitmap


def _suspected_lines(bitmap: Broadcast, min_chars: int):
    """The lines that other documents may hold too; ``first`` is false where a document repeats one."""

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            keys = [line_keys(text) for text in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            lines = np.concatenate([np.arange(len(k)) for k in keys]) if keys else rows
            flat = [key for found in keys for key in found]
            hashes = np.array([_hash(key, min_chars) for key in flat], np.uint64)
            at = np.flatnonzero(hashes)
            at = at[_holds(bitmap.value, _bits(hashes[at], bitmap.value.size * 8))]
            again = pd.DataFrame({"row": rows[at], "hash": hashes[at]}).duplicated().to_numpy()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows[at])),
                    batch.column("text_hash").take(pa.array(rows[at])),
                    pa.array(lines[at], pa.int32()),
                    pa.array([flat[i] for i in at], pa.binary()),
                    pa.array(~again),
                ],
                ["id", "text_hash", "line", "key", "first"],
            )

    return suspects


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    most_filter_bits: int = MOST_FILTER_BITS,
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``n_lines`` and ``n_dropped``.

    A line whose key (see ``line_keys``) has ``min_chars`` characters or more and
    is in ``min_docs`` documents or more stays only in the document with the
    largest id that holds it. Texts are split at newlines alone; other lines
    stay as they are.

    A null or empty text is one empty line; a null text without a dropped line
    stays null. Rows without an id count as documents and never keep a repeated
    line that a document with an id holds; if none has an id, all keep it. Rows
    with equal id and text are documents of their own that get the same result.
    Input columns named ``n_lines`` or ``n_dropped`` are replaced. An empty
    table gives an empty table. The filter is at most ``most_filter_bits``
    large; when that is small for the corpus, more lines are checked exactly
    and the result is the same.
    """
    wanted = max(LEAST_FILTER_BITS, BITS_PER_DOCUMENT * docs.count())
    n_bits = min(most_filter_bits, 1 << (wanted - 1).bit_length())
    bitmap = docs.sparkSession.sparkContext.broadcast(
        repeated_line_filter(docs.select(F.col(text_col).cast("string")), n_bits, min_chars)
    )
    row_key = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")]
    texts = docs.select(*row_key, F.col(text_col).cast("string").alias("text"))
    found = T.StructType([*texts.schema[:2]]).add("line", T.IntegerType()).add("key", T.BinaryType()).add("first", T.BooleanType())
    lines = checkpointed(texts.mapInArrow(_suspected_lines(bitmap, min_chars), found))
    # Kept apart from the join below, so that Spark can split a line with very many copies.
    repeated = checkpointed(
        lines.groupBy("key")
        .agg(F.count_if("first").alias("docs"), F.max("id").alias("keeper"))
        .where((F.col("docs") >= min_docs) & F.col("keeper").isNotNull())
    )
    dropped = (
        lines.join(repeated.select("key", "keeper"), "key")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("line").alias("dropped"))
    )

    @F.pandas_udf("string")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        def kept(text: str, gone: np.ndarray) -> str:
            gone = set(gone.tolist())
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

        return pd.Series([None if t is None else kept(t, d) for t, d in zip(texts, dropped)], dtype=object)

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    joined = docs.select(row.alias("row"), *row_key).join(
        dropped.withColumnsRenamed({"id": "drop_id", "text_hash": "drop_hash"}).hint("shuffle_hash"),
        F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("text_hash") == F.col("drop_hash")),
        "left",
    )
    text = F.col("row")[text_col]
    touched = F.col("dropped").isNotNull()
    shorter = without(F.when(touched, text), F.col("dropped"))
    results = joined.select(
        "row",
        F.when(touched, shorter).otherwise(text).alias("kept"),
        F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("bigint").alias("lines"),
        F.when(touched, F.size("dropped")).otherwise(0).cast("bigint").alias("gone"),
    )
    names = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return results.select(
        *(F.col("kept" if c == text_col else f"row.`{c}`").alias(c) for c in names),
        F.col("lines").alias("n_lines"),
        F.col("gone").alias("n_dropped"),
    )
