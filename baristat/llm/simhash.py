"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit for each majority among the hashes of its
word shingles, so texts that share most shingles differ in few bits. Pairs
within ``radius`` bits are found with a family of bit masks built so that none
is missed: every bit position gets a random vector of radius + 1 bits, and each
of the 2 ** (radius + 1) - 1 nonzero vectors v makes a mask of the positions
whose vector has an odd overlap with v. The positions where two fingerprints
differ span at most ``radius`` dimensions, so some v is orthogonal to all of
them, and under that mask the two are equal.

Copies share a fingerprint and count as one from the start. Inside a bucket only
a forest of verified links leaves the task, never all pairs. Buckets too large
to compare in blocks are solved without pairs: two fingerprints within the
radius have a point halfway between them, and all fingerprints around one point
are linked through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from baristat.llm.components import connected_components
from baristat.session import checkpointed

BITS = 64
#: Fingerprints of a bucket that one task compares with each other.
BUCKET_ROWS = 4096


def fingerprint(text: str, n_words: int) -> int:
    """The 64 bits set in over half of the XXH64 hashes (seed 42) of the text's word runs.

    Words end at ASCII white space and A-Z count as a-z. Runs have ``n_words``
    words, or all where the text has fewer; a text without words gives 0.
    """
    words = text.encode(errors="replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(n_words, len(words)) - 1
    runs = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[i:j], 42) for i, j in runs), "<u8")
    counts = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, -(-len(hashes) // 65536)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, n_words: int) -> Column:
    """``fingerprint`` of each text as a signed 64-bit number; a null text has no words."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", n_words) for t in texts], pa.int64())

    return of(text.cast("string"))


def covering_masks(radius: int, seed: int = 42) -> np.ndarray:
    """Masks of which one at least hides any ``radius`` bit positions or fewer."""
    vectors = np.random.default_rng(seed).integers(0, 2 ** (radius + 1), BITS)
    odd = [np.bitwise_count(vectors & v) % 2 for v in range(1, 2 ** (radius + 1))]
    return np.array([np.packbits(o.astype(np.uint8), bitorder="little").view("<i8")[0] for o in odd])


def _forest(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a bucket that verified pairs connect.

    Grows each tree from its smallest member: every value not yet reached is
    compared with those just reached, so each value gets one link at most.
    """
    left, a, b = np.sort(values), [], []
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            at, front = front[0], front[1:]
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= radius
            found, left = left[near], left[~near]
            a.append(np.full(len(found), at))
            b.append(found)
            front = np.concatenate([front, found])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def near_links(prints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``print`` values within ``radius`` bits.

    Two values within the radius are joined by a path of links, each of them
    within the radius.
    """
    masks = F.lit([int(m) for m in covering_masks(radius)])
    keyed = prints.select("print", F.posexplode(masks).alias("table", "mask")).select(
        "print", "table", F.col("print").bitwiseAND(F.col("mask")).alias("key")
    )
    bucket = ["table", "key"]
    buckets = keyed.groupBy(*bucket).agg(F.count("*").alias("rows")).where("rows > 1")
    members = checkpointed(keyed.join(buckets, bucket))

    def forests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            links = [_forest(np.asarray(v, np.int64), radius) for v in frame["prints"]]
            yield pd.DataFrame({k: np.concatenate([x[i] for x in links]) for i, k in enumerate("ab")})

    small = members.where(F.col("rows") <= bucket_rows).groupBy(*bucket).agg(F.collect_list("print").alias("prints"))
    linked = small.select("prints").mapInPandas(forests, "a bigint, b bigint")
    large = members.where(F.col("rows") > bucket_rows).select("print", masks[F.col("table")].alias("mask"))
    return linked.union(_links_by_midpoint(large, radius)).distinct()


def _links_by_midpoint(members: DataFrame, radius: int) -> DataFrame:
    """The links of large buckets, found without comparing their members.

    Two values within the radius have a point between them, at most half the
    radius (rounded down) from one and half (rounded up) from the other. Each
    point links the values around it to the smallest of those in its inner
    half, which are all within the radius. Only bits that the bucket's ``mask``
    leaves open can differ, so only those are flipped to reach the points.
    """
    inner, outer = radius // 2, radius - radius // 2
    bits = [1 << i if i < BITS - 1 else -(1 << i) for i in range(BITS)]
    flips = [(sum(at), n) for n in range(outer + 1) for at in combinations(bits, n)]
    by_steps = F.array(*(F.lit([f for f, n in flips if n == steps]) for steps in range(outer + 1)))
    points = (
        members.select("print", "mask", F.posexplode(by_steps).alias("steps", "flips"))
        .select("print", "mask", "steps", F.explode("flips").alias("flip"))
        .where(F.col("flip").bitwiseAND(F.col("mask")) == 0)
        .select("print", "steps", F.col("print").bitwiseXOR(F.col("flip")).alias("point"))
    )
    near = F.when(F.col("steps") <= inner, F.col("print"))
    least = points.groupBy("point").agg(F.min(near).alias("least"), F.count("*").alias("n"))
    return (
        points.join(least.where("n > 1 and least is not null"), "point")
        .where("print <> least")
        .select(F.col("least").alias("a"), F.col("print").alias("b"))
        .distinct()
    )


def fingerprint_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 4, radius: int = 4
) -> DataFrame:
    """One narrow row per document: ``id``, ``text_hash``, ``print``, ``root`` and ``component``.

    ``root`` is the smallest fingerprint of its group of near-duplicates.
    ``print`` is the 64-bit fingerprint over runs of ``n_words`` words, repeats
    included; ``component`` is the smallest id among all documents that chains
    of fingerprints within ``radius`` bits connect to this one.

    A text without words (null, empty or white space) has fingerprint 0 and is
    linked like any other. Ids may be null or repeat: null counts as the largest
    id, so a component is null only if none of its documents has an id. Other
    columns are not read. An empty table gives an empty table.
    """
    marked = checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            fingerprints(F.col(text_col), n_words).alias("print"),
        )
    )
    prints = checkpointed(marked.groupBy("print").agg(F.min("id").alias("least_id")))
    components = connected_components(near_links(prints.select("print"), radius))
    named = prints.join(components, F.col("print") == F.col("node"), "left").select(
        "print", "least_id", F.coalesce("component", "print").alias("root")
    )
    least = named.groupBy("root").agg(F.min("least_id").alias("component"))
    return marked.join(named.select("print", "root").join(least, "root"), "print").select(
        "id", "text_hash", "print", "root", "component"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_words: int = 4,
    radius: int = 4,
    keep_largest: bool = False,
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    With ``keep_largest`` it is the one with the largest id. See
    ``fingerprint_groups`` for what makes a group. Where the chosen id repeats in
    a group, one of its rows stays; in groups without any id, one row stays.
    Columns are returned as they came.
    """
    groups = fingerprint_groups(docs, id_col, text_col, n_words, radius)
    if keep_largest:
        choice = F.max(F.struct(F.col("id").isNotNull(), "id", "text_hash"))
    else:
        choice = F.min(F.struct(F.col("id").isNull(), "id", "text_hash"))
    chosen = groups.groupBy("root").agg(choice.alias("chosen"))
    keep = chosen.select(F.col("chosen.id").alias("id"), F.col("chosen.text_hash").alias("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    same = rows["id"].eqNullSafe(keep["id"]) & (rows["text_hash"] == keep["text_hash"])
    return rows.join(keep, same, "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")
