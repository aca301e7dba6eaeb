"""Near-duplicate documents by the word runs they share, found by MinHash.

A document is the set of its word runs. One permutation hashing deals the runs of
a set to ``BINS`` bins and keeps the least hash of each, which makes a signature
in one pass. Empty bins are filled by optimal densification: each has a fixed
random order of all bins and copies the first of them that holds something, so
equal bins stay as likely as the sets are similar, in small sets too. Bins in
groups of ``BAND_BINS`` are the keys of buckets. Sets with a similarity of 0.8
share no bucket with a probability below 1 in 10 million.

Stars bound the number of candidates: every member of a bucket is compared with
a few members taken as centres, on the full sets. Edited copies of a text often
have more in common with that text than with each other, so the first centre of a
bucket is its most central member, the one that meets most others over all its
buckets. Groups that links have joined are then one, and new stars are drawn
between what is left apart. A link between two texts that are no centres and that
no chain of other links connects can be missed; comparing the pairs left apart one
by one finds these too, at a cost that grows with the square of a bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from baristat.llm.components import connected_components
from baristat.session import checkpointed

BINS = 128
BAND_BINS = 4
#: Members of each bucket drawn at random as centres in later rounds, beside the central ones.
DRAWN_CENTRES = 2
#: Rounds of stars. Groups of thousands with few similar pairs gain from more.
ROUNDS = 2
#: Tables of node numbers are sent to every executor up to this many rows, and the
#: sets of a round's centres up to this many runs: 8 MB each.
BROADCAST_NUMBERS = 2**20

_FILL_ORDER = np.random.default_rng(42).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_runs(text: str, n_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``n_words`` words.

    Words end at ASCII white space and A-Z count as a-z. A text with fewer words
    has one run of all of them, and one without words has none.
    """
    words = text.encode(errors="replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    length = min(n_words, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        runs = runs * _MULTIPLIER + hashes[i : i + len(runs)]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(runs: np.ndarray) -> np.ndarray:
    """The least hash in each of the bins; empty bins hold what another bin holds."""
    least = np.full(BINS, 2**64 - 1, np.uint64)
    bins = (runs % np.uint64(BINS)).astype(np.intp)
    np.minimum.at(least, bins, runs)
    filled = np.zeros(BINS, bool)
    filled[bins] = True
    source = _FILL_ORDER[np.arange(BINS), filled[_FILL_ORDER].argmax(axis=1)]
    return least[np.where(filled, np.arange(BINS), source)]


def _summaries(text: Column, n_words: int) -> Column:
    """The number of a text's distinct runs, a hash of their set, and its bucket keys."""
    fields = {"n_runs": pa.int64(), "set_hash": pa.int64(), "keys": pa.list_(pa.int64())}

    @F.arrow_udf("n_runs bigint, set_hash bigint, keys array<bigint>")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            runs = word_runs(text.as_py() or "", n_words)
            if not len(runs):
                rows.append((0, None, None))
                continue
            bands = signature(runs).reshape(-1, BAND_BINS)
            keys = np.array([xxhash.xxh64_intdigest(band.tobytes(), i) for i, band in enumerate(bands)], np.uint64)
            set_hash = np.array([xxhash.xxh64_intdigest(runs.tobytes())], np.uint64)
            rows.append((len(runs), int(set_hash.view(np.int64)[0]), keys.view(np.int64)))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())], list(fields))

    return of(text.cast("string"))


def _runs(text: Column, n_words: int) -> Column:
    """``word_runs`` as an array of signed numbers."""

    @F.arrow_udf("array<bigint>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([word_runs(t.as_py() or "", n_words).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return of(text.cast("string"))


def _broadcast_if(table: DataFrame, numbers: int) -> DataFrame:
    """``table``, marked for broadcast if it holds few enough numbers."""
    return F.broadcast(table) if numbers <= BROADCAST_NUMBERS else table


def _star_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Members of each bucket paired with its centres: ``node``, ``root`` and ``centre``.

    Centres are found by aggregates, however large a bucket is. In the first round
    a bucket has one, its most central member, which is mostly the same in all
    buckets of a group. Later the roots of a bucket are dealt to two halves and the
    most central member of each half is a centre, so that one at least is outside
    the group that is largest so far; others are drawn by their distance to a
    random number by exclusive or. Buckets with one root only are left out.
    """
    central = F.struct("met", "node")
    if turn:
        half = F.xxhash64("root", F.lit(turn)).bitwiseAND(F.lit(1))
        seeds = [F.xxhash64("key", F.lit(turn), F.lit(i)) for i in range(DRAWN_CENTRES)]
        found = [F.max(F.when(half == i, central))["node"] for i in range(2)]
        found += [F.min(F.col("node").bitwiseXOR(seed)).bitwiseXOR(F.first(seed)) for seed in seeds]
    else:
        found = [F.max(central)["node"]]
    centres = F.array_distinct(F.array_compact(F.array(*found)))
    stars = members.groupBy("key").agg(centres.alias("centres"), (F.min("root") < F.max("root")).alias("apart"))
    paired = members.join(stars.where("apart").drop("apart"), "key")
    return paired.select("node", "root", F.explode("centres").alias("centre")).distinct()


def _pairs_apart(members: DataFrame) -> DataFrame:
    """All pairs of members of a bucket that have different roots, as ``_star_pairs`` gives them."""
    others = members.select("key", F.col("node").alias("centre"), F.col("root").alias("other_root"))
    return members.join(others, "key").where("node < centre and root <> other_root").select("node", "root", "centre").distinct()


def similar_roots(members: DataFrame, sets: DataFrame, similarity_percent: int, every_pair: bool = False) -> DataFrame:
    """``node`` and ``root`` of every member: equal roots for nodes that similar pairs in buckets connect.

    ``members`` has a row for each bucket ``key`` and ``node``, with the number of
    members ``met`` in all buckets of the node; ``sets`` has the ``runs`` of each
    node. Every link is confirmed on both full sets. With ``every_pair``, pairs that
    the stars leave apart are compared as well.
    """
    in_both = F.size(F.array_intersect("runs", "centre_runs")).cast("bigint")
    in_any = F.size("runs") + F.size("centre_runs") - in_both
    members = members.withColumn("root", F.col("node"))
    compared = None
    for turn in range(ROUNDS + every_pair):
        roots = members.select("node", "root").distinct()
        pairs = _star_pairs(members, turn) if turn < ROUNDS else _pairs_apart(members)
        pairs = pairs.join(roots.toDF("centre", "centre_root"), "centre").where("root <> centre_root")
        if compared:
            pairs = pairs.join(compared, ["node", "centre"], "left_anti")
        pairs = checkpointed(pairs)
        drawn = checkpointed(pairs.select(F.col("centre").alias("node")).distinct())
        centres = checkpointed(sets.join(_broadcast_if(drawn, drawn.count()), "node", "left_semi").toDF("centre", "centre_runs"))
        in_centres = centres.agg(F.sum(F.size("centre_runs"))).first()[0] or 0
        used = checkpointed(pairs.select("node").distinct())
        linked = (
            pairs.join(sets.join(_broadcast_if(used, used.count()), "node", "left_semi"), "node")
            .join(_broadcast_if(centres, in_centres), "centre")
            .where(in_both * 100 >= in_any * similarity_percent)
        )
        found = checkpointed(linked.select(F.col("root").alias("a"), F.col("centre_root").alias("b")).distinct())
        joined = connected_components(found).toDF("root", "component")
        members = checkpointed(
            members.join(joined, "root", "left").select("key", "node", "met", F.coalesce("component", "root").alias("root"))
        )
        pairs = pairs.select("node", "centre")
        compared = compared.union(pairs) if compared else pairs
    return members.select("node", "root").distinct()


def near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_words: int = 5,
    similarity_percent: int = 80,
    every_pair: bool = False,
) -> DataFrame:
    """One narrow row per document: ``id``, ``n_runs`` (the size of its set) and ``component``.

    Two documents are linked if their sets share at least ``similarity_percent``
    of the runs that either has; ``component`` is the smallest id among all
    documents that chains of links connect to this one, itself included.

    A text without words (null, empty or white space) has an empty set and is
    linked to nothing. Ids may be null or repeat: null ids count only where a
    component has no other. Other columns are not read. An empty table gives an
    empty table. Equal sets, told by a 64-bit hash, count as one from the start.

    ``every_pair`` also compares the pairs that stars leave apart, so that no link
    within a bucket is missed. Its time grows with the square of the largest group.
    """
    text_hash = F.xxhash64(text_col)
    summary = _summaries(F.col(text_col), n_words)
    marked = checkpointed(
        docs.select(F.col(id_col).alias("id"), text_hash.alias("text_hash"), summary.alias("s")).select(
            "id", "text_hash", "s.n_runs", F.col("s.set_hash").alias("node"), "s.keys"
        )
    )
    keyed = marked.where("node is not null").dropDuplicates(["node"]).select("node", "text_hash", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("node").alias("size")).where("size > 1")
    members = checkpointed(keyed.join(shared, "key"))
    wanted = checkpointed(members.groupBy("node", "text_hash").agg(F.sum("size").alias("met")))
    texts = docs.select(text_hash.alias("text_hash"), F.col(text_col).alias("text"))
    texts = texts.join(_broadcast_if(wanted.drop("met"), 2 * wanted.count()), "text_hash").dropDuplicates(["node"])
    sets = checkpointed(texts.select("node", _runs(F.col("text"), n_words).alias("runs")))
    members = members.select("key", "node").join(wanted.select("node", "met"), "node")
    roots = similar_roots(members, sets, similarity_percent, every_pair)
    nodes = marked.where("node is not null").groupBy("node").agg(F.min("id").alias("least_id"))
    named = nodes.join(roots, "node", "left").select("node", "least_id", F.coalesce("root", "node").alias("root"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component"))
    components = named.join(least, "root").select("node", "component")
    return marked.join(components, "node", "left").select(
        "id", "n_runs", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component")).alias("component")
    )
