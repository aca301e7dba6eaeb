"""Document fingerprints by consistent weighted sampling.

A document is a bag of weighted terms: its words, weighted by how often they
occur. For each of ``SAMPLES`` hash functions, every term draws r and c from a
Gamma(2, 1) distribution and b from 0 to 1, all of them functions of the term
alone. With t = floor(ln(weight) / r + b), the term's value is
c / exp(r * (t - b + 1)), and the sample is the pair (term, t) with the least
value. Two documents have the same sample with a probability equal to their
generalised Jaccard similarity: the sum of the lesser weights over the sum of the
greater ones.

All of it is DataFrame expressions. A value and its sample share one 64-bit
number, the value in front, so the least of these numbers holds the sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Samples in a fingerprint; the likeness of two has a standard error of 0.09 at most.
SAMPLES = 32
#: Documents whose texts one task puts in order at a time.
DOCS_PER_BUCKET = 500
_QUANTILES = 128
#: Buckets at most, whose first ids are broadcast: 3 MB.
MOST_BUCKETS = 2**17


def _uniform(draw: Column, bit: int) -> Column:
    """16 bits of a draw as a number between 0 and 1, neither included."""
    return (F.shiftrightunsigned(draw, bit).bitwiseAND(F.lit(2**16 - 1)) + 0.5) / float(2**16)


def _sample(term: Column, ln_weight: Column, k: int) -> Column:
    """The value of a weighted term in hash function ``k``, and in its lower half the sample's name.

    The upper half is the value's logarithm, which lies between -64 and 64. A
    Gamma(2, 1) draw is minus the logarithm of two uniform draws' product.
    """
    draw, more = F.xxhash64(term, F.lit(k)), F.xxhash64(F.lit(k), term)
    r = -F.ln(_uniform(draw, 0) * _uniform(draw, 16))
    ln_c = F.ln(-F.ln(_uniform(draw, 32) * _uniform(draw, 48)))
    b = F.shiftrightunsigned(more, 32) / float(2**32)
    t = F.floor(ln_weight / r + b)
    value = ((ln_c - r * (t - b + 1) + 64) * 2**24).cast("bigint")
    return F.shiftleft(value, 32) + term.bitwiseXOR(t * 2654435761).bitwiseAND(F.lit(2**32 - 1))


def signatures(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """For each key the samples of its text and of the edited one: arrays ``own`` and ``edited``.

    ``texts`` has the key columns and ``pieces``, an array of (``part``, ``text``)
    where part is 1 for text of the document, 2 for the edited copy and 3 for
    both. Terms that both hold equally often are sampled once for both. A
    version without words has zeros for samples.

    If ``texts`` is partitioned by some of the keys, nothing is shuffled.
    """
    words = texts.select(*keys, F.inline("pieces")).select(
        *keys, "part", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")
    )
    # Splitting leaves an empty word in texts without words; it has no weight but keeps their row.
    counted = lambda other: F.count_if((F.col("part") != other) & (F.col("word") != ""))
    both = words.groupBy(*keys, F.xxhash64("word").alias("term")).agg(counted(2).alias("own"), counted(1).alias("edited"))
    weighed = lambda part, weight: F.struct(F.lit(part).alias("part"), F.ln(weight).alias("ln_weight"))
    versions = F.when(F.col("own") == F.col("edited"), F.array(weighed(3, "own"))).otherwise(
        F.array(weighed(1, "own"), weighed(2, "edited"))
    )
    # The logarithm of a weight of 0 is null.
    terms = both.select(*keys, "term", F.inline(versions)).where("ln_weight is not null or part = 3")
    least = terms.groupBy(*keys, "part").agg(
        *(F.min(_sample(F.col("term"), F.col("ln_weight"), k)).alias(f"s{k}") for k in range(samples))
    )
    of = lambda other: F.array(*(F.min(F.when(F.col("part") != other, F.col(f"s{k}"))) for k in range(samples)))
    name = lambda least: F.transform(least, lambda value: F.coalesce(value.bitwiseAND(F.lit(2**32 - 1)), F.lit(0)))
    return least.groupBy(*keys).agg(name(of(2)).alias("own"), name(of(1)).alias("edited"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples of two fingerprints: an estimate of their texts' similarity."""
    equal = F.zip_with(one, other, lambda a, b: (a == b).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, same: total + same) / F.size(one)


def _buckets(ids: Column, docs: DataFrame, id_col: str) -> Column:
    """A bucket number that rises with the id; all buckets have similar numbers of rows.

    Quantiles split the ids first, and each interval is divided evenly.
    """
    n_rows = docs.count()
    shares = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    edges = sorted(set(docs.approxQuantile(id_col, shares, 0.002))) or [0.0]
    parts = max(1, min(MOST_BUCKETS, n_rows // DOCS_PER_BUCKET) // len(edges))
    limits = F.lit(edges)
    interval = F.size(F.filter(limits, lambda edge: edge <= ids))
    low, high = F.get(limits, interval - 1), F.get(limits, interval)
    part = F.coalesce(F.floor((ids - low) / (high - low) * parts), F.lit(0))
    return F.coalesce(interval * parts + F.least(part, F.lit(parts - 1)), F.lit(-1)).cast("int")


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``id``, ``text`` and ``next_text``, that of the next larger id.

    The last document is followed by the first. ``bucket`` and ``place`` give the
    order; every bucket ends with rows marked ``guest``, copies of the next
    bucket's first document.
    """
    ids = F.col(id_col)
    bucket = _buckets(ids, docs, id_col)
    rows = docs.select(bucket.alias("bucket"), ids.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.lit(False).alias("guest"))
    firsts = docs.select(bucket.alias("of"), ids.alias("first")).groupBy("of").agg(F.min("first").alias("first"))
    last = F.max("of").over(Window.partitionBy())
    hosts = firsts.select("first", F.coalesce(F.lag("of").over(Window.orderBy("of")), last).alias("host"))
    guests = rows.join(F.broadcast(hosts), F.col("id").eqNullSafe(F.col("first"))).select(F.col("host").alias("bucket"), "id", "text", F.lit(True).alias("guest"))
    in_order = Window.partitionBy("bucket").orderBy("guest", F.col("id").asc_nulls_first(), F.xxhash64("text"))
    return rows.union(guests).select(
        "*", F.lead("text").over(in_order).alias("next_text"), F.row_number().over(in_order).alias("place")
    )


def edited_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``with_next_text`` with ``edited_text``.

    The edited text's last quarter of characters (rounded down) is replaced by
    as many from the start of the next document.
    """
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.char_length("text") - quarter),
        F.substring(F.coalesce(F.col("next_text"), F.lit("")), F.lit(1), quarter),
    )
    return with_next_text(docs, id_col, text_col).select("bucket", "place", "guest", "id", "text", edited.alias("edited_text"))


def edited_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES, **facts: Column
) -> DataFrame:
    """Fingerprints of each document and of its edited copy, and how alike they are.

    See ``edited_texts`` for the copy. Returns ``id``, the ``facts``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``,
    the likeness to the next document. ``facts`` are columns computed from
    ``text`` and ``edited_text``; they travel with every word, so take digests
    and counts, not texts.

    Ids are numbers; null ids come first in the order and repeated ones stand
    side by side. A null text is empty. Texts without words share a fingerprint
    of zeros. Other columns are not read. An empty table gives an empty table.

    Texts are shuffled once, into buckets of neighbouring ids; all later steps
    stay inside a bucket.
    """
    kept = F.char_length("text") - F.floor(F.char_length("text") / 4).cast("int")
    # Up to the last white space before the cut, both versions have the same words.
    back = F.regexp_instr(F.reverse(F.substring(F.col("text"), F.lit(1), kept)), F.lit(r"[\x20\x09-\x0D]"))
    texts = edited_texts(docs, id_col, text_col).withColumn("shared", F.when(back == 0, 0).otherwise(kept - back + 1))
    rest = lambda text: F.substring(F.col(text), F.col("shared") + 1, F.char_length(text))
    piece = lambda part, text: F.struct(F.lit(part).alias("part"), text.alias("text"))
    pieces = F.array(piece(3, F.substring(F.col("text"), F.lit(1), F.col("shared"))), piece(1, rest("text")), piece(2, rest("edited_text")))
    keys = ["bucket", "place", "guest", "id", *facts]
    prints = signatures(texts.select(*keys[:4], *(fact.alias(name) for name, fact in facts.items()), pieces.alias("pieces")), keys, samples)
    following = F.lead("own").over(Window.partitionBy("bucket").orderBy("place"))
    digits = lambda samples: F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")
    return (
        prints.withColumn("next", following)
        .where(~F.col("guest"))
        .select(
            "id",
            *facts,
            digits(F.col("own")).alias("fingerprint"),
            digits(F.col("edited")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("edited")).alias("near_edited"),
            likeness(F.col("own"), F.col("next")).alias("near_next"),
        )
    )
