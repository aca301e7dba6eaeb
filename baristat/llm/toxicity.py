"""Toxicity scores: boosted trees over a few dense features, calibrated.

Toxic language differs between corpora and languages, so next to a short list of
common insults a lexicon is learned from labelled documents: words and word
beginnings that occur in toxic documents far more often than chance allows. The
trees see how dense both lexicons are in a text, how often a hit is near a word
that addresses the reader, and how much of it is shouted, punctuated or spelled
to get past filters. Isotonic regression on rows the trees have not seen turns
their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F

from baristat.llm.common import with_results
from baristat.session import checkpointed

#: Common English insults.
INSULTS = frozenset(
    "clown coward creep disgusting dumb fool freak garbage idiot imbecile jerk liar loser moron pathetic pig scum "
    "stupid trash ugly vermin worthless".split()
)
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos ti tú usted ustedes vosotros".split()
)
#: Labelled documents to learn from, at most.
TRAINING_ROWS = 20_000
LEXICON_SIZE = 1000
#: Twice the log-likelihood ratio from which a term counts as toxic.
LEAST_EVIDENCE = 16.0
PREFIXES = (4, 5, 6, 7)
NEAR_WORDS = 4
#: Terms that leave a task in one batch.
BATCH_TERMS = 50_000
_WORD = re.compile(r"[^\W\d_]+")
_SHOUTED = re.compile(r"[A-Z]{3,}")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Signs inside a word, as in "id1ot", and letters set apart, as in "i d i o t".
_SIGNS = re.compile(r"[@$*0-9#!]+[^\W\d_]")
_SPACED = re.compile(r"\b(?:[^\W\d_][ .\-_]){3,}[^\W\d_]\b")
_STRETCHED = re.compile(r"(.)\1\1")
#: What a word can be: an insult, listed in either lexicon, an address, a single letter, stretched as in "nooo".
INSULT, BAD, ADDRESS, LETTER, STRETCHED = 1, 2, 4, 8, 16
#: Words whose kind one Python worker remembers, those it meets first.
KNOWN_WORDS = 50_000


def terms(word: str) -> list[str]:
    """What the learned lexicon can hold of a word: the word itself and its beginnings."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


class WordKinds(dict):
    """The kinds of words, as sums of the numbers above; worked out once for each word."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        insult = word in INSULTS
        kind = INSULT * insult + BAD * (insult or not self.lexicon.isdisjoint(terms(word))) + ADDRESS * (word in SECOND_PERSON)
        kind += LETTER * (len(word) == 1) + STRETCHED * bool(_STRETCHED.search(word))
        if len(self) < KNOWN_WORDS:
            self[word] = kind
        return kind


def features(text: str, kinds: WordKinds) -> list[float]:
    """The dense features of a text; all are 0 for an empty one."""
    words = _WORD.findall(text.lower())
    found = np.fromiter(map(kinds.__getitem__, words), np.uint8, len(words))
    n_words, n_chars = max(1, len(words)), max(1, len(text))
    bad, near = np.flatnonzero(found & BAD), 0
    if len(bad):
        addressed = np.concatenate([[0], np.cumsum((found & ADDRESS) > 0)])
        near = np.count_nonzero(
            addressed[np.minimum(bad + NEAR_WORDS + 1, len(words))] > addressed[np.maximum(bad - NEAR_WORDS, 0)]
        )
    data = text.encode(errors="replace")
    hidden = sum(text[m.start() - 1].isalpha() for m in _SIGNS.finditer(text) if m.start())
    if np.count_nonzero(found & LETTER) > 3:
        hidden += len(_SPACED.findall(text))
    return [
        np.count_nonzero(found & INSULT) / n_words,
        len(bad) / n_words,
        math.log1p(len(bad)),
        float(len({words[i] for i in bad})),
        near / n_words,
        (len(data) - len(data.translate(None, _CAPITALS))) / n_chars,
        len(_SHOUTED.findall(text)) / n_words,
        (text.count("!") + text.count("?")) / n_words,
        hidden / n_words,
        np.count_nonzero(found & STRETCHED) / n_words,
    ]


@lru_cache(maxsize=1)
def _kinds(lexicon: frozenset[str]) -> WordKinds:
    """One memory for each Python worker, kept from batch to batch."""
    return WordKinds(lexicon)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of a task each term occurs."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
            counts[toxic].update({t for w in set(_WORD.findall(text.lower())) for t in terms(w)})
    every = list(counts[0].keys() | counts[1].keys())
    for start in range(0, len(every), BATCH_TERMS):
        part = every[start : start + BATCH_TERMS]
        yield pa.RecordBatch.from_pydict({"term": part, "toxic": [counts[1][t] for t in part], "clean": [counts[0][t] for t in part]})


def learned_lexicon(examples: DataFrame) -> frozenset[str]:
    """The terms that mark toxic documents among ``examples`` (``text``, ``toxic``), strongest first."""
    totals = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return frozenset()
    share = totals[1] / (totals[0] + totals[1])
    held = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    rest = F.when(F.col("clean") > 0, F.col("clean") * F.ln((1 - held) / (1 - share))).otherwise(0)
    evidence = 2 * (F.col("toxic") * F.ln(held / share) + rest)
    found = (
        examples.select("text", "toxic")
        .mapInArrow(_term_counts, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") > 0) & (held > share))
        .withColumn("evidence", evidence)
        .where(F.col("evidence") >= LEAST_EVIDENCE)
    )
    return frozenset(r["term"] for r in found.orderBy(F.desc("evidence"), "term").limit(LEXICON_SIZE).collect())


def toxicity_scorer(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = TRAINING_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Learn from the documents that ``labels`` marks 0 or 1; returns a function that scores documents.

    Uses ``max_rows`` labelled documents at most, drawn by a hash of the id;
    ids with several labels count as toxic if one says so. A null text is an
    empty one. The function adds ``score`` (0 to 1) and ``predicted`` (1 from
    0.5 on) to any DataFrame with the text column, whatever its other columns,
    and replaces columns of these names. Without labelled examples of both
    kinds, every document gets the share of toxic ones (0 without any).
    """
    marked = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("toxic"))
        .join(docs.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    examples = checkpointed(texts.join(F.broadcast(marked), "id"))
    lexicon = docs.sparkSession.sparkContext.broadcast(learned_lexicon(examples))

    @F.arrow_udf("array<double>")
    def dense(texts: pa.Array) -> pa.Array:
        kinds = _kinds(lexicon.value)
        return pa.array([features(t.as_py() or "", kinds) for t in texts], pa.list_(pa.float64()))

    def vector(text: Column) -> Column:
        return array_to_vector(dense(text.cast("string")))

    rows = checkpointed(examples.select(vector(F.col("text")).alias("x"), F.col("toxic").cast("double").alias("y"), F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(10)).alias("fold")).coalesce(4))
    kinds = rows.groupBy((F.col("fold") < 7).alias("fit")).agg(F.avg("y").alias("toxic")).collect()
    shares = {r["fit"]: r["toxic"] for r in kinds}
    if not 0 < shares.get(True, 0) < 1 or not 0 < shares.get(False, 0) < 1:
        share = rows.agg(F.avg("y")).first()[0] or 0.0
        return lambda frame: with_results(frame, score=F.lit(share), predicted=F.lit(int(share >= 0.5)))
    trees = GBTClassifier(featuresCol="x", labelCol="y", maxIter=15, maxDepth=3, maxBins=32, seed=7).fit(rows.where("fold < 7"))
    chance_of_trees = vector_to_array("probability")[1].alias("p")
    unseen = trees.transform(rows.where("fold >= 7")).select("y", chance_of_trees)
    steps = IsotonicRegression(featuresCol="p", labelCol="y", predictionCol="step").fit(unseen)
    # A small share of the trees' own chance keeps the order inside a step.
    calibrated = 0.98 * F.col("step") + 0.02 * F.col("p")

    def score(frame: DataFrame) -> DataFrame:
        packed = frame.select(F.struct("*").alias("row"), vector(F.col(text_col)).alias("x"))
        scored = steps.transform(trees.transform(packed).select("row", chance_of_trees)).select("row.*", calibrated.alias("__calibrated"))
        chance = F.col("__calibrated")
        return with_results(scored, score=chance, predicted=(chance >= 0.5).cast("int")).drop("__calibrated")

    return score
