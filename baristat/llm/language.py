"""Language identification by a small convolutional network over bytes.

A text is cut into windows of a fixed length. In each, every byte is looked up
as a vector, filters of several widths pass over the bytes, the strongest
response of each filter is kept, and a softmax over those gives the languages'
chances. A text's chances are the mean over all its windows. The network is
trained in numpy on a bounded sample of labelled windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 8
DIMENSIONS = 8
#: Labelled documents that the network learns from, at most, and windows of each.
TRAINING_DOCS = 4000
WINDOWS_PER_DOC = 2
STEPS = 500
BATCH = 64
NO_LANGUAGE = "und"
_BLOCK = 256


@dataclass
class ByteNetwork:
    """The network's weights; filters narrower than the widest are padded with zeros."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Patches of bytes, each filter's strongest response, and where it is."""
        vectors = self.embedding[np.pad(windows, ((0, 0), (0, max(WIDTHS) - 1)))]
        patches = np.lib.stride_tricks.sliding_window_view(vectors, max(WIDTHS), axis=1).transpose(0, 1, 3, 2)
        patches = patches.reshape(*windows.shape, -1)
        every = patches @ self.filters
        best = every.argmax(axis=1) if len(windows) <= BATCH else None
        return patches, every.max(axis=1) + self.bias, best

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        logits = np.maximum(self.responses(windows)[1], 0) @ self.out + self.out_bias
        return softmax(logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def to_windows(text: str) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``, the last one padded with zeros."""
    data = np.frombuffer(text.encode(errors="replace"), np.uint8)
    return np.pad(data, (0, -len(data) % WINDOW)).reshape(-1, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on cross-entropy; all windows count alike."""
    rng = np.random.default_rng(seed)
    widest, n_filters = max(WIDTHS), FILTERS * len(WIDTHS)
    reach = np.repeat(WIDTHS, FILTERS)
    open_weights = (np.arange(widest)[:, None, None] < reach).repeat(DIMENSIONS, axis=1).reshape(-1, n_filters)
    net = ByteNetwork(
        languages,
        rng.normal(0, 0.5, (256, DIMENSIONS)).astype(np.float32),
        (rng.normal(0, 0.3, (widest * DIMENSIONS, n_filters)) * open_weights).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.3, (n_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [net.embedding, net.filters, net.bias, net.out, net.out_bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        chosen = rng.integers(0, len(windows), BATCH)
        batch, rows = windows[chosen], np.arange(BATCH)
        patches, strongest, best = net.responses(batch)
        active = np.maximum(strongest, 0)
        error = softmax(active @ net.out + net.out_bias)
        error[rows, labels[chosen]] -= 1
        error /= BATCH
        back = (error @ net.out.T) * (strongest > 0)
        # Only the patch with a filter's strongest response moves its weights.
        seen = patches[rows[:, None], best]
        of_filters = np.einsum("bf,bfp->pf", back, seen) * open_weights
        of_patches = np.einsum("bf,pf->bfp", back, net.filters).reshape(BATCH, n_filters, widest, DIMENSIONS)
        at = best[:, :, None] + np.arange(widest)
        of_bytes = np.zeros_like(net.embedding)
        padded = np.pad(batch, ((0, 0), (0, widest - 1)))
        np.add.at(of_bytes, padded[rows[:, None, None], at], of_patches)
        gradients = [of_bytes, of_filters, back.sum(axis=0), active.T @ error, error.sum(axis=0)]
        for w, g, m, s in zip(weights, gradients, means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def train_on(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_docs: int = TRAINING_DOCS) -> ByteNetwork | None:
    """The network for the languages of ``docs``; None if no row has a language and a text.

    Learns from ``max_docs`` texts at most, those with the least hashes, and
    ``WINDOWS_PER_DOC`` windows of each, at places that hash picks. Copies of a
    text with the same language count once.
    """
    text, last = F.col(text_col), F.greatest(F.char_length(text_col) - WINDOW, F.lit(0)) + 1
    places = [F.pmod(F.xxhash64(text, F.lit(i)), last).cast("int") + 1 for i in range(WINDOWS_PER_DOC)]
    pieces = F.array(*(F.substring(text, place, F.lit(WINDOW)) for place in places))
    labelled = docs.where(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}"))
    marked = labelled.select(F.xxhash64(text, F.lit("order")).alias("order"), F.col(lang_col).alias("lang"), pieces.alias("pieces"))
    # Only hashes and languages are shuffled to find the texts, not their pieces.
    key = ["order", "lang"]
    chosen = marked.select(*key).distinct().orderBy(*key).limit(max_docs)
    sample = (
        marked.join(F.broadcast(chosen), key)
        .dropDuplicates(key)
        .orderBy(*key)
        .toPandas()
        .explode("pieces")
    )
    if sample.empty:
        return None
    languages, labels = np.unique(sample["lang"].to_numpy(str), return_inverse=True)
    return train(np.concatenate([to_windows(t)[:1] if t else np.zeros((1, WINDOW), np.uint8) for t in sample["pieces"]]), labels, languages.tolist())


def language_of(network: ByteNetwork | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, its chance, for each whole text.

    ``und`` with score 0 for null texts, texts without a letter, and all texts
    if there is no network.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        sums, block, owners = np.zeros((len(texts), len(network.languages))), [], []

        def settle() -> None:
            if block:
                np.add.at(sums, np.concatenate(owners), network.chances(np.concatenate(block)))
                block.clear()
                owners.clear()

        waiting = 0
        for i, text in enumerate(texts):
            windows = to_windows(text or "")
            for part in range(0, len(windows), _BLOCK):
                block.append(windows[part : part + _BLOCK])
                owners.append(np.full(len(block[-1]), i))
                waiting += len(block[-1])
                if waiting >= _BLOCK:
                    settle()
                    waiting = 0
        settle()
        share = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-12)
        return pd.DataFrame({"lang": np.array(network.languages, object)[share.argmax(axis=1)], "score": share.max(axis=1)})

    unknown = F.struct(F.lit(NO_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, predict(F.when(has_letter, text))).otherwise(unknown)
