"""Score texts for quality from trusted good examples and unlabelled web text.

A linear model learns by non-negative positive-unlabelled risk: the loss of the trusted
texts as good, weighted by the share of good texts, plus the loss of unlabelled texts as
bad, less what the good texts among them add to it. That difference is an estimate of a
loss and cannot be negative, so steps that push it below zero are turned back.

Nobody has to know the share of good texts, or to name a bad one. A first model learns from
one half of the sample with an even share. In the other half, the best-scored texts are
nearly all good, so the share of unlabelled texts that score as high, over the share of
trusted texts that do, estimates it. The halves then change places, so that all texts count.

The features are shares of pairs of neighbouring byte kinds, repetition and word lengths
of the whole text. The fit uses at most ``sample_rows`` trusted and as many unlabelled
texts, chosen by a hash of their id; everything else is scored by the fitted weights,
which are of fixed size.

NULL and empty texts have the features of an empty text and get a score like any other.
Without any trusted example every score is 0.5. Repeated rows are each scored, an empty table
gives an empty result, and columns other than the id and the text change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_arrays import chain, running_hash, stretch_hash, text_slices, words

# Kinds of bytes: each ASCII mark by itself, and lower, upper, digit, space, line break, other.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KIND = np.full(256, 5, np.int64)
for _code in range(128):
    _char = chr(_code)
    KIND[_code] = (0 if _char.islower() else 1 if _char.isupper() else 2 if _char.isdigit() else
                   6 + MARKS.index(_char) if _char in MARKS else 4 if _char == "\n" else 3)
KINDS = 6 + len(MARKS)
N_FEATURES = KINDS + 36 + 5


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text."""
    kinds = KIND[data]
    starts, ends, bounds = words(data, offsets)
    tokens = stretch_hash(running_hash(data), starts, ends)
    runs = chain(tokens, 3)
    out = np.zeros((len(offsets) - 1, N_FEATURES), np.float32)
    for row, (low, high, a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        own, n_words = kinds[low:high], b - a
        if not n_words:
            continue
        # Marks are counted by word, letters by their share of the text.
        out[row, :KINDS] = np.sqrt(np.bincount(own, minlength=KINDS) / n_words)
        letters = np.minimum(own, 5)
        out[row, KINDS:KINDS + 36] = np.bincount(letters[:-1] * 6 + letters[1:], minlength=36) / len(own)
        windows = runs[a:max(a, b - 2)]
        repeated = 1 - len(np.unique(windows)) / len(windows) if len(windows) else 0
        same = np.count_nonzero(tokens[a + 1:b] == tokens[a:b - 1]) / n_words
        out[row, -5:] = (repeated, same, np.sqrt(repeated), len(own) / n_words / 10, np.log1p(n_words) / 10)
    return out


def _with_features(docs: DataFrame, kept: list[str], schema: str) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                found = text_features(data, offsets)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), N_FEATURES).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(found)) for c in kept), lists], [*kept, "features"])

    return docs.select(*kept, "text").mapInArrow(rows, f"{schema}, features array<float>")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02,
        seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights (the last is the intercept) of least non-negative risk."""
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = ((np.column_stack([(x - centre) / scale, np.ones(len(x))])).clip(-8, 8) for x in (trusted, unlabelled))
    weights = np.zeros(p.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, square, rng = np.zeros_like(weights), np.zeros_like(weights), np.random.default_rng(seed)
    for step in range(1, steps + 1):
        a, b = p[rng.integers(0, len(p), 512)], u[rng.integers(0, len(u), 1024)]
        good, rest = a @ weights, b @ weights
        as_bad = np.logaddexp(0, rest).mean() - prior * np.logaddexp(0, good).mean()
        grad_bad = b.T @ _sigmoid(rest) / len(b) - prior * (a.T @ _sigmoid(good)) / len(a)
        grad = -grad_bad if as_bad < 0 else grad_bad - prior * (a.T @ _sigmoid(-good)) / len(a)
        grad += 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        weights -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return centre, scale, weights


def good_share(trusted: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.1) -> float:
    """Share of good texts among the unlabelled ones, from scores of both.

    For every threshold, the part of the unlabelled texts above it over the part of the
    trusted ones above it is the share or more. The least ratio counts, with an allowance for
    chance where few texts are above (``doubt`` is the risk that the allowance is too small).
    Since bad texts among the best can only raise it, its lower end is taken, one standard
    error down.
    """
    levels = np.unique(trusted)
    p, u = (1 - np.searchsorted(np.sort(x), levels) / len(x) for x in (trusted, unlabelled))
    chance = sum(np.sqrt(np.log(4 / doubt) / (2 * len(x))) for x in (trusted, unlabelled))
    best = np.argmin((u + chance) / p)
    share = min(u[best] / p[best], 1)
    return float(np.clip(share - np.sqrt(share * (1 - share) / len(unlabelled)), 0.01, 0.99))


def fit_unknown_share(trusted: np.ndarray, unlabelled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`fit`, with the share of good texts estimated first."""
    if min(len(trusted), len(unlabelled)) < 2:
        return fit(trusted, unlabelled, 0.5)
    scores: tuple[list, list] = ([], [])
    for half in (0, 1):
        centre, scale, weights = fit(trusted[half::2], unlabelled[half::2], 0.5)
        for found, x in zip(scores, (trusted, unlabelled), strict=True):
            found.append(((x[1 - half::2] - centre) / scale).clip(-8, 8) @ weights[:-1] + weights[-1])
    return fit(trusted, unlabelled, good_share(*map(np.concatenate, scores)))


def _share(df: DataFrame, rows: int) -> Column:
    """True for about ``rows`` rows of ``df``, chosen by their id."""
    part = min(1.0, rows / max(1, df.count()))
    return F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(part * 1_000_000)


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> DataFrame:
    """``doc_id, score`` for every text of ``docs``; ``labels`` holds ``doc_id, quality``.

    Only texts labelled good (1) are used, as trusted ones; a label is never a feature.
    """
    positive = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id")
    # At most about sample_rows ids, so their size is bounded.
    trusted = F.broadcast(positive.where(_share(positive, sample_rows)).distinct().withColumn("trusted", F.lit(True)))
    picked = docs.select("doc_id", "text").join(trusted, "doc_id", "left").withColumn("free", _share(docs, sample_rows))
    rows = _with_features(picked.where("trusted OR free").withColumn("trusted", F.coalesce("trusted", F.lit(False))),
                          ["doc_id", "trusted", "free"], "doc_id long, trusted boolean, free boolean").toArrow().combine_chunks()
    order = np.argsort(np.asarray(rows["doc_id"].fill_null(-1)), kind="stable")
    features = np.asarray(rows["features"].combine_chunks().flatten()).reshape(-1, N_FEATURES)[order].astype(float)
    is_trusted, is_free = (np.asarray(rows[c])[order] for c in ("trusted", "free"))
    if not is_trusted.any() or not is_free.any():
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    centre, scale, weights = fit_unknown_share(features[is_trusted], features[is_free])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                x = ((text_features(data, offsets) - centre) / scale).clip(-8, 8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(x)), pa.array(_sigmoid(x @ weights[:-1] + weights[-1]))],
                    ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def quality_scores_query(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under ``root``. A third of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scores = quality_scores(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
