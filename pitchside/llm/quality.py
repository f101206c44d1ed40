"""Quality classifier learnt from trusted positives and unlabelled text.

Positive-unlabelled learning: only good documents are trusted; the rest is a
mixture of good and bad text. A logistic model minimises the non-negative
unbiased risk of that setting, given the share of good documents in the
mixture (the class prior).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pitchside.llm.wordhash import SPACE, TextBlock, blocks, windows

# Byte classes whose shares of a text are features.
SYMBOLS = b"#*$%&|<>"
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:",
           b"!?", b"|", b"#*$%&", b"<>{}[]()=_/\\@~^+", b"\"'-", b"\n")
PAIR_BUCKETS = 256


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text; an empty or null text gives zeros.

    Shares of byte classes, word lengths, repetition of words, word windows
    and lines, and the square roots of the shares of hashed byte pairs.
    """
    block = TextBlock(texts)
    data, n = block.data, block.size
    size = np.maximum(np.diff(block.bounds), 1)
    columns = []
    for group in CLASSES:
        table = np.zeros(256, bool)
        table[list(group)] = True
        share = block.per_text(table[data]) / size
        columns += [share, np.sqrt(share)]
    words, owner = block.words()
    count = np.bincount(owner, minlength=n)
    some = np.maximum(count, 1)
    letters = block.per_text(~SPACE[data])
    columns += [letters / some / 20, np.log1p(count) / 10, count > 0]
    same = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    columns.append(np.bincount(owner[1:][same], minlength=n) / some)
    for width in (3, 5):
        grams, first = windows(words, owner, width)
        columns.append(_repeats(grams, owner[first], n) / some)
    starts, ends, line_owner = block.spans(data != 10)
    columns.append(_repeats(block.hashes(starts, ends), line_owner, n)
                   / np.maximum(np.bincount(line_owner, minlength=n), 1))
    owners = np.repeat(np.arange(n), np.diff(block.bounds))
    inside = owners[1:] == owners[:-1]
    pair = (data[:-1].astype(np.int64) * 31 + data[1:]) % PAIR_BUCKETS
    pairs = np.bincount(owners[:-1][inside] * PAIR_BUCKETS + pair[inside], minlength=n * PAIR_BUCKETS)
    shares = np.sqrt(pairs.reshape(n, PAIR_BUCKETS) / size[:, None])
    return np.column_stack([np.column_stack(columns), shares]).astype(np.float32)


def _repeats(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many values of each text equal an earlier one of the same text."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    again = (values[1:] == values[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:][again], minlength=n)


@dataclass
class QualityModel:
    """A linear model over standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = ((features - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 600, rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss and Adam steps.

    The risk is prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior *
    E_pos[loss(-)]). While the second part is negative, the model has begun
    to learn single unlabelled rows by heart, so the step undoes that part.
    """
    both = np.concatenate([positive, unlabelled]).astype(np.float64)
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    w = np.zeros(both.shape[1] + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    p, u = (np.column_stack([x, np.ones(len(x))]) for x in (p, u))
    for step in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        negative_part = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        up_p, up_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        of_negative = u.T @ up_u / len(u) - prior * (p.T @ up_p) / len(p)
        if negative_part >= 0:
            gradient = prior * (p.T @ (up_p - 1)) / len(p) + of_negative
        else:
            gradient = -of_negative
        gradient = gradient + decay * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all ids, and null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def _features_of(df: DataFrame, text: str) -> np.ndarray:
    """Features of a bounded sample of texts, on the driver."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(0)):
                rows = text_features(batch.column(0).slice(start, stop - start))
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["f"])

    rows = df.select(text).mapInArrow(extract, "f binary").collect()
    width = len(text_features(pa.array([""]))[0])
    return np.array([np.frombuffer(r["f"], np.float32) for r in sorted(rows)]).reshape(len(rows), width)


def _sample(ids: DataFrame, bound: int) -> DataFrame:
    """About ``bound`` of the ids, chosen by a hash, or all if there are no more."""
    total = ids.count()
    share = min(1.0, bound / max(total, 1))
    return ids.filter(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = 12_000) -> QualityModel | None:
    """Fit the classifier on documents outside the held-out third.

    Trusted positives are rows labelled 1. The unlabelled side is drawn from
    all documents, whatever their label. About ``sample`` rows of each are
    used. The class prior is the share of 1 among the labelled training rows.
    Without any positive there is nothing to learn and the result is None.
    """
    known = (labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    texts = documents.select("doc_id", "text").filter(~held_out(F.col("doc_id")))
    sides = []
    for ids in (known.filter("quality = 1").select("doc_id"), texts.select("doc_id").distinct()):
        # The sample is bounded, so its ids can go to every task.
        sides.append(_features_of(texts.join(F.broadcast(_sample(ids, sample)), "doc_id", "left_semi"), "text"))
    if not len(sides[0]) or not len(sides[1]):
        return None
    return fit_positive_unlabelled(*sides, min(prior, 0.99))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (score of 0.5 or more).

    Every row is scored over its whole text; null texts count as empty.
    Without a model every score is 0.5, so nothing is rejected. Earlier
    columns of those two names are replaced.
    """
    rest = documents.drop("score", "predicted")
    schema = StructType([*rest.schema.fields, StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            scores = [np.full(0, 0.5)]
            for start, stop in blocks(texts):
                part = texts.slice(start, stop - start)
                scores.append(model.score(text_features(part)) if model else np.full(len(part), 0.5))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores), pa.float64())],
                                             [*batch.schema.names, "score"])

    scored = rest.mapInArrow(score, schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` and score every document: ``doc_id, held_out, score, predicted``."""
    model = learn_quality(documents, labels)
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
