"""Quality rules: word statistics, then n-gram perplexity within a band per language.

The language model is a modified Kneser-Ney model over characters. Spark
counts the n-grams of the whole corpus and derives discounts, continuation
counts and back-off weights; tasks look n-grams up in sorted files, so the
model may be larger than the memory of one machine.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.session import checkpoint_root
from pitchside.llm.store import beside, keep
from pitchside.llm.wordhash import SPACE, TextBlock, blocks, mix, windows

ORDER = 4  # characters in the longest n-gram; each takes 16 of a long's 64 bits
FILE_ROWS = 1 << 18  # n-grams in one file of a stored model
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
# First bytes of letters: ASCII letters, and all characters beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(192, 256)]] = True


def base_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word and repetition counts of each text, one array entry per text."""
    block = TextBlock(texts)
    data, n = block.data, block.size
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    words, owner = block.words()
    starts, ends, line_owner = block.spans(data != 10)
    in_words = np.concatenate(([0], np.cumsum(~SPACE[data])))
    worded = in_words[ends] > in_words[starts]
    lines = mix(block.hashes(starts[worded], ends[worded]) + line_owner[worded].astype(np.uint64))
    later = np.ones(len(lines), bool)
    later[np.unique(lines, return_index=True)[1]] = False
    grams, at = windows(words, owner, WINDOW)
    _, which, count = np.unique(mix(grams + owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    marks = np.zeros(len(words) + 1, np.int64)
    twice = at[count[which] > 1]
    np.add.at(marks, twice, 1)
    np.add.at(marks, twice + WINDOW, -1)
    covered = np.cumsum(marks)[:-1] > 0
    return {"n_words": np.bincount(owner, minlength=n),
            "word_chars": block.per_text(~SPACE[data] & ((data & 0xC0) != 0x80)),
            "n_symbols": block.per_text(symbol[data]),
            "n_dup_lines": np.bincount(line_owner[worded][later], minlength=n),
            "n_repeat_words": np.bincount(owner[covered], minlength=n),
            "n_letters": block.per_text(LETTER[data])}


def character_grams(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``order`` characters as one integer, and the text it lies in."""
    texts = texts.cast(pa.large_string()).fill_null("")
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer(TextBlock(texts).data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    symbols = ((points ^ (points >> np.uint32(16)) * np.uint32(40503)) & np.uint32(0xFFFF)).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    count = max(len(symbols) - order + 1, 0)
    grams = np.zeros(count, np.uint64)
    for shift in range(order):
        grams = (grams << np.uint64(16)) | symbols[shift:shift + count]
    inside = owner[:count] == owner[order - 1:order - 1 + count]
    return grams[inside], owner[:count][inside]


def count_grams(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """Occurrences of every character n-gram in all texts: ``gram, n``.

    Tasks add up their own n-grams before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for start, stop in blocks(texts, 8 << 20):
                grams, n = np.unique(character_grams(texts.slice(start, stop - start), order)[0],
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])

    return (documents.select("text").mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


class ModelFile(NamedTuple):
    """A file of sorted n-grams, with its first and last one."""

    uri: str
    first: int
    last: int


@dataclass
class LanguageModel:
    """The files that hold the n-grams, sorted and without overlap.

    ``seen[k]`` holds n-grams of ``k`` characters and their log probability,
    ``backoff[k]`` their log weight as a context that lacks the next character.
    """

    seen: dict[int, list[ModelFile]]
    backoff: dict[int, list[ModelFile]]
    unknown: float

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each n-gram's last character after the ones before it."""
        which, grams = pd.factorize(grams)
        result = np.zeros(len(grams))
        left = np.arange(len(grams))
        for k in range(order, 0, -1):
            part = grams[left] if k == 4 else grams[left] & np.uint64((1 << 16 * k) - 1)
            value, found = _look_up(self.seen.get(k, []), part)
            result[left[found]] += value[found]
            left, part = left[~found], part[~found]
            if not len(left):
                return result[which]
            if k > 1:
                value, found = _look_up(self.backoff.get(k - 1, []), part >> np.uint64(16))
                result[left[found]] += value[found]
        result[left] += self.unknown
        return result[which]


@lru_cache(maxsize=64)
def _read_file(uri: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams of one file and their values; recent files stay in memory."""
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        table = pq.ParquetFile(file).read(["gram", "value"])
    return table["gram"].to_numpy(), table["value"].to_numpy()


def _look_up(files: list[ModelFile], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value of each n-gram and whether it was found; only files that may hold one are read."""
    value, found = np.zeros(len(keys)), np.zeros(len(keys), bool)
    rank = np.argsort(keys.view(np.int64))
    wanted = keys.view(np.int64)[rank]
    for file in files:
        start, stop = np.searchsorted(wanted, file.first), np.searchsorted(wanted, file.last, side="right")
        if start == stop:
            continue
        grams, values = _read_file(file.uri)
        at = np.searchsorted(grams, wanted[start:stop])
        value[rank[start:stop]], found[rank[start:stop]] = values[at], grams[at] == wanted[start:stop]
    return value, found


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Modified Kneser-Ney estimates of all orders: ``k, gram, is_context, value``.

    The longest n-grams use their counts, shorter ones the number of different
    characters seen before them. Discounts come from the counts of counts of
    each order. Every n-gram of the corpus gets an estimate. ``value`` is a log
    probability, or for a context the log weight of what it lacks.
    """
    level = counts.withColumnRenamed("n", "c")
    levels = [(order, level)]
    for k in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << 16 * k) - 1)
        level = level.groupBy(shorter.alias("gram")).agg(F.count("*").alias("c"))
        levels.append((k, level))
    below = None
    tables = []
    for k, level in reversed(levels):
        cut = _discount(level)
        rows = level.withColumns({"cut": cut, "context": F.shiftrightunsigned("gram", 16)})
        contexts = rows.groupBy("context").agg(F.sum("c").alias("total"), F.sum("cut").alias("free"))
        rows = rows.join(contexts, "context")
        own, weight = (F.col("c") - F.col("cut")) / F.col("total"), F.col("free") / F.col("total")
        if k == 1:
            rows = rows.withColumn("p", own + weight / (level.count() + 1))
        else:
            lower = below.select(F.col("gram").alias("short"), F.col("p").alias("short_p"))
            rows = (rows.withColumn("short", F.col("gram").bitwiseAND((1 << 16 * (k - 1)) - 1))
                    .join(lower, "short").withColumn("p", own + weight * F.col("short_p")))
        below = keep(rows.select("gram", "p"))
        tables += [below.select(F.lit(k).alias("k"), "gram", F.lit(False).alias("is_context"),
                                F.log("p").alias("value")),
                   contexts.select(F.lit(k - 1).alias("k"), F.col("context").alias("gram"),
                                   F.lit(True).alias("is_context"), F.log(weight).alias("value"))]
    return reduce(DataFrame.unionByName, tables)


def _discount(level: DataFrame) -> Column:
    """What modified Kneser-Ney takes off a count of 1, of 2, and of 3 or more."""
    n = level.agg(*[F.count(F.when(F.col("c") == i, 1)) for i in (1, 2, 3, 4)]).first()
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    cuts = [i - (i + 1) * y * n[i] / n[i - 1] if n[i - 1] else i / 2 for i in (1, 2, 3)]
    one, two, more = (min(max(cut, 0.05), i - 0.05) for i, cut in zip((1, 2, 3), cuts, strict=True))
    return F.when(F.col("c") == 1, one).when(F.col("c") == 2, two).otherwise(more)


def load_model(estimates: DataFrame) -> LanguageModel:
    """Store the estimates as sorted files in a new folder that all tasks can read."""
    spark = estimates.sparkSession
    folder = f"{checkpoint_root(spark)}/ngrams-{uuid.uuid4().hex}"
    keys = ["is_context", "k", "gram"]
    (estimates.withColumn("value", F.col("value").cast("float")).repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.partitionBy("is_context", "k").option("maxRecordsPerFile", FILE_ROWS).parquet(folder))
    stored = spark.read.schema("gram long, value float, is_context boolean, k int").parquet(folder)
    files = (stored.groupBy("is_context", "k", F.col("_metadata.file_path").alias("file"))
             .agg(F.count("*").alias("n"), F.min("gram").alias("first"), F.max("gram").alias("last")).collect())
    parts: dict[bool, dict[int, list[ModelFile]]] = {False: {}, True: {}}
    for row in files:
        parts[row.is_context].setdefault(row.k, []).append(ModelFile(row.file, row.first, row.last))
    if not parts[False]:
        return LanguageModel({}, {}, 0.0)
    del parts[True][0]
    characters = sum(row.n for row in files if row.k == 1 and not row.is_context)
    free = stored.filter("is_context and k = 0").first().value
    return LanguageModel(parts[False], parts[True], free - float(np.log(characters + 1)))


def measure(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Word statistics and log loss per letter of every whole text.

    The loss of all characters is shared out among letters only, so that
    symbols strung between words raise it. It is null for texts without
    letters or shorter than an n-gram.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(2)):
                part = batch.slice(start, stop - start)
                found = base_statistics(part.column(2))
                grams, owner = character_grams(part.column(2))
                total = np.bincount(owner, shared.value.log_probabilities(grams), minlength=len(part))
                usable = (found["n_letters"] > 0) & (np.bincount(owner, minlength=len(part)) > 0)
                loss = np.where(usable, -total / np.maximum(found["n_letters"], 1), np.nan)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *[pa.array(found[c].astype(np.int64)) for c in names],
                     pa.array(loss, from_pandas=True)], ["doc_id", "lang", *names, "loss"])

    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(each, f"doc_id {id_type}, lang string, " + ", ".join(f"{c} long" for c in names)
                           + ", loss double")


def perplexity_rules(documents: DataFrame, width: float = 0.2, spread: float = 3.5) -> DataFrame:
    """Decide for every document whether its text passes the quality rules.

    Returns ``doc_id``, the word statistics, ``base_failed``, ``kept`` and
    ``perplexity``. A text fails the base rules with fewer than 10 words or
    when over a fifth of its words lie in repeated 5-word windows. Otherwise
    its log perplexity per letter must lie within ``width`` of the median of
    its language, plus ``spread`` divided by the root of its letters, since
    short texts vary more. A text without any letter has no such value and fails,
    as one with very few letters does. Null texts count as empty and fail; a null language
    is a language of its own; repeated rows are each judged.
    """
    model = load_model(kneser_ney(keep(count_grams(documents))))
    measured = keep(measure(documents, model).withColumn("base_failed", (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    middle = (measured.filter(~F.col("base_failed")).groupBy("lang")
              .agg(F.percentile_approx("loss", 0.5, 10_000).alias("middle")))
    room = F.lit(width) + spread / F.sqrt(F.greatest(F.col("n_letters"), F.lit(1)))
    inside = F.coalesce(F.abs(F.col("loss") - F.col("middle")) <= room, F.lit(False))
    # One language may hold most texts: a small table of medians goes to every task, so the texts stay where they are.
    return (measured.join(beside(keep(middle)), "lang", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & inside).alias("kept"), F.exp("loss").alias("perplexity"),
                    F.exp("middle").alias("language_median")))
