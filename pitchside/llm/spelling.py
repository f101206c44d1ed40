"""Spelling variants: words one edit apart, joined by asymmetric chunks.

One edit changes one place of a word. If the longer word is cut into two
disjoint chunks, one of them survives in the other word, at the same place or
one further left. So the longer word offers its two chunks, the other its
positional grams of the same lengths, and words that share one are candidates.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.store import keep
from pitchside.llm.wordhash import pieces

SHORTEST = 7
DROP_ONE_IN = 31
RATIO = 10
CROWD = 64
# Texts are searched in Latin-1, where every letter that counts is one byte.
_LETTERS = b"a-z" + bytes((0xC0, ord("-"), 0xFF))
_RUN = re.compile(b"[%s]{%d,}" % (_LETTERS, SHORTEST))
_GAP = re.compile(b"[^%s]" % _LETTERS)
_LOWER = bytes.maketrans(bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1)))
_FLUSH = 500_000


def text_words(doc_id: object, text: str) -> Iterator[tuple[bytes, int]]:
    """Words of at least seven letters of one document, in Latin-1, and how often each occurs.

    Words are runs of letters from A to Z and from U+00C0 to U+00FF; only A to Z
    are lower-cased. If the CRC-32 of ``<doc_id>:<word>`` is divisible by 31,
    the letter at that number modulo the length is left out: repeatable
    misspellings to find again.
    """
    start = crc32(f"{doc_id}:".encode())
    for piece in pieces(text.encode("latin-1", "replace").translate(_LOWER), _GAP):
        for word, times in Counter(_RUN.findall(piece)).items():
            mark = crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
            if mark % DROP_ONE_IN == 0:
                word = word[:mark % len(word)] + word[mark % len(word) + 1:]
            if len(word) >= SHORTEST:
                yield word, times


def count_words(documents: DataFrame) -> DataFrame:
    """Words that occur at least twice in all documents, with their counts: ``word, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[bytes, int] = defaultdict(int)

        def table() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in found], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                for word, times in text_words(doc_id.as_py(), text.as_py()):
                    found[word] += times
                if len(found) > _FLUSH:
                    yield table()
                    found.clear()
        yield table()

    counted = documents.filter("text is not null").select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")


def _key(size: Column, start: Column, piece: Column) -> Column:
    """A place in words of a given length and the letters there."""
    return F.xxhash64(size, start, piece)


def chunk_keys(word: Column) -> Column:
    """The two chunks of a word: its first half and the rest."""
    size = F.char_length(word)
    half = F.floor(size / 2).cast("int")
    return F.array(_key(size, F.lit(0), F.substring(word, 1, half)), _key(size, half, F.substring(word, half + 1, size)))


def gram_keys(word: Column) -> Column:
    """The positional grams of a word that a word of its length, or one longer, can have as a chunk.

    A letter more in the other word's first half puts its second chunk one
    place further right than here. All other positional grams equal no chunk,
    so they are not written out.
    """
    keys = []
    for shift in (0, 1):
        size = F.char_length(word) + shift
        half = F.floor(size / 2).cast("int")
        keys += [_key(size, F.lit(0), F.substring(word, 1, half)),
                 _key(size, half, F.substring(word, half + 1 - shift, size))]
    return F.array(*keys)


def rest_keys(word: Column) -> Column:
    """The word itself and all that is left of it without one letter; words one edit apart share one of these."""
    size = F.char_length(word)
    rests = F.transform(F.sequence(F.lit(1), size),
                        lambda i: F.xxhash64(F.concat(F.substring(word, 1, i - 1), F.substring(word, i + 1, size))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), rests))


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """All pairs of words one edit apart, once each: ``a, n_a, b, n_b``.

    ``words`` has distinct words and their counts ``n``. A chunk that more than
    ``crowd`` words have is not looked up. Words that would meet there are
    joined on what is left of them without one letter: more keys per word, but
    the words that share one are few, as they differ in one or two letters.
    """
    def keyed(rows: DataFrame, keys: Column, name: str) -> DataFrame:
        return rows.select(F.explode(keys).alias("key"), F.col("word").alias(name), F.col("n").alias(f"n_{name}"))

    word = F.col("word")
    chunks, grams = keyed(words, chunk_keys(word), "b"), keyed(words, gram_keys(word), "a")
    crowded = keep(chunks.groupBy("key").count().filter(F.col("count") > crowd).select("key"))
    # A word has the grams of its own length as chunks, so its grams tell all crowds that it is in.
    busy = keep(grams.join(crowded, "key", "left_semi").select(F.col("a").alias("word"), F.col("n_a").alias("n")).distinct())
    rests = rest_keys(word)
    met = (chunks.join(crowded, "key", "left_anti").join(grams, "key")
           .union(keyed(busy, rests, "b").join(keyed(busy, rests, "a"), "key").select("key", "b", "n_b", "a", "n_a")))
    longer = F.char_length("b") - F.char_length("a")
    return (met.filter((longer == 1) | (longer == 0) & (F.col("a") < F.col("b")))
            .filter(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct())


def spelling_variants(documents: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Words of all documents with the frequent word each is likely a misspelling of.

    Returns ``word, form, root, n, n_near, form_n`` for every word of at least
    seven letters that occurs twice or more. ``n_near`` words are one edit
    away. ``form`` is the most frequent of them (ties: the first in code-point
    order) if it occurs at least ``ratio`` times as often, else null. ``root``
    is where forms lead in the end, the word itself if it has none. Null and
    empty texts have no words; a null id counts as the text ``None``; repeated
    rows count each time.
    """
    words = keep(count_words(documents))
    pairs = near_words(words)
    back = F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("other_n"))
    there = F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("other_n"))
    near = (pairs.select(F.inline(F.array(there, back))).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
            .select("word", "n_near", F.col("best.other").alias("other"), (-F.col("best.col1")).alias("other_n")))
    frequent = F.col("other_n") >= ratio * F.col("n")
    found = keep(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("other_n")).alias("form_n")))
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with every step, so the largest count bounds the steps; each pass doubles them.
    largest, reach = words.agg(F.max("n")).first()[0] or 0, 1
    while 2 * ratio ** (reach + 1) <= largest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = keep(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        reach *= 2
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
