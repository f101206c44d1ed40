"""Spelling variants against plain counts and all edits of every word. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from pitchside.llm import spelling

DOCS = "doc_id long, text string, word string"


def plain_words(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            if mark % 31 == 0:
                run = run[:mark % len(run)] + run[mark % len(run) + 1:]
            counts[run] += 1
    return {word: n for word, n in counts.items() if n > 1 and len(word) >= 7}


def one_edit(word, letters):
    shorter = {word[:i] + word[i + 1:] for i in range(len(word))}
    longer = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return shorter | longer | {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters} - {word}


def plain_variants(counts):
    letters, found = set("".join(counts)), {}
    for word, n in counts.items():
        near = sorted(one_edit(word, letters) & counts.keys(), key=lambda other: (-counts[other], other))
        form = near[0] if near and counts[near[0]] >= 10 * n else None
        found[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in found.values():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {word: tuple(row) for word, row in found.items()}


@pytest.fixture(scope="module")
def rows():
    """Words with few letters, so that many are one edit apart, at counts from 2 to 2,000, and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeé", k=rng.randint(6, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=[1.02 ** -i for i in range(300)], k=400)).replace("ae", "AE") for _ in range(60)]
    chain = ["stepone " * 2, "steptwo " * 2, "walking " * 2, "walkings " * 25, "walkingss " * 260, "walkingsss " * 2700]
    return [*enumerate([*texts, None, "", "É×÷ÿÀß×É É×÷ÿÀß×É", "漢字walking字 short", *chain])]


@pytest.mark.parametrize("crowd", [1, 20, 10_000])
def test_variants_equal_a_search_over_all_edits(spark, rows, monkeypatch, crowd):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (crowd,))
    docs = spark.createDataFrame([(i, text, "own column") for i, text in rows], DOCS).repartition(3)
    found = {row.word: tuple(row)[1:] for row in spelling.spelling_variants(docs).collect()}
    assert found == plain_variants(plain_words(rows))


def test_chains_lead_to_their_last_form(spark):
    # Ids are chosen so that no letter is left out.
    words = {"walking": 2, "walkings": 25, "walkingss": 260, "walkingsss": 2700}
    rows = [(next(i for i in range(99) if zlib.crc32(f"{i}:{word}".encode()) % 31), f"{word} " * n, "") for word, n in words.items()]
    found = {row.word: row.root for row in spelling.spelling_variants(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == dict.fromkeys(words, "walkingsss")


def test_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
