"""Groups of similar lines and documents against a comparison of all pairs.

The texts are random words made up for these tests, each followed by a chain
of copies with one more change.
"""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitchside.llm import lines, linking, mixing, neardup

DOCS = "doc_id long, text string, lang string, source string"


def components(bags: dict, least: float = 0.8) -> dict:
    """A common mark for all keys whose bags are linked by a weighted Jaccard similarity of ``least``."""
    mark = {key: key for key in bags}
    for a, b in combinations(bags, 2):
        common, either = (bags[a] & bags[b]).total(), (bags[a] | bags[b]).total()
        if mark[a] != mark[b] and common and common >= least * either:
            old, new = mark[a], mark[b]
            mark = {key: new if value == old else value for key, value in mark.items()}
    return mark


def chains(rng: random.Random, count: int, words: int, change) -> list[str]:
    """Texts of random words, each with up to four copies that differ from the one before by one change."""
    texts = []
    for _ in range(count):
        text = " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(words))
        for _ in range(rng.randint(1, 5)):
            texts.append(text)
            text = change(text)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", range(3))
def test_lines_that_stay(spark, seed):
    rng = random.Random(seed)

    def change(line):
        at = rng.randrange(len(line))
        return line[:at] + rng.choice(["", "Z", "ZY"]) + line[at + 1:]

    found = chains(rng, 40, 28, change)
    found += rng.choices(found, k=20) + [" \t", "", "short"] * 3
    rng.shuffle(found)
    docs = {i: found[start:start + 4] for i, start in enumerate(range(0, len(found), 4))}
    bare = {line.strip() for rows in docs.values() for line in rows} - {""}
    mark = components({line: Counter({line[i:i + 8] for i in range(len(line) - 7)}) for line in bare})
    expected, seen = {}, set()
    for i, rows in docs.items():
        stay = []
        for line in rows:
            if not line.strip() or mark[line.strip()] not in seen:
                stay.append(line)
            if line.strip():
                seen.add(mark[line.strip()])
        expected[i] = "\n".join(stay)
    table = spark.createDataFrame([(i, "\n".join(rows), "en", "s") for i, rows in docs.items()], DOCS)
    assert {r.doc_id: r.text for r in lines.dedupe_lines(table).collect()} == expected


@pytest.mark.parametrize("bags", [lines.shingle_sets, neardup.word_bags])
def test_bags_in_parts_equal_those_of_all_texts(monkeypatch, bags):
    monkeypatch.setattr(linking, "PART_BYTES", 300)
    texts = pa.array([*chains(random.Random(5), 20, 28, lambda text: text + " more"), "", "short", "word " * 200])

    def as_set(found):
        return sorted(zip(*(column.tolist() for column in found), strict=True))

    assert as_set(linking.bags_in_parts(texts, bags)) == as_set(bags(texts))


@pytest.mark.parametrize("few", [0, 8, 1000])
def test_small_clusters_join_the_same_components(spark, monkeypatch, few):
    monkeypatch.setattr(linking, "FEW", few)
    rng = random.Random(few)
    texts = chains(rng, 25, 28, lambda line: line[:50] + "Z" + line[52:-3])
    texts = sorted(set(texts))
    mark = components({i: Counter({t[k:k + 8] for k in range(len(t) - 7)}) for i, t in enumerate(texts)})
    # One key for every ten texts: most candidates are not similar to the first text of their key.
    items = spark.createDataFrame([(i, [i % 5, 7 + i // 10]) for i in range(len(texts))], "node long, bands array<long>")
    table = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    found = linking.similar_groups(items, lambda wanted: table.join(wanted, "node"), lines.shingle_sets, 0.8)
    groups = {r.node: r.component for r in found.collect()}
    assert all(mark[i] == mark[c] for i, c in groups.items())
    assert len(set(groups.values())) == sum(n > 1 for n in Counter(mark.values()).values())


@pytest.mark.parametrize("seed", range(3))
def test_classes_of_documents(spark, seed):
    rng = random.Random(seed)

    def change(text):
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        return " ".join(words)

    texts = chains(rng, 40, 70, change)
    texts += rng.choices(texts, k=15) + ["again and again " * 30, "again and again " * 33, "again and again " * 60]
    bags = {}
    for i, text in enumerate(texts):
        words = text.split()
        bags[i] = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    mark = components(bags)
    smallest = {}
    for i in bags:
        smallest.setdefault(mark[i], i)
    sizes = Counter(mark.values())
    table = spark.createDataFrame([(i, text, "en", "s") for i, text in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.class_id, r.copies) for r in neardup.near_duplicates(table).collect()}
    assert found == {i: (smallest[mark[i]], sizes[mark[i]]) for i in bags}


def test_mix_counts_the_tokens_of_the_vocabulary(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "one two", "Größe und Maß, straße", "漢字 🙂\n\n x", "a b c " * 500]
    table = spark.createDataFrame([(i, text, "en", "s") for i, text in enumerate(texts)], DOCS)
    planned = mixing.plan_mix(table, mixing.form_language_source())
    assert {r.doc_id: r.tokens for r in planned.collect()} == {
        i: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)}
