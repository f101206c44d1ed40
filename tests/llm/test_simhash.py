"""Fingerprint groups against a plain search over all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from pitchside.llm import simhash

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(marks):
    """Smallest node of each component of values that differ in two bits at most."""
    component = {mark: mark for mark in marks}
    for a in marks:
        for b in marks:
            if (a ^ b).bit_count() <= 2 and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {mark: new if c == old else c for mark, c in component.items()}
    return component


@pytest.mark.parametrize("text", ["", " \n\x0b ", "One", "one TWO", "Éa b\x85c d e F g", "a b c a b c a b c",
                                  "漢字 🙂 x <|y|> z", "word " * 5000 + "end"])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_long_text_in_pieces_has_the_same_fingerprint(monkeypatch):
    text = " ".join(str(n * n) for n in range(3000)).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "pieces", lambda data, gap: re.findall(rb"[^ ]+ ?", data))
    assert simhash.fingerprint(text) == whole


def test_links_join_exactly_the_close_fingerprints(spark):
    """Random values, chains of changed bits, and one value with all its neighbours, which crowds its cells."""
    rng = random.Random(5)
    marks = {0, (1 << 64) - 1} | {rng.getrandbits(64) for _ in range(150)}
    for mark in rng.sample(sorted(marks), 40):
        for _ in range(4):
            mark ^= sum(1 << bit for bit in rng.sample(range(64), rng.choice((1, 2, 3))))
            marks.add(mark)
    centre = rng.getrandbits(64)
    marks |= {centre} | {centre ^ (1 << bit) for bit in range(64)} | {centre ^ (7 << bit) for bit in range(60)}
    signed = {mark - (1 << 64) if mark >> 63 else mark for mark in marks}
    links = simhash.close_pairs(spark.createDataFrame([(mark,) for mark in signed], "fingerprint long")).collect()
    assert all(((link.a ^ link.b) & (1 << 64) - 1).bit_count() <= 2 for link in links)
    want = plain_components([mark & (1 << 64) - 1 for mark in signed])
    found = {mark: mark for mark in want}
    for link in links:
        a, b = (found[value & (1 << 64) - 1] for value in link)
        found = {mark: min(a, b) if c in (a, b) else c for mark, c in found.items()}
    assert found == want


def test_documents_get_the_smallest_id_of_their_component(spark):
    texts = [(7, "same words here again"), (3, "Same words HERE again"), (9, None), (8, " "), (None, "same words here again"),
             (None, "nobody names this text"), (5, "alone with these few words"), (5, "alone with these few words")]
    docs = spark.createDataFrame([(i, text, "own column") for i, text in texts], DOCS)
    rows = simhash.fingerprint_groups(docs).collect()
    assert len(rows) == len(texts)
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in rows) == [
        (0, 0), (0, 3), (3, 3), (5, 5), (5, 5), (7, 3), (8, 8), (9, 8)]
    assert {row.fingerprint for row in rows if row.doc_id in (8, 9)} == {"0" * 16}


def test_empty_table_has_no_groups(spark):
    assert simhash.fingerprint_groups(spark.createDataFrame([], DOCS)).count() == 0
