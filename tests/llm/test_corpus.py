"""Corpus operators against brute force, round trips and worked cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gzip
import io
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from pitchside.llm import (jobs, lines, linking, mixing, neardup, packing, perplexity, preferences, quality, sharding,
                           tokens, topk, warc)

DOCS = "doc_id long, text string, lang string, source string"
PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, f"s{i % 3}") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, empty, blank, repeated, very long and non-ASCII texts."""
    prose = " ".join(PROSE)
    return documents(spark, [None, "", " \n\t ", prose, prose, prose + " sixteen", "é ü  ß\n\n漢字 🙂 <|endoftext|>",
                             "word " * 30_000, "x" * 50_000, "a b"])


def test_word_statistics_match_a_plain_count():
    texts = ["a b c d e f a b c d e", "#x $y\n#x $y\n\n \n", "", "é ü ß", None, "one two"]
    found = perplexity.base_statistics(pa.array(texts))
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {j + k for j, w in enumerate(windows) if w in twice for k in range(5)}
        rows = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert found["n_words"][i] == len(words)
        assert found["word_chars"][i] == sum(map(len, words))
        assert found["n_symbols"][i] == len(re.findall(r"[#*$%&|<>]", text))
        assert found["n_dup_lines"][i] == len(rows) - len(set(rows))
        assert found["n_repeat_words"][i] == len(covered)


def test_model_probabilities_add_up(spark):
    docs = documents(spark, ["abcabcabd abca", "abd bca cab", None])
    model = perplexity.load_model(perplexity.kneser_ney(perplexity.count_grams(docs)))
    letters = np.array([ord(c) for c in "abcd "], np.uint64)
    for context in ("abc", "bca", "zzz"):
        head = np.uint64(sum(ord(c) << 16 * (2 - i) for i, c in enumerate(context)))
        total = np.exp(model.log_probabilities((head << np.uint64(16)) | letters)).sum()
        assert 0.6 < total <= 1 + 1e-6


def test_every_n_gram_of_a_large_corpus_has_an_estimate(spark):
    common, rare = (sum(ord(c) << 16 * i for i, c in enumerate(reversed(gram))) for gram in ("aaaa", "aaab"))
    counts = spark.createDataFrame([(common, 1 << 23), (rare, 1)], "gram long, n long")
    longest = perplexity.kneser_ney(counts).filter("k = 4 and not is_context").collect()
    assert {r.gram for r in longest} == {common, rare}
    assert sum(np.exp(r.value) for r in longest) == pytest.approx(1, abs=0.01)


def test_model_in_many_files_equals_one_file(spark, monkeypatch):
    docs = documents(spark, ["abcabcabd abca", "하나 둘 셋 하나 둘", "漢字漢字 abd"])
    estimates = perplexity.kneser_ney(perplexity.count_grams(docs))
    grams = perplexity.character_grams(pa.array(["abca 하나 둘 漢字漢 new text"]))[0]
    whole = perplexity.load_model(estimates)
    monkeypatch.setattr(perplexity, "FILE_ROWS", 3)
    parts = perplexity.load_model(estimates)
    assert len(parts.seen[4]) > len(whole.seen[4])
    assert parts.log_probabilities(grams) == pytest.approx(whole.log_probabilities(grams))
    opened = []
    read = perplexity._read_file
    monkeypatch.setattr(perplexity, "_read_file", lambda uri: opened.append(uri) or read(uri))
    parts.log_probabilities(perplexity.character_grams(pa.array(["abca"]))[0])
    assert len(opened) == 1


def test_rules_on_odd_rows(odd_documents):
    rows = {r.doc_id: r for r in perplexity.perplexity_rules(odd_documents).collect()}
    assert len(rows) == 10
    assert all(rows[i].base_failed and not rows[i].kept for i in (0, 1, 2, 7, 8, 9))
    assert not rows[3].base_failed


def test_texts_without_letters_are_rejected(spark):
    numbers = " ".join(str(i * i) for i in range(40))
    docs = documents(spark, [" ".join(PROSE), numbers, " ".join(PROSE), numbers + " x", "+ - = " * 2 + "1 2 3 4 5 6 7"])
    rows = {r.doc_id: r for r in perplexity.perplexity_rules(docs.withColumn("lang", F.lit("en"))).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert {i for i, r in rows.items() if r.kept} == {0, 2}


def test_token_ids_equal_the_tokenizer(odd_documents):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r.text or "" for r in odd_documents.collect() if len(r.text or "") < 40_000]
    texts += ["it's \r\n  two spaces \n", " lead", "a\n b\n\nc\t\td ", "tab\tend\t", "x  y", "1 2  3"]
    table = tokens.TokenTable(tokens.default_vocabulary())
    for _ in range(2):
        ids, bounds = table.encode(pa.array(texts))
        for i, text in enumerate(texts):
            expected = [*reference.encode(text, add_special_tokens=False).ids, tokens.END_OF_TEXT]
            assert ids[bounds[i]:bounds[i + 1]].tolist() == expected, text


def test_token_table_forgets_only_what_does_not_recur(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_TOKENS", 400)
    table = tokens.TokenTable(tokens.default_vocabulary())
    plain, encoded = table.encoding, []

    class Recorder:
        def encode(self, text, **options):
            encoded.append(text)
            return plain.encode(text, **options)

    table.encoding = Recorder()
    for i in range(40):
        # Made-up words, each found in one text only, around two that recur.
        text = " ".join(f"often again x{i}y{k}z" for k in range(20))
        ids, _ = table.encode(pa.array([text]))
        assert ids.tolist() == [*plain.encode(text), tokens.END_OF_TEXT]
        assert len(table.ids) < 1000
    assert encoded.count(" often") == encoded.count(" again") == 1


def test_packing_keeps_every_token_once(odd_documents):
    pieces = packing.pack_documents(odd_documents).toPandas()
    assert set(pieces.doc_id) == set(range(10))
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() == own.doc_tokens.iloc[0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() <= packing.WINDOW
    assert pieces[pieces.doc_id == 1].ids_crc32.tolist() == [zlib.crc32(np.array([1], "<u4").tobytes())]


@pytest.mark.parametrize("seed", range(3))
def test_packing_plan_uses_the_histogram_exactly(seed):
    draw = np.random.default_rng(seed)
    histogram = {int(c): int(n) for c, n in zip(draw.permutation(np.arange(1, 65))[:40], draw.integers(1, 900, 40),
                                                strict=True)}
    used = Counter()
    plan = packing.packing_plan(histogram, 64)
    for times, parts in plan:
        assert times > 0 and sum(c * n for c, n in parts.items()) <= 64
        used.update({c: times * n for c, n in parts.items()})
    assert used == histogram
    left = np.zeros(65, np.int64)
    left[list(histogram)] = list(histogram.values())
    greedy = sum(times for times, _ in packing.fill_greedily(left, 64))
    assert sum(times for times, _ in plan) <= 1.03 * greedy


def test_budget_under_a_weight_of_zero_goes_to_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 100), ("b", "z", 1000)], "d string, s string, tokens long")
    weights = {("a",): 1, ("b",): 1, ("a", "y"): 0}
    shares = {r.s: r.share for r in mixing.leaf_budgets(leaves, ["d", "s"], weights, 400, 1.0, 1.0).collect()}
    assert shares == pytest.approx({"x": 100, "z": 300})


def test_large_groups_never_share_a_shard_by_chance(spark):
    """With a single bundle, only groups that are scheduled one by one can be kept apart."""
    sizes = [("a", 500), ("b", 400), ("c", 300)] + [(None, 100)] * 3
    placed = sharding.balanced_shards(spark.createDataFrame(sizes, "g string, size long"), "g", "size", 4, bundles=8).collect()
    assert len(placed) == 6
    assert [len({r.g for r in placed if r.shard == shard}) for shard in range(4)] == [1, 1, 1, 1]


def test_archives_of_other_tools_are_read_as_they_are():
    # A made-up record as other tools write it: the older version, brackets, an address with escapes.
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
              b"WARC-Target-URI: http://a.example/x%2520y%0Az\r\nContent-Type: text/html\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    [found] = warc.read_records(io.BytesIO(record), {}, True)
    assert (found["target_uri"], found["date"], found["payload"]) == ("http://a.example/x%2520y%0Az", "2020-01-01T00:00:00Z", b"abc")
    again = warc.record_bytes({k: v for k, v in found.items() if k != "payload"}, b"abc")
    assert next(warc.read_records(io.BytesIO(again), {}, True)) == found


def test_budget_moves_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "d string, s string, tokens long")
    weights = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}
    shares = {r.s: r.share for r in mixing.leaf_budgets(leaves, ["d", "s"], weights, 400, 2.0, 1.0).collect()}
    assert shares == pytest.approx({"x": 20, "y": 180, "z": 200})


def test_mix_of_odd_rows(odd_documents):
    planned = mixing.plan_mix(odd_documents, mixing.form_language_source()).collect()
    assert len(planned) == 10 and all(0 <= r.copies <= 5 for r in planned)
    assert mixing.mix_documents(odd_documents, mixing.form_language_source()).columns == odd_documents.columns


def test_source_mix_reads_each_text_once(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.source_mix(spark, str(tmp_path))
    # The counts were stored, so the result does not run the tokenizer again.
    assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    planned = mixing.plan_mix(odd_documents, mixing.form_language_source(), weights=mixing.FORM_WEIGHTS)
    assert sorted(found.collect(), key=str) == sorted(planned.select(found.columns).collect(), key=str)


def test_line_shingles_are_the_distinct_windows_of_each_text():
    texts = ["abcdefgh" * 3, "short", None, "", "é漢字🙂" * 5, "abcdefghi"]
    for width in (1, 3, 8):
        hashes, owner = lines.character_shingles(pa.array(texts), width)
        windows = [(text[i:i + width], n) for n, text in enumerate(texts) if text for i in range(len(text) - width + 1)]
        assert owner.tolist() == [n for _, n in windows]
        pairs = set(zip(hashes.tolist(), [window for window, _ in windows]))
        assert len(pairs) == len(set(hashes.tolist())) == len({window for window, _ in windows})
    hashes, weight, owner = lines.shingle_sets(pa.array(texts))
    assert sorted(owner) == sorted(n for _, n in set(windows)) and set(weight) == {1}
    assert len(set(zip(hashes.tolist(), owner.tolist()))) == len(owner)


def test_shards_keep_equal_texts_together(odd_documents):
    rows = sharding.shard_documents(odd_documents, 3).toPandas()
    assert len(rows) == 10
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in rows.groupby("shard"))
    assert sharding.least_loaded({1: 5, 2: 4, 3: 3, 4: 3}, 2) == {1: 0, 2: 1, 3: 1, 4: 0}


def test_near_duplicates_on_odd_rows(spark, odd_documents):
    classes = {r.doc_id: r.class_id for r in neardup.near_duplicates(odd_documents).collect()}
    assert classes == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8, 9: 9}
    assert neardup.near_duplicates(odd_documents.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    grams = draw.integers(1, 2 ** 63, 300).astype(np.uint64)
    one, two = draw.integers(1, 9, 300), draw.integers(1, 9, 300)
    rows = neardup.bag_signatures(np.concatenate((grams, grams)), np.concatenate((one, two)),
                                  np.repeat([0, 1], 300), 2, size=4000)
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert (rows[0] == rows[1]).mean() == pytest.approx(expected, abs=0.04)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in linking.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("seed", range(6))
def test_blocks_join_the_same_components_as_all_pairs(seed):
    draw = np.random.default_rng(seed)
    bases = [draw.integers(0, 50, 12) for _ in range(6)]
    texts = [" ".join(map(str, np.where(draw.random(12) < 0.06, 99, bases[i]))) for i in draw.integers(0, 6, 60)]
    component = np.where(draw.random(60) < 0.5, 0, np.arange(60))
    for high in (0, 1):
        side = draw.integers(0, 2, 60) * high
        block = pd.DataFrame({"node": range(60), "component": component, "text": texts, "low": 0, "high": high, "side": side})
        found = linking.links_in_block(neardup.word_bags, 0.8)(block)
        pairs = [(a, b) for a in range(60) for b in range(a) if not high or side[a] != side[b]]
        left, right = (pa.array([texts[pair[end]] for pair in pairs]) for end in (0, 1))
        similar = linking.similar_texts(left, right, neardup.word_bags, 0.8)
        every = [pair for pair, good in zip(pairs, similar, strict=True) if good]

        def labels(links):
            group = component.copy()
            for a, b in links:
                group[group == group[a]] = group[b]
            return {frozenset(np.flatnonzero(group == g)) for g in group}
        assert set(found.itertuples(index=False, name=None)) <= {*every, *((b, a) for a, b in every)}
        assert labels(found.to_numpy()) == labels(every)


def test_one_of_similar_lines_stays(spark, odd_documents):
    line = "a sentence that is long enough to be compared by its characters, again and again in many documents"
    docs = documents(spark, [f"{line}\nown", f"other\n{line}.\n\n{line}", None, "", "own", "漢字漢字漢字漢字漢字"])
    rows = {r.doc_id: (r.text, r.lines_removed) for r in lines.dedupe_lines(docs).collect()}
    assert rows == {0: (f"{line}\nown", 0), 1: ("other\n", 2), 2: (None, 0), 3: ("", 0), 4: ("", 1),
                    5: ("漢字漢字漢字漢字漢字", 0)}
    assert lines.dedupe_lines(odd_documents).count() == 10


def test_top_matches_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(120, 6)).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (550, [float("nan")] * 6), (600, [0.0, None])]
    found = topk.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=10, block=16)
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for i in range(0, 120, 10):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(120), -scores)) if j != i][:5]
        expected |= {(i, r, int(j), int(scores[j])) for r, j in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_top_matches_skip_blocks_out_of_reach(spark, monkeypatch):
    """Three far groups of vectors, one of them equal copies: most block pairs never meet, no match is lost."""
    draw = np.random.default_rng(5)
    centres = np.array([[90.0, 0, 0, 0], [0, 90, 0, 0], [0, 0, 90, 0]])
    vectors = (centres[np.arange(600) % 3] + draw.normal(size=(600, 4)) * (np.arange(600) % 3 > 0)[:, None]).round(3)
    met = []
    reachable = topk.reachable_blocks

    def watched(queries, rows, pivots):
        pairs = reachable(queries, rows, pivots)
        met.append((pairs.count(), queries.select("query_block").distinct().count() * rows.select("row_block").distinct().count()))
        return pairs

    monkeypatch.setattr(topk, "reachable_blocks", watched)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {tuple(r) for r in topk.top_matches(table, every=10, block=10).collect()}
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for i in range(0, 600, 10):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(600), -scores)) if j != i][:5]
        expected |= {(i, r, int(j), int(scores[j])) for r, j in enumerate(best, 1)}
    assert found == expected
    pairs, possible = met[0]
    assert pairs < possible / 2


def test_archive_round_trip_and_pushdown(spark, tmp_path):
    same = "<p>" + "é" * 100
    pages = [(3, "u\r\nWARC-Type: x", same), (1, None, same), (2, "v", "short"), (4, "v", "short"), (5, "w", None), (1, "z", same)]
    path = str(tmp_path / "archive")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.archive_pages(table, path).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows if r.page_id != 1) == [
        (2, 5, "response", None), (3, 203, "revisit", 1), (4, 5, "response", None), (5, 0, "response", None)]
    assert sorted(r.record_type for r in rows if r.page_id == 1) == ["response", "revisit"]
    # Line ends in an address stay percent-encoded, as in any archive.
    assert {r.target_uri for r in rows} == {"u%0D%0AWARC-Type: x", None, "v", "w", "z"}
    revisits = spark.read.format("warc").option("payload", "false").load(path).filter("record_type = 'revisit'")
    assert revisits.count() == 2


@pytest.mark.parametrize("payloads", [True, False])
def test_packed_records_of_any_size(payloads):
    sizes = [(0, 0), (3, 10), (200_000, 5), (10, 300_000), (5000, 5000)]
    records = [warc.record_bytes({"record_type": "response" if i % 2 else "revisit", "target_uri": "u" * uri},
                                 bytes([65 + i]) * size) for i, (uri, size) in enumerate(sizes)]
    expected = [(uri, size if payloads else None) for i, (uri, size) in enumerate(sizes) if i % 2]
    own = b"".join(map(warc.pack_record, records))
    assert gzip.decompress(own) == b"".join(records)
    for stream, read in ((own, warc.read_packed), (b"".join(map(gzip.compress, records)), warc.read_packed),
                         (b"".join(records), warc.read_records)):
        found = list(read(io.BytesIO(stream), {"record_type": {"response"}}, payloads))
        assert [(len(r["target_uri"]), r["payload"] and len(r["payload"])) for r in found] == expected


def test_classifier_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.quality_scores(spark.read.parquet(f"{sf001}/documents.parquet"), labels)
    rows = scored.filter("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.93


def test_classifier_without_labels_rejects_nothing(odd_documents):
    assert {r.predicted for r in quality.score_quality(odd_documents, None).collect()} == {1}


def test_preferences_part_after_the_common_turns(spark):
    turns = "conv_id long, turn int, role string, text string"
    good = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello <|end|>"), (2, 0, None, None)], turns)
    bad = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (3, 0, "user", "x")], turns)
    rows = {r.conv_id: r for r in preferences.preference_records(good, bad).collect()}
    assert rows[1].prompt == "<|user|>\nhi<|end|>\n" and rows[1].usable
    assert [tuple(s) for s in rows[1].chosen] == [("<|assistant|>\n", False), ("hello < |end|><|end|>\n", True)]
    assert not rows[2].usable and not rows[3].usable
