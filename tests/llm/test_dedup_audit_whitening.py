"""Exact duplicates, the filter audit and whitening against brute-force versions, on rows made up here."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from frameyard.llm.exact_dedup import group_equal_texts
from frameyard.llm import filter_audit
from frameyard.llm.filter_audit import audit_filters, failed_filters, text_ranges, words_of
from frameyard.llm.whitening import characteristic_polynomial, largest_roots, whiten

SCHEMA = "doc_id long, text string, source string, failed string, trie string"
SPACES = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["Ab", "cd", "ef$", "gh", "ij", "été", "漢字"] + [f"w{k}" for k in range(80)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 60, 90]))) for _ in range(120)]
    texts += [t.replace(" ", " \t\n", 1) for t in texts[:30]] + texts[20:60] + ["the same text"] * 400
    texts += [None, "", " ", " ", "a", "ab", "abc", "ab " * 200_000, "ab " * 200_000, "ab " * 199_999 + "ac "]
    out = [(i, t, [None, "", "x", "y"][i % 4], "clash", None) for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, texts[5], "x", None, None), (None, "only without an id", "y", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(6).persist()


def smaller(a, b):
    return a is not None and (b is None or a < b)


def test_equal_texts_keep_the_smallest_id(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(SPACES, " ", r[1] or "")].append(r[0])
    want = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        for k, i in enumerate(ids):
            want[i, ids[0], len(ids), k == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, group_equal_texts(docs).collect())) == want


def test_a_text_that_fills_several_ranges_is_one_group(spark):
    same = spark.range(30_000, numPartitions=4).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    got = group_equal_texts(same).where("group_size > 1")
    assert got.groupBy("keep_id", "group_size").agg(F.count("*"), F.count_if("kept"), F.min(F.when(F.col("kept"), F.col("doc_id")))).collect() == [(1, 20_000, 20_000, 1, 1)]


def brute_failures(rows):
    for i, text, *_ in rows:
        text = text or ""
        words = [w for w in re.split(SPACES, text) if w]
        checks = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search("[#$%&*|]", text))]
        yield sum(1 << k for k, c in enumerate([*checks, any((r[1] or "") == text and smaller(r[0], i) for r in rows)]) if c)


@pytest.mark.parametrize("trie_bytes", [1 << 24, 2000])
def test_filters_fail_the_right_documents(docs, rows, monkeypatch, trie_bytes):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", trie_bytes)
    want = Counter((r[0], r[2] or "", f) for r, f in zip(rows, brute_failures(rows)))
    assert Counter(map(tuple, failed_filters(docs).collect())) == want


def test_audit_equals_filters_applied_in_turn(spark, docs, rows):
    marks = {i: (i % 2, i % 3 % 2) for i in range(0, 400, 3)}
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    parts, want = defaultdict(list), set()
    for r, failed in zip(rows, brute_failures(rows)):
        parts[r[2] or ""].append((failed, *marks.get(r[0], (0, 0))))
    for part, own in parts.items():
        removals, steps = Counter(), []
        for order in itertools.permutations(range(5)):
            left = own
            for step, k in enumerate(order, 1):
                gone, left = [d for d in left if d[0] >> k & 1], [d for d in left if not d[0] >> k & 1]
                removals[k] += len(gone)
                fails = sum(d[0] >> k & 1 for d in own)
                steps.append((k, part, "".join("ABCDE"[i] for i in order), step, len(left), len(gone), fails - len(gone), sum(d[0] == 1 << k for d in own), sum(d[1] for d in gone), sum(d[2] for d in gone)))
        want |= {(*s[1:], removals[s[0]]) for s in steps}
    assert set(map(tuple, audit_filters(docs, labels).collect())) == want


def test_beginnings_cut_texts_that_start_alike(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 1000)
    bounds, deals = text_ranges(spark.range(2000).select(F.concat(F.lit("all texts start like this "), F.sha2(F.col("id").cast("string"), 256)).alias("text")))
    assert len(bounds) > 50 and bounds == sorted(set(bounds)) and len(deals) == len(bounds) + 1
    bounds, deals = text_ranges(spark.range(2000).select(F.lit("x" * 100).alias("text")))
    assert len(bounds) <= 1 and sum(deals) >= 200


def test_words_are_counted_across_slices():
    text = b"one two\tthree one  " * 50
    assert words_of(text, 7) == words_of(text) == (200, 3)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(3)


def test_whitened_vectors_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 6)) @ np.diag([9, 5, 3, 2, 1, 0.5]) @ rng.normal(size=(6, 6)) + 40
    odd = [(900, None, ""), (901, [1.0] * 5 + [None], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, ""), (904, [1.0], ""), (905, [], "")]
    got = whiten(vectors(spark, [(i, v.tolist(), "clash") for i, v in enumerate(x)] + odd), limit=4).toPandas().sort_values(["vec_id", "component"])
    steps = np.floor(64 * x)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    want = ((steps - steps.mean(0)) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    white = got.whitened.to_numpy().reshape(-1, 4)
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-9 and got.identity_error.max() < 1e-9
    assert np.allclose(got.explained[:4], values[::-1][:4] / values.sum(), rtol=1e-12)
    whole = steps.astype(int)
    assert got.deviation.tolist() == np.repeat(((300 * whole - whole.sum(0)) ** 2).sum(1), 4).tolist() and set(got.n) == {300}


def test_repeated_and_empty_components(spark):
    axes = [(k, [float(k == 0), float(k == 1), float(k == 2), 5.0], "") for k in (0, 1, 2)]
    got = whiten(vectors(spark, axes + [(k + 3, v, c) for k, v, c in axes])).toPandas()  # two equal variances, two of zero
    white = got.dropna().sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(-1, 2)
    assert len(got) == 24 and np.allclose(np.cov(white.T, bias=True), np.eye(2)) and got.identity_error.max() < 1e-9
    assert sorted(got[got.whitened.isna()].component.unique()) == [3, 4]


def test_large_entries_stay_exact(spark):
    rows = [(1, [1e12, 0.0], ""), (2, [-1e12, 1.0], ""), (3, [5.0, 2.0], "")]
    got = whiten(vectors(spark, rows)).toPandas()
    assert got.deviation.isna().any() and got.identity_error.max() < 1e-4 and np.isclose(got[got.component == 1].explained.iloc[0], 1.0)


def test_roots_of_an_exact_polynomial(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)
    poly = characteristic_polynomial(spark.range(1), matrix)
    assert poly == [-9, 15, -7, 1]  # (x - 1) (x - 3) ** 2
    assert [r / (1 << 64) for r in largest_roots(poly, 5)] == [3.0, 3.0, 1.0]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert not group_equal_texts(none).collect() and not audit_filters(none, labels).collect()
    assert not whiten(vectors(spark, [(1, None, "")])).collect() and not whiten(vectors(spark, [(1, [None], "")])).collect()
