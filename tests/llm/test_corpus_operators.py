"""Corpus operators against brute-force versions, on rows made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from frameyard.llm import jaccard, jobs, language, repeats
from frameyard.llm.common import search_sorted
from frameyard.llm.decontaminate import find_benchmark_items
from frameyard.llm.encoding import WordTable, whole_tokens
from frameyard.llm.jaccard import similarity_groups
from frameyard.llm.language import identify_languages, train
from frameyard.llm.line_dedup import remove_site_boilerplate
from frameyard.llm.mixing import capped_targets, mix_sources
from frameyard.llm.neighbours import search
from frameyard.llm.repeats import keyed, previous_factors, repeated_spans
from frameyard.llm.sharding import shard_by_size
from frameyard.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size string"
# Invented words; no real text.
SYLLABLES = {"xa": "ba de ki lo mu ra".split(), "xb": "sch ung tz ön ich pf".split(), "xc": "eau oi çue ré ont ill".split()}


def _sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [(_sentence(rng, lang, rng.randint(20, 120)), lang) for lang in ("xa", "xb", "xc") * 16]
    base = texts[0][0].split() + texts[3][0].split()
    for k in range(12):  # near copies, each with one word changed
        copy = list(base)
        copy[rng.randrange(len(copy))] = f"w{k}"
        texts.append((" ".join(copy), "xa"))
    texts += [(texts[1][0], "xb")] * 9 + [("", None), (None, None), (None, "xa"), ("12 34 !?", None), ("De", "xa"), ("ba de " * 3000, "xa")]
    out = [(i, t, lang, [None, "a", "b", "b", "b"][i % 5], 0, "clash", "clash") for i, (t, lang) in enumerate(texts)]
    return out + [out[5], (None, "ba ki lo", "xa", "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame([(1, docs.where("doc_id = 7").first().text), (2, None), (3, "too short")], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


def test_search_sorted_counts_bounds_at_or_below(spark):
    bounds = [-5, 0, 0, 7, 9]
    got = spark.range(-8, 12).select("id", search_sorted(bounds, F.col("id")).alias("n")).collect()
    assert all(r.n == sum(b <= r.id for b in bounds) for r in got)


def test_shards_have_equal_sizes_and_gapless_slots(docs, rows):
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    got = shard_by_size(docs.withColumn("weight", size), F.col("text"), F.col("doc_id"), F.col("weight"), 2).collect()
    assert len(got) == len(rows) and got[0].row == got[0]["size"]
    for s in (0, 1):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    loads = [sum(r.weight for r in got if r.shard == s) for s in (0, 1)]
    assert max(loads) - min(loads) <= 0.1 * sum(loads)


def test_a_key_heavier_than_a_shard_is_split(spark):
    same = spark.range(4000).withColumn("text", F.when(F.col("id") < 3000, "same").otherwise(F.col("id").cast("string")))
    got = shard_by_size(same, F.col("text"), F.col("id"), F.lit(10), 4).groupBy("shard").count().collect()
    assert len(got) == 4 and all(abs(r["count"] - 1000) < 50 for r in got)


def test_keys_beside_a_heavy_one_stay_whole(spark):
    mixed = spark.range(4000).withColumn("text", F.when(F.col("id") < 3000, "same").otherwise((F.col("id") % 100).cast("string")))
    got = shard_by_size(mixed, F.col("text"), F.col("id"), F.lit(10), 4, ranges_per_shard=1)
    assert {r.n for r in got.where("text <> 'same'").groupBy("text").agg(F.count_distinct("shard").alias("n")).collect()} == {1}


def test_similarity_groups_match_all_pairs(docs, rows):
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0d]+", (r[1] or "").lower())
        sets.append(set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set())
    root = list(range(len(rows)))
    for _ in rows:  # labels spread until nothing changes
        before = list(root)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    name = {k: min((rows[i][0] for i in range(len(rows)) if root[i] == k and rows[i][0] is not None), default=None) for k in set(root)}
    want = Counter((r[0], len(s), name[k] if s else r[0]) for r, s, k in zip(rows, sets, root))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in similarity_groups(docs).collect()) == want


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_an_index_key_however_frequent_their_words(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(4, 40), 100, 500, 2000]:
        for level in (0, 3, 9):  # words that occur often, so that pairs of tokens are indexed
            words = rng.integers(1, 1 << 62, n).astype(np.uint64)
            other = words.copy()
            other[: n - -(-2 * percent * n // (100 + percent))] += np.uint64(1)
            both = len(np.intersect1d(words, other))
            sizes = np.full(jaccard.SLOTS, 8 if level else 2, np.uint8)
            (_, a, one, _), (_, b, two, _) = (jaccard.signature(w, 1, sizes, 6, percent) for w in (words, other))
            assert a == b or 100 * both < percent * (2 * n - both) or len(np.intersect1d(one, two))


@pytest.mark.parametrize("busy", [20_000, 1])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_spans_match_all_substrings(docs, rows, monkeypatch, busy, keep_first):
    monkeypatch.setattr("frameyard.llm.repeats.BUSY", busy)
    length, texts = 80, {}
    for i, t, *_ in rows:
        if t and len(t.encode()) >= 80:
            texts.setdefault(t, []).append(float("inf") if i is None else i)
    order = sorted(texts, key=lambda t: min(texts[t]))
    places = Counter(t.encode()[k : k + length] for t in order for k in range(len(t.encode()) - length + 1))
    seen, want = set(), {}
    for t in order:
        data, cover = t.encode(), np.zeros(len(t.encode()), bool)
        for k in range(len(data) - length + 1):
            piece = data[k : k + length]
            if piece in seen if keep_first else places[piece] > 1 or len(texts[t]) > 1:
                cover[k : k + length] = True
            seen.add(piece)
        if cover.any():
            want[t] = bytes(np.frombuffer(data, np.uint8)[~cover])
    named = keyed(docs).select("text_key", "n_bytes", "text").distinct()
    got = {r.text: bytes(r.kept) for r in repeated_spans(docs, length, keep_first).join(named, ["text_key", "n_bytes"]).collect()}
    assert got == want


def test_a_common_passage_in_differing_surroundings_does_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUSY", 20)
    together, compare = [], repeats.repeats
    monkeypatch.setattr(repeats, "repeats", lambda found, *rest: together.extend(r["count"] for r in found.groupBy("part").count().collect()) or compare(found, *rest))
    rng = random.Random(6)
    passage, around = _sentence(rng, "xa", 100), [(_sentence(rng, "xa", 60), _sentence(rng, "xa", 60)) for _ in range(200)]
    docs = spark.createDataFrame([(i, f"{a}|{passage}|{b}") for i, (a, b) in enumerate(around)], "doc_id long, text string")
    got = repeats.repeated_spans(docs, 100, keep_first=False).collect()
    texts = [f"{a}|{passage}|{b}" for a, b in around]
    places = Counter(t[k : k + 100] for t in texts for k in range(len(t) - 99))
    again = [{j for k in range(len(t) - 99) if places[t[k : k + 100]] > 1 for j in range(k, k + 100)} for t in texts]
    assert sorted(bytes(r.kept).decode() for r in got) == sorted("".join(c for j, c in enumerate(t) if j not in own) for t, own in zip(texts, again))
    assert max(together, default=0) <= 20


def test_languages_are_told_apart_on_held_out_texts(docs):
    model = train(docs, F.col("doc_id") % 3 != 0)
    got = identify_languages(docs, model).where("doc_id % 3 = 0 and lang is not null and text is not null").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got) and got[0].row == "clash"
    assert {r.lang_pred for r in identify_languages(docs, model).where("text is null or text in ('', '12 34 !?')").collect()} == {"und"}


def test_targets_stop_at_the_cap_and_share_the_rest():
    assert capped_targets([10, 100, 100], [1, 1, 1], 210) == [30, 90, 90]
    assert sum(capped_targets([1, 5, 50, 500], [4, 3, 2, 1], 556)) == pytest.approx(556)


def test_source_mix_comes_near_its_targets(spark, folder):
    got = jobs.source_mix(spark, folder).collect()
    for s in (None, "a", "b"):
        own = [r for r in got if r.source == s]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert all(r.taken <= 3 * r.size for r in got)
    assert sorted(map(repr, got)) == sorted(map(repr, jobs.source_mix(spark, folder).collect()))


def test_small_sources_meet_their_targets_in_a_large_mix(spark):
    small = {"a": (300, 900), "b": (7, 14), "c": (1000, 500), "d": (5_000_000, 700)}
    rows = [(s, 0, n) for s, (n, _) in small.items()] + [("e", i, 5_000_000) for i in range(1000)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, words long").withColumn("text", F.col("source"))
    wanted = {**{s: t for s, (_, t) in small.items()}, "e": 5_000_000_000}
    got = mix_sources(docs, F.col("words"), lambda names, sizes: ([wanted[s] for s in names], sum(wanted.values()))).groupBy("source").agg(F.sum("taken").alias("taken")).collect()
    assert {r.source: r.taken for r in got} == pytest.approx(wanted, rel=0.002)


def test_words_encode_as_the_library_does():
    text = jobs.tokenizer()
    library, rng = Tokenizer.from_str(text), random.Random(2)
    table = WordTable(text, list, {w: [i] for w, i in whole_tokens(text).items()})
    texts = ["".join(rng.choices(" \n\tabÉß.,!'s1٣  漢ٱ\x1c\x85", k=rng.randrange(1, 40))) for _ in range(3000)]
    for t in [*texts, "a<|endoftext|>b c", "don't stop.\nGo", "Thé ond."]:
        assert [i for ids in table.values_of(t) for i in ids] == library.encode(t, add_special_tokens=False).ids


def test_token_files_round_trip(spark, folder, rows):
    library = Tokenizer.from_str(jobs.tokenizer())
    ids = [(r[0], [*library.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows]
    got = sorted(jobs.token_archive(spark, folder).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id for r in got][1:] == sorted(r[0] for r in rows if r[0] is not None)
    assert Counter((r.doc_id, r.n_tokens + 1) for r in jobs.token_counts(spark, folder).collect()) == Counter((i, len(x)) for i, x in ids)


def test_neighbours_are_found_and_exact(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(600, 8)), np.ones((30, 8))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [None] * 8)]
    got = search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5, centroids=8).collect()
    hits = 0
    for q in range(0, 630, 50):
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(630), far)) if i != q][:5]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - far[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 5 * 13 and all(r.query_id < 630 for r in got)


def test_a_first_vector_of_odd_length_does_not_hide_the_others(spark):
    rows = [(0, [1.0, 2.0])] + [(i, [float(i), 1.0, 0.0]) for i in range(1, 30)]
    got = search(spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1), F.col("vec_id") == 5, k=2, centroids=2).collect()
    assert sorted(r.vec_id for r in got) == [4, 6]


def test_benchmark_questions_are_found_with_other_numbers(spark):
    # Questions made up for the test.
    item = "On monday the baker Tom sold 12 loaves for 3 dollars each and later 12 rolls for free, how much money did the baker earn?"
    same = item.replace("12", "47").replace("Tom", "Ann").replace("3 dollars", "5 dollars")
    mixed = same.replace("47 rolls", "48 rolls")
    docs = spark.createDataFrame([(1, f"Some words before it. {same} And more words after."), (2, mixed), (3, "Nothing of the kind is asked in this text, which is clean."), (4, None), (5, "")], "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 9)]


def _holders(spark, item, *texts):
    """Which of the `texts` hold the `item`."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted(r.doc_id for r in find_benchmark_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect())


def test_names_that_open_sentences_may_change(spark):
    # Questions made up for the test.
    item = "Tom has 3 red apples in a bag. Tom eats 2 of them. How many are left?"
    same = "Ann has 7 red apples in a bag. Ann eats 5 of them. How many are left?"
    other = "Ann has 7 red apples in a bag. Ben eats 5 of the green pears that Ann left on the table."
    assert _holders(spark, item, item, same, f"Some words before it. {same} And more.", f"I ask: if {item}", other) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "item",
    ["What is the capital of France?", "WHICH OF THESE LARGE RIVERS FLOWS THROUGH THE OLD TOWN OF BASEL?", "The Long Road From The Green Hills To The Sea", "Add 3 4 5 6 7 8 9 10 and 11 12 13", "WHAT IS 3 PLUS 4?"],
)
def test_short_and_capitalised_questions_are_found_inside_a_page(spark, item):
    # Questions made up for the test.
    page = "A page of other words that ask for nothing stands here. {} And it goes on for some words more."
    assert _holders(spark, item, item, page.format(item), page.format("Berlin is the capital of Germany."), page.format("")) == [0, 1]


def test_two_values_of_a_question_may_become_one(spark):
    # Questions made up for the test.
    fruit = "the girl has {} apples and {} pears in her basket, how many pieces of fruit does she have?"
    walk = "the boy walks 1 {} to school and then 3 {} to the lake, how far does he walk in all?"
    assert _holders(spark, fruit.format(5, 3), fruit.format(4, 4)) == [0]
    assert _holders(spark, walk.format("mile", "miles"), walk.format("km", "km")) == [0]
    assert _holders(spark, walk.format("km", "km"), walk.format("mile", "miles"), walk.format("mile", "yards")) == [0]


def test_site_boilerplate_goes_and_page_text_stays(spark):
    page = lambda i, host: (i, f"https://{host}/{i}", f"<nav><a>Home</a></nav><script>x<p>y</script><p>Own {host} line {i}</p><div>Footer of {host}</div>")
    pages = [page(i, "a.example") for i in range(8)] + [page(8, "b.example"), (9, None, "<p>Home</p>"), (10, "no url", None)]
    got = {r.page_id: r for r in remove_site_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0].text == "Own a.example line 0" and got[0].n_removed == 2
    assert got[8].n_removed == 0 and got[9].text == "Home" and (got[10].text, got[10].n_lines) == ("", 0) and len(got) == 11


def test_pipeline_keeps_one_of_each_group_and_writes_the_rest(spark, folder, docs, rows):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 7 not in ids and len(ids & set(range(48, 60))) <= 1 and {2, 4, 5, 6, 8} <= ids
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == ids


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert similarity_groups(none).isEmpty() and repeated_spans(none, 80).isEmpty()
    assert identify_languages(none, train(none, F.lit(True))).isEmpty()
    assert shard_by_size(none, F.col("text"), F.col("doc_id"), F.lit(1)).isEmpty()
    assert search(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).isEmpty()


def test_empty_corpus_jobs(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.source_mix(spark, str(tmp_path)).isEmpty() and jobs.token_archive(spark, str(tmp_path)).isEmpty()


def test_kept_text_digest_is_that_of_the_rest(spark, folder):
    got = jobs.repeated_passages(spark, folder).where("n_bytes = 0").collect()
    assert {r.kept_sha256 for r in got} == {hashlib.sha256(b"").hexdigest()}


def test_keys_of_a_text_do_not_grow_with_the_corpus(spark):
    rng = random.Random(9)
    words = [_sentence(rng, "xa", 1) for _ in range(400)]
    texts = [(i, " ".join(rng.choices(words, k=120))) for i in range(2400)]
    per_text = []
    for n in (300, 2400):
        part = spark.createDataFrame(texts[:n], "doc_id long, text string")
        per_text.append(jaccard.marked(part, jaccard.word_counts(part), 3, 90).where("doc_id < 300").agg(F.avg(F.size("keys"))).first()[0])
    assert 0 < per_text[1] <= 1.1 * per_text[0]


def test_line_shares_equal_a_count_of_every_line(spark):
    rng = random.Random(3)
    hosts = ["my_shop.example", "a.example", "b.example", "[::1]"]
    urls = {"my_shop.example": "https://my_shop.example/{}", "a.example": "HTTP://user@A.example:80/x|y {}", "b.example": "https://b.example?q={} z", "[::1]": "http://[::1]:8080/{}"}
    lines = [f"line {k}" for k in range(12)]
    pages = [(i, h := rng.choice(hosts[: 2 + (i < 60)] + hosts[3:] * (i < 2)), rng.sample(lines, rng.randrange(6))) for i in range(80)]
    total, found = Counter(h for _, h, _ in pages), Counter((h, x) for _, h, own in pages for x in own)
    want = {i: "\n".join(x for x in own if found[h, x] < 2 or found[h, x] <= 0.3 * total[h]) for i, h, own in pages}
    rows = [(i, urls[h].format(i), "".join(f"<p>{x}</p>" for x in own)) for i, h, own in pages]
    got = remove_site_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string"), max_ratio=0.3).collect()
    assert {r.page_id: r.text for r in got} == want and {r.host for r in got} == set(total)


def test_long_texts_that_share_a_passage_are_no_near_copies(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(3000)]
    base = rng.choices(words, k=6000)
    near = base[:5900] + rng.choices(words, k=100)
    others = [rng.choices(words, k=6000 + i) + base[:60] for i in range(12)]  # these share a passage only
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([base, near, *others])], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in similarity_groups(docs).collect()}
    assert groups == {0: 0, 1: 0, **{i: i for i in range(2, 14)}}


@pytest.mark.parametrize("every", [True, False])
def test_sets_of_very_different_size_are_not_compared(spark, every):
    rng = np.random.default_rng(5)
    sets = [rng.integers(1, 1 << 62, n).astype(np.uint64) for n in (900, 9000)]
    sets.append(np.concatenate([sets[1][:-100], sets[0][:100]]))  # near the long set only
    rows = [(1, 0, i, i, len(tokens), jaccard.parities(tokens, jaccard.BITS).tobytes()) for i, tokens in enumerate(sets)]
    members = spark.createDataFrame(rows, "key long, block long, node long, root long, n long, sketch binary")
    assert [tuple(r) for r in jaccard.candidates(members, 80, every).collect()] == [(1, 2)]


def test_token_files_are_read_by_several_tasks(spark, folder):
    docs = jobs.table(spark, folder, "documents")
    files = [write_token_files(docs.where(F.col("doc_id") % 4 == k), jobs.tokenizer(), end_id=2) for k in range(4)]
    parts = files[0].union(files[1]).union(files[2]).union(files[3])
    assert parts.count() == 4
    assert read_token_files(parts).select(F.spark_partition_id()).distinct().count() > 1


def test_capitalised_nouns_are_not_names(spark):
    # Sentences made up for the test.
    item = "Der Hund läuft am Abend mit dem Ball durch den Garten und sucht dann das Haus."
    other = "Der Mann läuft am Abend mit dem Kind durch den Wald und sucht dann das Auto."
    assert _holders(spark, item, item, other, f"Davor steht etwas. {item} Danach auch.") == [0, 2]


def test_slices_of_long_texts_have_the_same_margins(docs, rows):
    model = train(docs, F.lit(True))
    data = [(r[1] or "").encode() for r in rows]
    block, offsets = np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])
    def grams(most):
        counts = [Counter() for _ in data]
        for first, starts, own in language.features(block, offsets, most):
            for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(own)])):
                counts[first + k].update(own[a:b].tolist())
        return counts
    assert grams(7) == grams(1 << 18) and all(sum(c.values()) == len(d) + 2 for c, d in zip(grams(100)[:-1], data))
    assert np.isfinite(model.margins(block, offsets)).all()


@pytest.mark.parametrize("text", ["", "a", "aaaaaaa", "abcabcabxabcab", "mississippi", "zyxwvu"])
def test_longest_previous_factors_equal_brute_force(text):
    shared = lambda i, j: len(os.path.commonprefix([text[i:], text[j:]]))
    order = sorted(range(len(text)), key=lambda i: text[i:])
    common = [0, *(shared(i, j) for i, j in zip(order, order[1:]))][: len(order)]
    wanted = [max((shared(i, j) for j in range(i)), default=0) for i in order]
    assert previous_factors(np.array(order, int), np.array(common, int)).tolist() == wanted
