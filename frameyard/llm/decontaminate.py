"""Find benchmark questions in a corpus, also with other numbers, names or units."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameyard.llm.common import mix
from frameyard.session import staged

#: Words of a template window, and how many of them must be words rather than placeholders. A window with fewer is matched word by word.
WINDOW, LITERALS = 8, 4
#: Capitalised words are names if they are at most this share of the words inside the text's sentences.
MAX_CAPITALS = 0.2
#: Up to so many benchmark windows are sent to the executors, 8 bytes each, to leave out windows that match none.
FILTERED = 4_000_000
#: Distinct words remembered by one Python worker.
MAX_WORDS = 250_000

NUMBER = re.compile(r"[+-]?[$€£¥]?\d[\d.,:/]*%?")
MEASURED = re.compile(r"[+-]?\d[\d.,]*[a-zµ°]{1,4}")
#: Number words and units that count as placeholders.
NUMBERS = frozenset("one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million".split())
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l litre litres liter liters gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees mph".split()
)

#: Units by their plural or other spelling, where both stand for one unit.
SINGULAR = {u: u[:-1] for u in UNITS if u[-1] == "s" and u[:-1] in UNITS} | {"inches": "inch", "feet": "foot", "litre": "liter", "litres": "liter", "liters": "liter"}
#: Words that open sentences without being names.
OPENERS = frozenset(
    "a an the this that these those there here i he she it we you they his her its our your their my what which who whom whose when where why how if in on at by for from of to "
    "with without after before during while as since until and or but so then than not no all any both each every some many most much is are was were do does did has have had can could "
    "will would should may might must let find calculate compute determine suppose given choose explain".split()
)

# A word's code: its hash, with what it is in the lowest bits. Placeholders have no hash.
CAPITAL, ENDS, NAME, NUMBER_KIND, UNIT_KIND, MEASURE_KIND = 1, 2, 4, 8, 16, 24
KINDS, MARKS = 24, 31


class Words(dict):
    """The code of every word met: a hash of the bare lower-case word, and whether it is a number, a unit, capitalised, or perhaps a name."""

    def __missing__(self, word: str) -> int:
        bare = word.strip("\"'`.,;:!?()[]{}<>*_“”‘’«»…-")
        low = bare.lower()
        data = low.encode()
        code = (zlib.crc32(data) << 31 ^ zlib.crc32(data, 0x5BD1E995) << 5) & 0x7FFFFFFFFFFFFFE0
        if NUMBER.fullmatch(bare) or low in NUMBERS:
            code |= NUMBER_KIND
        elif MEASURED.fullmatch(low):
            code |= MEASURE_KIND
        elif low in UNITS:
            code |= UNIT_KIND
        elif bare[:1].isupper():
            code |= CAPITAL if low in OPENERS else CAPITAL | NAME
        code |= ENDS if word[-1] in ".!?:…" or word[-2:-1] in (".", "!", "?") else 0
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = code
        return code


_words = Words()


def value(word: str) -> str:
    """What a placeholder stands for: the bare lower-case word, units in the singular."""
    bare = word.strip(".,;:!?()\"'").lower()
    return SINGULAR.get(bare, bare)


def template(texts: list[str | None]) -> tuple[list[list[str]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, their literal and template codes in a row, which of them may be names as well, and where each text begins.

    A capitalised word that does not open a sentence is a name, unless the text has many. One
    that opens a sentence may be either, and has the code of a plain word.
    """
    words = [t.split() if t else [] for t in texts]
    starts = np.cumsum([0, *map(len, words)])
    codes = np.fromiter((c for w in words for c in map(_words.__getitem__, w)), np.int64, starts[-1])
    opens = np.ones(len(codes) + 1, bool)
    opens[1:] = codes & ENDS > 0
    opens[starts] = True
    opens, kinds, literal = opens[:-1], codes & KINDS, codes & ~np.int64(MARKS)
    # Where capitals are common inside sentences, as those of German nouns or of titles, they do not tell names.
    capital = codes & CAPITAL > 0
    inside = lambda flags: np.diff(np.append(0, np.cumsum(flags & ~opens))[starts])
    tells = np.repeat(inside(capital) <= MAX_CAPITALS * inside(np.ones(len(codes), bool)), np.diff(starts))
    named = np.where(capital & ~opens & tells, NAME, literal)
    return words, literal, np.where(kinds > 0, kinds, named), (codes & NAME > 0) & opens & tells, starts


def windows(texts: list[str | None], wanted: tuple[set[tuple[int, bool]], np.ndarray | None] | None = None) -> Iterator[tuple]:
    """Row, position, hash, length, whether it is literal, placeholder values and doubts of each window.

    A window with words that may be names comes twice: with these as plain words, and as
    names. The doubts tell which placeholders are such words. Each window comes word by word as
    well; this literal one has no placeholders, so copies are found whatever counts as a name. A text shorter than a window has one window,
    the whole text.

    With `wanted`, the texts are searched: it holds the lengths and kinds of the windows to
    cut at every position, and their sorted hashes, or None for all.
    """
    words, literal, plain, maybe, starts = template(texts)
    sizes, n = np.diff(starts), len(plain)
    if not n:
        return
    row = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(n) - starts[row]
    left = sizes[row] - place
    shapes, keep = wanted or ({(k, exact) for k in {min(int(s), WINDOW) for s in sizes if s} for exact in (False, True)}, None)
    within = lambda flags, length: np.diff(np.concatenate([[0], np.cumsum(flags), np.full(length - 1, flags.sum())])[np.array([[0], [length]]) + np.arange(n)], axis=0)[0]
    for codes, names, exact in ((plain, np.zeros(n, bool), False), (np.where(maybe, NAME, plain), maybe, False), (literal, np.zeros(n, bool), True)):
        slots = codes & MARKS > 0
        padded, hashes = np.append(mix(codes.astype(np.uint64)), np.zeros(WINDOW, np.uint64)), np.zeros(n, np.uint64)
        for length in range(1, max((k for k, e in shapes if e == exact), default=0) + 1):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + padded[length - 1 : n + length - 1]
            if (length, exact) not in shapes or length < LITERALS:
                continue
            named = mix(hashes + np.uint64(2 * length + exact)).view(np.int64)
            good = left >= length
            if not wanted and length < WINDOW:
                good &= sizes[row] == length
            if not exact:
                good &= length - within(slots, length) >= LITERALS
            if names is maybe:
                good &= within(maybe, length) > 0
            if keep is not None:
                good &= keep[np.minimum(np.searchsorted(keep, named), len(keep) - 1)] == named if len(keep) else False
            for i in np.flatnonzero(good):
                r, p = int(row[i]), int(place[i])
                at = np.flatnonzero(slots[i : i + length])
                yield r, p, int(named[i]), length, exact, [value(words[r][p + k]) for k in at], names[i + at].tolist()


def template_windows(df: DataFrame, key: str, wanted: tuple[set[tuple[int, bool]], np.ndarray | None] | None = None) -> DataFrame:
    """`key` and the `windows` of `df.text`: at, hash, length, literal, slots and doubtful (whether a slot may be a plain word)."""
    shared = df.sparkSession.sparkContext.broadcast(wanted)
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.string()), pa.list_(pa.bool_()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                if found := list(windows(part.column(1).to_pylist(), shared.value)):
                    rows, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *map(pa.array, rest, kinds)], [key, "at", "hash", "length", "literal", "slots", "doubtful"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, "text").mapInArrow(cut, f"{key} {kind}, at long, hash long, length long, literal boolean, slots array<string>, doubtful array<boolean>")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item, one row for each such pair.

    Numbers, units and names become typed placeholders, and windows of eight
    template words are joined by hash. An alignment counts if its placeholders are
    filled consistently: each value of the item always stands for one value of the
    document; two values may become the same. A capitalised word that opens a sentence is
    matched both as a plain word and as a name. In texts with many capitals inside
    sentences, as in German, they are plain words. Number words, units and openers are
    known in English only. All windows are matched word by word as well. A document holds an item if at least
    `min_share` of the item's windows are found. Windows with fewer than four plain
    words, as in titles and rows of numbers, are found only word by word; an item
    is also held if `min_share` of its other windows are found. An item shorter than
    a window is looked for as a whole.

    Returns row_key (a hash of doc_id and text), doc_id, item_id, n_found, n_windows. Null
    and empty texts hold nothing; an item of fewer than four words can't
    be told from chance and is never found; repeated documents each hold what
    they hold; an empty benchmark is found nowhere.
    """
    items = staged(template_windows(benchmark, "item_id").distinct(), "benchmark-windows")
    shapes = {tuple(r) for r in items.select("length", "literal").distinct().collect()}
    items = items.drop("length").withColumnsRenamed({"at": "item_at", "slots": "item_slots", "doubtful": "item_doubtful"})
    known = items.select("hash").distinct()
    small = known.limit(FILTERED + 1).count() <= FILTERED
    keep = np.sort(known.toArrow()["hash"].to_numpy()) if small else None
    keyed = docs.select(F.struct(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id").alias("doc"), "text")
    found = template_windows(keyed, "doc", (shapes, keep)).drop("length", "literal").join(items, "hash")
    pairs = F.transform(
        F.arrays_zip("item_slots", "slots", "item_doubtful", "doubtful"),
        lambda p: F.struct(F.struct(p["item_slots"].alias("item"), p["slots"].alias("doc")).alias("values"), (p["item_doubtful"] | p["doubtful"]).alias("doubtful")),
    )
    aligned = found.groupBy("doc", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set(F.struct("item_at", "literal", pairs.alias("pairs"))).alias("windows"))
    aligned = aligned.withColumn("pairs", F.array_distinct(F.flatten("windows.pairs")))
    aligned = aligned.withColumns({"sure": F.array_distinct(F.filter("pairs", lambda p: ~p["doubtful"])["values"]), "all": F.array_distinct("pairs.values")})
    consistent = F.size(F.array_distinct("sure.item")) == F.size("sure")
    # A sentence opener that stands for several words is no name: only the windows that take it for one are left out.
    several = F.filter(F.array_distinct("all.item"), lambda v: F.size(F.filter("all", lambda p: p["item"] == v)) > 1)
    agreed = F.filter("windows", lambda w: ~F.exists(w["pairs"], lambda p: p["doubtful"] & F.array_contains("several", p["values"]["item"])))
    places = aligned.where(consistent).withColumn("several", several).select("doc", "item_id", F.explode(agreed).alias("window")).select("doc", "item_id", "window.item_at", "window.literal").distinct()
    # A position counts once, whether its template window, its literal one or both are found.
    tally = lambda own, all_: (F.count_distinct("item_at").alias(all_), F.count_distinct(F.when(~F.col("literal"), F.col("item_at"))).alias(own))
    covered = places.groupBy("doc", "item_id").agg(*tally("template_found", "all_found"))
    totals = items.groupBy("item_id").agg(*tally("templates", "all"))
    whole, by_template = F.col("all_found") >= min_share * F.col("all"), (F.col("template_found") > 0) & (F.col("template_found") >= min_share * F.col("templates"))
    held = covered.join(totals, covered.item_id.eqNullSafe(totals.item_id)).where(whole | by_template)
    n_found, n_windows = F.when(whole, F.col("all_found")).otherwise(F.col("template_found")), F.when(whole, F.col("all")).otherwise(F.col("templates"))
    return held.select("doc.row_key", "doc.doc_id", covered.item_id, n_found.alias("n_found"), n_windows.alias("n_windows"))
