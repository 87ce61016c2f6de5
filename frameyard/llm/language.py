"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frameyard.llm.common import text_blocks

#: Three bytes of text hash to one of this many features.
FEATURES = 1 << 16
UNKNOWN = "und"
#: Bytes as they count: lower-case letters and parts of longer characters stay, the rest is a space.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each language, far apart from each other.

    Up to seven languages get every way to split them in two; more get random
    splits, the best of some hundred draws.
    """
    if languages <= 7:
        splits = [[1 if (i >> k) & 1 else -1 for k in range(languages)] for i in range(1, 1 << (languages - 1))]
        return np.array(splits, np.int8).reshape(-1, languages).T
    draw, bits = np.random.default_rng(seed), int(10 * np.log2(languages)) + 1
    tries = [np.where(draw.random((languages, bits)) < 0.5, -1, 1).astype(np.int8) for _ in range(200)]
    apart = lambda code: ((bits - (c := code.astype(int)) @ c.T) // 2 + bits * np.eye(languages, dtype=int)).min()
    tries = [t for t in tries if (abs(t.sum(0)) < languages).all()] or tries
    return max(tries, key=apart)


def features(data: np.ndarray, offsets: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The n-gram features of a block of texts, each text between spaces, in slices of at most `most`, so that long texts need little memory.

    Yields the first text of the slice, where each of its texts begins, and the features.
    """
    spaced = np.insert(np.append(FOLD[data], [32, 32]).astype(np.uint8), np.repeat(offsets[:-1], 2), 32)
    starts = offsets[:-1] + 2 * np.arange(len(offsets) - 1)
    for at in range(0, len(spaced) - 2, most):
        own = spaced[at : at + most + 2].astype(np.uint32)
        grams = (own[:-2] << np.uint32(16)) | (own[1:-1] << np.uint32(8)) | own[2:]
        first = int(np.searchsorted(starts, at, "right")) - 1
        inside = starts[first : np.searchsorted(starts, at + len(grams))]
        yield first, np.maximum(inside - at, 0), ((grams * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """Weights of one binary classifier per bit of the code."""

    languages: list[str]
    code: np.ndarray  # language x bit, +1 or -1
    weights: np.ndarray  # feature x bit
    trust: np.ndarray  # language x bit: how well the bit is predicted for texts of the language

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each classifier's evidence for each text of a block; it grows with the root of the length."""
        sums, sizes = np.zeros((len(offsets) - 1, self.weights.shape[1])), np.zeros(len(offsets) - 1)
        for first, starts, grams in features(data, offsets):
            own = slice(first, first + len(starts))
            sums[own] += np.add.reduceat(self.weights[grams], starts, axis=0)
            sizes[own] += np.diff(np.append(starts, len(grams)))
        return sums / np.sqrt(sizes)[:, None]

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the language with the least weighted loss, its share of belief, and its lead over the next."""
        loss = np.stack([(np.logaddexp(0, -margins * c) * t).sum(1) / max(t.sum(), 1e-9) for c, t in zip(self.code, self.trust)], 1)
        belief = np.exp(loss.min(1, keepdims=True) - loss)
        belief /= belief.sum(1, keepdims=True)
        ranked = np.sort(belief, axis=1)
        return belief.argmax(1), ranked[:, -1], ranked[:, -1] - (ranked[:, -2] if belief.shape[1] > 1 else 0)


def train(docs: DataFrame, labelled: Column, per_language: int = 2000) -> LanguageModel:
    """Fit the classifiers on about `per_language` labelled rows of each language, chosen by a hash of doc_id.

    Rows with a null text or lang teach nothing. The n-grams are counted on the
    executors; the driver gets one count for each language and feature. A third of
    the sample is kept apart to measure how far each bit can be trusted.
    """
    spark = docs.sparkSession
    known = docs.where(labelled & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.int8), np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    code = codewords(len(languages))
    shares = spark.createDataFrame([(s, i, per_language / sizes[s]) for i, s in enumerate(languages)], "lang string, language int, share double")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").where(chance < F.col("share"))
    held = F.pmod(F.xxhash64("doc_id", F.lit("trust")), F.lit(3)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).to_numpy()
            for first, end, data, offsets in text_blocks(batch.column(0)):
                for text, starts, grams in features(data, offsets):
                    languages = own[first + text : first + text + len(starts)].astype(np.int64)
                    cells = np.repeat(languages, np.diff(np.append(starts, len(grams)))) * FEATURES + grams
                    cells, found = np.unique(cells, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(found)], ["cell", "found"])

    counted = sample.where(~held).select("text", "language").mapInArrow(count, "cell long, found long").groupBy("cell").agg(F.sum("found").alias("found")).toArrow()
    counts = np.zeros(len(languages) * FEATURES)
    counts[counted["cell"].to_numpy()] = counted["found"].to_numpy()
    rates = counts.reshape(len(languages), FEATURES) + 0.1
    rates /= rates.sum(1, keepdims=True)
    sides = [np.log(np.stack([rates[code[:, b] == side].mean(0) for b in range(code.shape[1])], 1)) if code.shape[1] else np.zeros((FEATURES, 0)) for side in (1, -1)]
    model = LanguageModel(languages, code, (sides[0] - sides[1]).astype(np.float32), np.ones(code.shape))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).to_numpy()
            for first, end, data, offsets in text_blocks(batch.column(0)):
                right = model.margins(data, offsets) * model.code[own[first:end]] > 0
                rows, bits = np.indices(right.shape)
                yield pa.RecordBatch.from_arrays([pa.array(own[first:end][rows.ravel()]), pa.array(bits.ravel().astype(np.int32)), pa.array(right.ravel().astype(np.float64))], ["language", "bit", "is_right"])

    if code.shape[1]:
        for r in sample.where(held).select("text", "language").mapInArrow(judge, "language int, bit int, is_right double").groupBy("language", "bit").agg(F.avg("is_right").alias("share")).collect():
            model.trust[r.language, r.bit] = max(r.share, 0.01)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, min_lead: float = 0.05) -> DataFrame:
    """Add lang_pred, score and is_ambiguous to every row of `docs`, from the text alone.

    Each classifier predicts a bit from the whole text; the language with the
    nearest codeword, by a loss that trusts good classifiers more, is lang_pred,
    and score its share of belief from 0 to 1. is_ambiguous tells that the next
    language is within `min_lead`. A text that is null or has no letter, and any
    text if nothing was learned, is `und` with score 0. Other columns are kept;
    columns of these three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "is_ambiguous")]
    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    text = docs.select(row, F.col("text").alias("body"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                plain = np.logical_or.reduceat(np.append((FOLD[data] != 32) & (data < 128), False), offsets[:-1]) & (np.diff(offsets) > 0)
                has_letter = plain.copy()
                for i in np.flatnonzero(~plain & (np.diff(offsets) > 0)):
                    has_letter[i] = any(map(str.isalpha, bytes(data[offsets[i] : offsets[i + 1]]).decode()))
                if model.languages:
                    best, score, lead = model.decode(model.margins(data, offsets))
                else:
                    best, score, lead = np.zeros(end - first, int), np.zeros(end - first), np.ones(end - first)
                known = has_letter & bool(model.languages)
                names = np.array([*model.languages, UNKNOWN], object)[np.where(known, best, -1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0), pa.float64()), pa.array(known & (lead < min_lead))],
                    ["row", "lang_pred", "score", "is_ambiguous"],
                )

    schema = f"row {text.schema['row'].dataType.simpleString()}, lang_pred string, score double, is_ambiguous boolean"
    return text.mapInArrow(predict, schema).select("row.*", "lang_pred", "score", "is_ambiguous")
