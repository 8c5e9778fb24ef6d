"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of letter 4-grams, kept as
sorted arrays of packed grams. A text gets the language whose model gives it
the lowest cross-entropy per letter. Texts that no model explains as well as it
explains its own language are rejected; how well that is comes from labelled
texts that the models did not learn from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.words import found_at, packed_grams, text_bytes, text_slices
from netsift.session import join_small

ORDER = 4
BITS = 12
UNKNOWN = "und"
#: One labelled text in so many sets the rejection limits instead of the models.
CALIBRATION_PART = 5
#: Languages with fewer labelled texts learn from all of them and take the limits of the others.
LEAST_CALIBRATED = 50
#: Row counts of more languages than this are joined by a shuffle.
MOST_BROADCAST = 10_000
#: Rejection limit over this quantile of labelled texts, so that a few wrong labels do not lift it.
LIMIT_QUANTILE = 0.98
LIMIT_MARGIN = 3

_CODES: list[np.ndarray] = []


def letter_codes() -> np.ndarray:
    """12-bit code of each code point: letters by their lower case, everything else 0."""
    if not _CODES:
        lower = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.int64)
        _CODES.append(np.where(lower < 4096, lower, 1 + lower * 2654435761 % 4095).astype(np.uint16))
    return _CODES[0]


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts with runs of non-letters as a single 0, and each text's bounds."""
    data, offsets = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = letter_codes()[points]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    keep[starts] = codes[starts] > 0
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


class KneserNey:
    """Probabilities of the newest letter of a gram, from counts of full-length grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.tables = []
        for order in range(ORDER, 0, -1):
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = ones / (ones + 2 * twos) if ones else 0.5
            contexts, place = np.unique(grams >> np.uint64(BITS), return_inverse=True)
            totals, kinds = np.bincount(place, counts), np.bincount(place)
            self.tables.append((order, grams, np.maximum(counts - discount, 0) / totals[place], contexts, discount * kinds / totals))
            # Shorter grams count the different letters that stand before them.
            grams, counts = np.unique(grams & np.uint64((1 << BITS * (order - 1)) - 1), return_counts=True)

    def halfway_to_unseen(self) -> float:
        """Bits per letter halfway between guessing among the letters seen and letters never seen.

        Stands for the mean of a language with too few texts to hold any back.
        """
        return (np.log2(len(self.tables[-1][1])) + BITS) / 2

    def log2(self, grams: np.ndarray) -> np.ndarray:
        chance = np.full(len(grams), 1 / (1 << BITS))
        for order, known, own, contexts, rest in reversed(self.tables):
            gram = grams & np.uint64((1 << BITS * order) - 1)
            at, there = found_at(contexts, gram >> np.uint64(BITS))
            place, seen = found_at(known, gram)
            chance = np.where(there, np.where(seen, own[place], 0) + rest[at] * chance, chance)
        return np.log2(chance)


@dataclass
class LanguageModels:
    """Models of several languages, with a table of grams already looked up."""

    names: list[str]
    models: list[KneserNey]
    mean: np.ndarray = field(default_factory=lambda: np.empty(0))
    between: np.ndarray = field(default_factory=lambda: np.empty(0))
    noise: np.ndarray = field(default_factory=lambda: np.empty(0))
    known: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    bits: np.ndarray = field(default_factory=lambda: np.empty((0, 0), np.float32))

    def log2(self, grams: np.ndarray) -> np.ndarray:
        """Row per gram, column per language."""
        _, there = found_at(self.known, grams)
        if len(new := grams[~there]):
            rows = np.stack([m.log2(new) for m in self.models], axis=1).astype(np.float32)
            if len(self.known) > 4_000_000:
                self.known, self.bits = self.known[:0], self.bits[:0]
                return self.log2(grams)
            known = np.concatenate([self.known, new])
            order = np.argsort(known)
            self.known, self.bits = known[order], np.concatenate([self.bits.reshape(-1, len(self.names)), rows])[order]
        return self.bits.reshape(-1, len(self.names))[found_at(self.known, grams)[0]]

    def fits(self, best: np.ndarray, bits: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether texts of `size` letters take no more bits per letter than their language `best` allows.

        Topic and style set texts apart at any length (`between`); chance does so less the longer they are (`noise`).
        """
        return bits - self.mean[best] <= self.between[best] + self.noise[best] / np.sqrt(np.maximum(size, 1))

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text under each language, and its number of letters and gaps."""
        codes, bounds = letters(texts)
        size = np.diff(bounds)
        place, grams = pd.factorize(packed_grams(codes, bounds, ORDER, BITS))
        text = np.repeat(np.arange(len(size)), size)
        table = self.log2(grams)
        sums = [np.bincount(text, table[:, k][place], minlength=len(size)) for k in range(len(self.names))]
        return -np.stack(sums, axis=1) / np.maximum(size, 1)[:, None], size


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        lang = batch.column("lang")
        for name in lang.unique().to_pylist():
            codes, bounds = letters(batch.column("text").filter(pa.compute.equal(lang, name)))
            grams, counts = np.unique(packed_grams(codes, bounds, ORDER, BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())], names=["lang", "gram", "n"])


def fit_language_models(labelled: DataFrame, rows_per_language: int = 1500) -> LanguageModels:
    """Models from `labelled` (doc_id, text, lang), null languages and texts skipped.

    About `rows_per_language` rows of each language are used, or all if it has
    fewer, each with its whole text. A hash of doc_id draws them from all rows,
    so every task decides by itself. A fifth of them sets the rejection limits.
    That number also bounds what reaches the driver and tasks.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    sample = join_small(labelled.where("text is not null"), sizes, ["lang"], "inner", MOST_BROADCAST)
    sample = sample.where(F.pmod(F.xxhash64("doc_id"), "rows") < rows_per_language)
    part = F.when(F.col("rows") < LEAST_CALIBRATED, 1).otherwise(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION_PART)))
    counted = sample.where(part != 0).select("text", "lang").mapInArrow(_gram_counts, "lang string, gram long, n long")
    grams = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "gram"])
    names = sorted(grams["lang"].unique())
    by_lang = {name: g for name, g in grams.groupby("lang")}
    models = LanguageModels(names, [KneserNey(by_lang[n]["gram"].to_numpy().astype(np.uint64), by_lang[n]["n"].to_numpy()) for n in names])
    if names:
        held = sample.where(part == 0).select("text", F.col("lang").alias("name")).mapInArrow(_measured(models), "lang string, bits double, letters long").toPandas()
        own = {name: held[(held["lang"] == name) & (held["letters"] > 0)] for name in names}
        models.mean = np.array([np.average(h["bits"], weights=h["letters"]) if len(h) else m.halfway_to_unseen() for h, m in zip(own.values(), models.models)])
        limits = {n: rejection_limit(h["bits"] - m, h["letters"]) for (n, h), m in zip(own.items(), models.mean) if len(h)}
        # With no language to take limits from, nothing is rejected.
        pooled = tuple(np.max([*limits.values()], axis=0)) if limits else (np.inf, np.inf)
        models.between, models.noise = np.array([limits.get(n, pooled) for n in names]).T
    return models


def rejection_limit(excess: np.ndarray, size: np.ndarray) -> tuple[float, float]:
    """The constant part of a language's limit and the part that shrinks with length, from labelled texts' bits per letter over the mean."""
    high = lambda x: np.quantile(x, LIMIT_QUANTILE)
    return LIMIT_MARGIN * max(high(excess), 0.0), LIMIT_MARGIN * max(high(excess * np.sqrt(size)), 1.0)


def _measured(models: LanguageModels) -> Callable:
    """Each labelled text's bits per letter under its own language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bits, size = models.entropies(batch.column("text"))
            lang = batch.column("name").to_pylist()
            own = [row[models.names.index(name)] if name in models.names else 0.0 for row, name in zip(bits, lang)]
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(own, pa.float64()), pa.array(size, pa.int64())], names=["lang", "bits", "letters"])

    return run


def _identify(shared: object) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in text_slices(batches):
            bits, size = models.entropies(batch.column("text"))
            codes, bounds = letters(batch.column("text"))
            real = np.diff(np.concatenate([[0], np.cumsum(codes > 0)])[bounds]) > 0
            best = bits.argmin(axis=1)
            lowest = bits[np.arange(len(best)), best]
            share = 1 / np.exp2(np.minimum((lowest[:, None] - bits) * size[:, None], 0)).sum(axis=1)
            accepted = real & models.fits(best, lowest, size)
            names = np.where(real, np.array(models.names, object)[best], UNKNOWN)
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(real, share, 0.0)), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    return run


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score and accepted of each document, from its whole text alone.

    lang_pred is the language with the lowest cross-entropy and score its
    probability among the learned ones (0 to 1). A text that is null or has no
    letter is `und` with score 0. accepted is false for those, and for texts
    that fit their language worse than the models' limits allow. Without any
    learned language every document is `und`.
    """
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean"
    if not models.names:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return documents.select("doc_id", "text").mapInArrow(_identify(documents.sparkSession.sparkContext.broadcast(models)), schema)


def keep_accepted(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of `documents` whose text `identify_languages` accepts, with their own columns, judged where they are read."""
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(next(judge(iter([batch]))).column("accepted"))

    judge = _identify(shared)
    return documents.mapInArrow(run, documents.schema)
