"""Language identification by word frequencies, backing off to character n-grams."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landline.session import materialize

#: Bounds per language, so that no language crowds out another.
TRAINING_DOCUMENTS = 3_000
MODEL_WORDS = 10_000
MODEL_GRAMS = 15_000
LONGEST_GRAM = 5
UNKNOWN = "und"
CACHED_WORDS = 300_000
LETTERS = re.compile(r"[^\W\d_]+")
#: Numbers such as fractions and superscripts, which the pattern takes for letters.
NUMBERS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No"))
NO_NUMBERS = dict.fromkeys(map(ord, NUMBERS), " ")
PREDICTION = "doc_id bigint, lang_pred string, score double"


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    if not text.isascii() and not NUMBERS.isdisjoint(text):
        text = text.translate(NO_NUMBERS)
    return LETTERS.findall(text.lower())


@dataclass
class LanguageModel:
    """Row numbers of known words and character n-grams in a table of log frequencies per language.

    Row 0 holds zeros, for words of which nothing is known.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def evidence(self, word: str) -> list[int]:
        """The rows that speak for ``word``: its own, or those of its longest known n-grams."""
        if (row := self.words.get(word)) is not None:
            return [row]
        padded, get = f"<{word}>", self.grams.get
        for size in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            if found := [row for i in range(len(padded) - size + 1) if (row := get(padded[i : i + size]))]:
                return found
        return [0]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Mean log frequency per language of each word's evidence."""
        rows = [self.evidence(word) for word in words]
        sizes = np.array([len(r) for r in rows])
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        return np.add.reduceat(self.scores[np.concatenate(rows)], begins) / sizes[:, None]


def _log_frequencies(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Smoothed log frequency of every item in each language."""
    table = np.array(list(counts.values()), float)
    return np.log(table + 0.5) - np.log(table.sum(0) + len(table) + 1)


EMPTY_MODEL = LanguageModel([], {}, {}, np.zeros((1, 0)))


def gram_counts(words: dict[str, np.ndarray], size: int) -> dict[str, np.ndarray]:
    """Counts of the character n-grams in counted words that are among the ``size`` commonest of a language."""
    grams: dict[str, np.ndarray] = {}
    for word, n in words.items():
        padded = f"<{word}>"
        for length in range(1, LONGEST_GRAM + 1):
            for i in range(len(padded) - length + 1):
                gram = padded[i : i + length]
                grams[gram] = grams[gram] + n if gram in grams else n
    counts = np.array(list(grams.values()))
    commonest = np.argsort(-counts, axis=0, kind="stable")[:size]
    kept = np.zeros(len(counts), bool)
    for language, places in enumerate(commonest.T):
        kept[places[counts[places, language] > 0]] = True
    return {gram: n for (gram, n), keep in zip(grams.items(), kept, strict=True) if keep}


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, words: int = MODEL_WORDS, grams: int = MODEL_GRAMS) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of about ``documents`` different texts per language.

    Texts are drawn by a hash, copies of one count once, and a language with fewer texts gives all it has. Rows
    without text or language are ignored. The model keeps each language's ``words`` commonest words
    and the ``grams`` commonest n-grams in them. This bounds what is sent to the driver and to every
    task by the number of languages, whatever the number of labelled rows.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    drawn = labelled.join(F.broadcast(sizes), "lang").where(F.pmod("hash", F.lit(1_000_000)) * F.col("texts") < documents * 1_000_000)
    distinct = drawn.groupBy("lang", "hash").agg(F.first("text").alias("text"))
    counted = distinct.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(
        "word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    chosen = counted.withColumn("place", place).where(F.col("place") <= words).select("word").distinct()
    rows = counted.join(chosen, "word").collect()
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return EMPTY_MODEL
    number = {lang: i for i, lang in enumerate(languages)}
    known = {word: np.zeros(len(languages), np.int64) for word in sorted({r["word"] for r in rows})}
    for r in rows:
        known[r["word"]][number[r["lang"]]] = r["n"]
    parts = gram_counts(known, grams)
    return LanguageModel(
        languages,
        {word: row for row, word in enumerate(known, 1)},
        {gram: row for row, gram in enumerate(parts, 1 + len(known))},
        np.concatenate([np.zeros((1, len(languages))), _log_frequencies(known), _log_frequencies(parts)]),
    )


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: ``doc_id, lang_pred, score``.

    ``score`` is the share of the best language in the mean word likelihood, from 0 to 1. A NULL text,
    a text without letters, or an empty model gives ``und`` with score 0. Equal languages go to the
    first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        numbers: dict[str, int] = {}
        scores = np.zeros((1 << 16, len(model.languages)))
        for batch in batches:
            names, shares = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py() or "")
                if not words or not model.languages:
                    names.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                if len(numbers) > CACHED_WORDS:
                    numbers.clear()
                if new := [w for w in set(words) if w not in numbers]:
                    first = len(numbers)
                    numbers.update(zip(new, range(first, first + len(new))))
                    while len(numbers) > len(scores):
                        scores = np.concatenate([scores, np.zeros_like(scores)])
                    scores[first : len(numbers)] = model.word_scores(new)
                mean = scores[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))].mean(0)
                likelihood = np.exp(mean - mean.max())
                names.append(model.languages[int(mean.argmax())])
                shares.append(float(1 / likelihood.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(label, PREDICTION)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fifth of all ids that is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def identify_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Train on the labelled rows of ``docs`` outside the held-out fifth and label every row.

    Returns ``doc_id, held_out, lang_pred, score``, one row per input row.
    """
    model = train(docs.where(~held_out()), documents)
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
