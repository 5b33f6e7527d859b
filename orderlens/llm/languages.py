"""Language identification by known words first, character n-grams for the rest.

Each language has log frequencies of its words. A word that no training text holds is scored by
its character n-grams: the longest length of which any gram is known decides, so the score backs
off from 5 characters to single letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import add_columns, read_documents

# A word starts with a letter; marks such as vowel signs belong to it, numerals don't.
any_letters = regex.compile(r"\p{L}[\p{L}\p{M}]*").findall

# The same for texts of Latin letters and punctuation only, where there are no such marks; much faster.
latin_letters = re.compile(r"[^\W\d_]+").findall
beyond_latin = re.compile(r"[^\x00-\xb1\xb4-\xb8\xba\xbb\xbf-\u02ff\u2010-\u206f]").search


def letters(text: str) -> list[str]:
    """The words of a text."""
    return any_letters(text) if beyond_latin(text) else latin_letters(text)


LONGEST_GRAM = 5

# Size of the model: so many of the most frequent words are kept for each language.
WORDS_PER_LANGUAGE = 20_000

# Words whose counts a task gathers before it passes them on.
WORDS_GATHERED = 500_000

# Word scores remembered per worker.
SCORES_REMEMBERED = 1_000_000

# Log of what each step back to shorter grams costs, as in "stupid backoff".
STEP_BACK = np.log(0.4)


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its edges marked; single letters have no edges."""
    text = word if n == 1 else f"<{word}>"
    return [text[i : i + n] for i in range(len(text) - n + 1)]


def word_counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each language's texts hold each word: (lang, word, n), over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = {}

        def flush() -> Iterator[pd.DataFrame]:
            for name, words in found.items():
                yield pd.DataFrame({"lang": name, "word": list(words), "n": list(words.values())})
            found.clear()

        for batch in batches:
            for name, value in zip(batch["lang"], batch["text"], strict=True):
                found.setdefault(name, Counter()).update(letters(value.lower()))
            if sum(map(len, found.values())) > WORDS_GATHERED:
                yield from flush()
        yield from flush()

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    return rows.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """The model of all rows that have a text and a language.

    Word counts cover all rows; the model keeps the ``WORDS_PER_LANGUAGE`` most frequent words of
    each language, which bounds its size, and the frequencies of the n-grams in them."""
    counts = word_counts(docs, text, lang).persist()
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    words = [
        (name, r.word, r.n)
        for name in languages
        for r in counts.where(F.col("lang") == name).orderBy(F.desc("n"), "word").limit(WORDS_PER_LANGUAGE).collect()
    ]
    counts.unpersist()
    pieces = [(name, g, n) for name, word, n in words for k in range(1, LONGEST_GRAM + 1) for g in grams(word, k)]
    return {"languages": languages, "words": _scores(words, languages), "grams": _scores(pieces, languages)}


def _scores(table: list[tuple[str, str, int]], languages: list[str]) -> dict[str, np.ndarray]:
    """Log frequency of each entry in each language, with half a count where it has none."""
    entries: dict[str, int] = {}
    rows = np.array([entries.setdefault(entry, len(entries)) for _, entry, _ in table], np.int64)
    place = {name: k for k, name in enumerate(languages)}
    columns = np.array([place[name] for name, _, _ in table], np.int64)
    counts = np.bincount(rows * len(place) + columns, [n for _, _, n in table], len(entries) * len(place))
    counts = counts.reshape(len(entries), -1) + 0.5 if entries else np.ones((0, 1))
    return dict(zip(entries, np.log(counts / counts.sum(axis=0)).astype(np.float32), strict=True))


def word_score(model: dict, word: str) -> np.ndarray:
    """Log frequency of a word in each language, backing off to n-grams if it is unseen."""
    if (known := model["words"].get(word)) is not None:
        return known
    for n in range(LONGEST_GRAM, 0, -1):
        if seen := [row for g in grams(word, n) if (row := model["grams"].get(g)) is not None]:
            return sum(seen) / len(seen) + STEP_BACK * (LONGEST_GRAM - n + 1)
    return np.zeros(len(model["languages"]), np.float32)


def identify(df: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add the most likely language of each whole text.

    ``lang_pred`` is one of the model's languages, or ``und`` for a null text, a text without a
    letter, or an untrained model; on a tie the first by name wins. ``score`` is its share of
    the likelihood over all languages, from 0 (``und``) to 1. Only the text is looked at; input
    columns named like the new ones are replaced."""
    shared = df.sparkSession.sparkContext.broadcast({"model": model})

    def make():
        state = shared.value  # kept by the worker between tasks, with the scores put into it
        model, names = state["model"], np.array([*state["model"]["languages"], "und"], object)
        known: dict[str, int] = state.setdefault("known", {})
        scores: list[np.ndarray] = state.setdefault("scores", [])

        def one(value: str | None) -> tuple[int, float]:
            words = letters(value.lower()) if value else []
            if not words or len(names) == 1:
                return -1, 0.0
            for word in set(words).difference(known):
                known[word] = len(scores)
                scores.append(word_score(model, word))
            seen = Counter(map(known.__getitem__, words))
            total = np.array(list(seen.values())) @ np.array([scores[k] for k in seen])
            likely = np.exp(total - total.max())
            return int(total.argmax()), float(likely.max() / likely.sum())

        def compute(texts: list[str | None]) -> list[pa.Array]:
            if len(known) > SCORES_REMEMBERED:
                known.clear()
                scores.clear()
            found = [one(t) for t in texts]
            return [pa.array([names[k] for k, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

        return compute

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return add_columns(df, text, fields, make)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id, that training leaves out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang").withColumn("held_out", held_out())
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
