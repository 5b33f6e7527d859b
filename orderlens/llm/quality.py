"""Quality of documents by co-training two classifiers on separate views.

One classifier sees the words of a text, the other what is known about the page: its source,
language, length and layout. In each round either judges all documents without a label, and those
it is surest of teach the other. At the end each view's log odds are calibrated on labelled
documents that took no part in training, and combined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import isfinite
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import add_columns, fresh, read_documents
from orderlens.session import materialize

# Labelled documents that the classifiers learn from, at most.
LABELLED_ROWS = 8_000

# Rounds of exchange, new pseudo-labels of each class per round and view, and how sure they must be.
ROUNDS, PSEUDO_LABELS, SURE = 3, 500, 0.95

FEATURES = 2**17

# Share of the rows that must have a feature.
COMMON = 0.005
METADATA = ("source", "lang", "n_chars")
VIEWS = ("words", "page")
SCORES = [T.StructField("quality_score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]

_words = re.compile(r"[^\W\d_]+").findall
_stray = re.compile(r"[#*$%&|<>]|!!").findall


@lru_cache(2**17)
def _place(feature: str) -> int:
    return crc32(feature.encode()) % FEATURES


def text_view(text: str) -> np.ndarray:
    """Places of a text's distinct words, and of its shares (in tenths) of stray symbols, capitals
    and repeated words."""
    words = _words(text)
    distinct = {*map(str.lower, words)}
    counts = {"stray": len(_stray(text)), "capitals": sum(map(str.isupper, words)), "repeated": len(words) - len(distinct)}
    style = {f"#{name} {min(9, 10 * n // max(1, len(words)))}" for name, n in counts.items()}
    return np.fromiter(map(_place, distinct | style), np.int32)


def page_view(text: str, page: dict) -> np.ndarray:
    """Places of the page's metadata: source, language, and sizes by powers of two."""
    size = page.get("n_chars") or 0
    size = int(size if size and isfinite(size) else len(text)).bit_length()
    lines = text.count("\n") + 1
    known = (f"source {page.get('source')}", f"lang {page.get('lang')}", f"size {size}", f"lines {lines.bit_length()}",
             f"line {(len(text) // lines).bit_length()}")
    return np.fromiter(map(_place, known), np.int32)


def _log_odds(weights: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log odds of rows whose features stand one after the other in ``places``."""
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[places], len(sizes)) + weights[-1]


def fit(rows: list[np.ndarray], target: np.ndarray, weights: np.ndarray | None = None, steps: int = 60) -> np.ndarray:
    """Weights of a logistic regression on binary features, the last one for the constant.

    Features of fewer than ``COMMON`` of the rows get no weight: they would be learned by heart.
    Goes on from ``weights`` if there are any."""
    places, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
    owner = np.repeat(np.arange(len(rows)), sizes)
    weights, squares = np.zeros(FEATURES + 1) if weights is None else weights.copy(), np.full(FEATURES + 1, 1e-9)
    balance = np.where(target == 1, 0.5 / max(1, target.sum()), 0.5 / max(1, (1 - target).sum()))
    common = np.append(np.bincount(places, minlength=FEATURES) >= COMMON * len(rows), True)
    for _ in range(steps):
        odds = _log_odds(weights, places, sizes)
        error = balance * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target)
        slope = np.append(np.bincount(places, error[owner], FEATURES), error.sum()) * common + 1e-5 * weights
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
    return weights


def _combine(odds: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Factors and constant that turn the views' log odds into one calibrated log odds (Newton)."""
    x, factors = np.column_stack([odds, np.ones(len(odds))]), np.zeros(odds.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        slope = x.T @ (p - target) + 0.1 * factors
        factors -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(factors)), slope)
    return factors


def _with_page(df: DataFrame, text: str) -> tuple[DataFrame, str]:
    """``df`` with one column of all that the views look at, and that column's name."""
    present, name = [c for c in METADATA if c in df.columns], fresh(df, "_page")
    return df.withColumn(name, F.struct(F.col(text).alias("text"), *present)), name


def _look(pages: list[dict]) -> list[pa.Array]:
    """Places of the pages' features in both views; none for a page without text."""
    seen = [(text_view(p["text"]), page_view(p["text"], p)) if p["text"] else ([], []) for p in pages]
    return [pa.array([views[k] for views in seen], pa.list_(pa.int32())) for k in range(len(VIEWS))]


def _views(docs: DataFrame, text: str) -> DataFrame:
    """``doc_id`` and the places of each document's features in both views, stored."""
    rows, page = _with_page(docs, text)
    fields = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in VIEWS]
    return materialize(add_columns(rows.select("doc_id", page), page, fields, lambda: _look).drop(page), "quality-views")


def _odds(weights: list[np.ndarray], views: list[pa.Array]) -> list[np.ndarray]:
    return [_log_odds(w, v.flatten().to_numpy(), v.value_lengths().to_numpy()) for w, v in zip(weights, views, strict=True)]


def _judged(model: dict | None, views: list[pa.Array]) -> list[pa.Array]:
    """Score and verdict of rows seen in both views."""
    scores = np.full(len(views[0]), 0.5)
    if model is not None:
        odds = np.column_stack([*_odds(model["weights"], views), np.ones(len(scores))])
        scores = 1 / (1 + np.exp(-np.clip(odds @ model["factors"], -30, 30)))
    scores[views[1].value_lengths().to_numpy() == 0] = 0.0
    return [pa.array(scores), pa.array(scores >= 0.5)]


def _surest(views: DataFrame, known: DataFrame, weights: list[np.ndarray], taught: list[dict]) -> list[dict]:
    """For each view, the documents that the other one is surest of: id to features and label.

    All documents without a label in ``known`` are judged; only the chosen ones are fetched. Features stay
    where they are stored: only ids and log odds meet the labels."""
    shared = views.sparkSession.sparkContext.broadcast(weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = _odds(shared.value, [batch.column(name) for name in VIEWS])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, odds)], names=["doc_id", *VIEWS])

    schema = T.StructType([views.schema["doc_id"], *[T.StructField(name, T.DoubleType()) for name in VIEWS]])
    judged = views.mapInArrow(judge, schema).where("doc_id is not null")
    odds, new = materialize(judged.join(known, "doc_id", "left_anti"), "quality-odds"), []
    for judging, pupil in ((1, 0), (0, 1)):
        value, best = F.col(VIEWS[judging]), None
        for label, sureness in ((0.0, -value), (1.0, value)):
            sure = odds.where((sureness > np.log(SURE / (1 - SURE))) & ~F.col("doc_id").isin([*taught[pupil]]))
            sure = sure.orderBy(sureness.desc(), F.xxhash64("doc_id"), "doc_id").limit(PSEUDO_LABELS).select("doc_id", F.lit(label).alias("label"))
            best = sure if best is None else best.union(sure)
        rows = views.select("doc_id", F.col(VIEWS[pupil]).alias("places")).join(F.broadcast(best), "doc_id").toPandas()
        rows = rows.sort_values("doc_id", kind="stable")
        new.append(dict(zip(rows["doc_id"], zip(rows["places"], rows["label"], strict=True), strict=True)))
    return new


def train(docs: DataFrame, labels: DataFrame, text: str = "text") -> dict | None:
    """Learn from documents (``doc_id``) and labels (``doc_id``, ``quality`` and ``toxic``, 0 or 1).

    A good document has quality 1 and isn't toxic. Learns from at most ``LABELLED_ROWS`` documents
    with a label, picked by a hash of the id, and from those of all others that a view is surest of.
    Rows without an id or a label are left out; an id that occurs again counts once. None if the
    labelled documents do not hold both classes."""
    return _learn(_views(docs, text), labels)


def _learn(views: DataFrame, labels: DataFrame) -> dict | None:
    good = F.when(F.coalesce("toxic", F.lit(0)) == 1, 0.0).otherwise(F.col("quality").cast("double"))
    known = labels.select("doc_id", good.alias("target")).where("doc_id is not null and target is not null")
    picked = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    seen = views.join(F.broadcast(picked), "doc_id").toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    seen = seen.iloc[np.random.default_rng(0).permutation(len(seen))]
    check, learn = seen[: len(seen) // 4], seen[len(seen) // 4 :]
    if min(check["target"].nunique(), learn["target"].nunique()) < 2:
        return None

    taught = [dict(zip(learn["doc_id"], zip(learn[v], learn["target"], strict=True), strict=True)) for v in VIEWS]
    pseudo: list[dict] = [{} for _ in VIEWS]
    weights: list[np.ndarray | None] = [None for _ in VIEWS]
    for step in range(ROUNDS + 1):
        for k in range(len(VIEWS)):
            rows, target = zip(*(taught[k] | pseudo[k]).values(), strict=True)
            weights[k] = fit(list(rows), np.array(target), weights[k])
        if step < ROUNDS:
            pseudo = [old | new for old, new in zip(pseudo, _surest(views, known, weights, pseudo), strict=True)]
    odds = [_log_odds(w, np.concatenate([*check[v]]), check[v].map(len).to_numpy()) for w, v in zip(weights, VIEWS, strict=True)]
    return {"weights": [w.astype(np.float32) for w in weights], "factors": _combine(np.column_stack(odds), check["target"].to_numpy())}


def score_quality(df: DataFrame, model: dict | None, text: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``accepted`` (it is at least a half) to each row.

    Null and empty texts are scored 0. Without a model (too few labels) all other texts score a
    half and are accepted. Missing metadata is a value like any other. Input columns named like
    the new ones are replaced; equal rows are scored alike."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    rows, page = _with_page(df, text)
    return add_columns(rows, page, SCORES, lambda: lambda pages: _judged(shared.value, _look(pages))).drop(page)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    views = _views(read_documents(spark, data_dir), "text")
    model = spark.sparkContext.broadcast(_learn(views, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _judged(model.value, [batch.column(name) for name in VIEWS])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *scores], names=["doc_id", "quality_score", "accepted"])

    scored = views.mapInArrow(score, T.StructType([views.schema["doc_id"], *SCORES]))
    return scored.withColumnRenamed("accepted", "kept")
