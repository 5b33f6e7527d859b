"""Remove passages of at least 200 bytes that occur anywhere else in the corpus.

Every 200-byte window is routed by the least hash of the short strings in it, so equal windows
always meet. Consecutive windows with the same least hash form a segment. Equal segments are
counted by aggregation and never leave it, however many there are. Segments that meet others of
the same least hash without being equal are compared by an index of their text: the suffixes are
sorted, their Burrows-Wheeler transform is reduced to its runs, the matches at the run ends are
measured, and the length of the longest match at every other place follows from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import BATCH_ROWS, add_columns, read_documents, small
from orderlens.session import materialize

# Bytes of a window, and of the strings whose least hash routes it.
WINDOW, GRAM = 200, 24

# Windows looked at together; longer texts are taken in parts that overlap by a window.
PART = 1_000_000

# Different segments with one least hash that are indexed together. Beyond, windows are counted.
INDEXED = 20_000

# Bytes of segments in one index.
INDEX_BYTES = 2_000_000

_random = np.random.default_rng(77)
_bytes_of = _random.integers(0, 2**63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)
_base = 0x9E3779B97F4A7C15
_powers = np.cumprod(np.full(PART + 2 * WINDOW, _base, np.uint64))
_inverse = np.cumprod(np.full(PART + 2 * WINDOW, pow(_base, -1, 2**64), np.uint64))


def _sums(text: np.ndarray, which: int) -> np.ndarray:
    """Sums from which the hash of any stretch of ``text`` follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_bytes_of[which][text] * _powers[: len(text)])])


def _hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    mixed = (sums[end] - sums[start]) * _inverse[start]
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(_base)


def _sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` over each ``width`` neighbouring values."""
    size, n = 1, len(values) - width + 1
    while 2 * size <= width:
        values, size = reduce(values[:-size], values[size:]), 2 * size
    return reduce(values[:n], values[width - size : width - size + n])


def segments(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end (in bytes), least hash, hash of the content, and whether the string of the
    least hash may occur twice in it, for each segment."""
    n, width = len(text) - WINDOW + 1, WINDOW - GRAM + 1
    grams = _hashes(_sums(text, 0), slice(0, len(text) - GRAM + 1), slice(GRAM, len(text) + 1))
    least = _sliding(np.minimum, grams, width)
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    end = np.append(start[1:], n) + WINDOW - 1
    # A string is the least of some window if the greatest least hash around it is its own.
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = grams[_sliding(np.maximum, around, width) == grams]
    again = np.isin(least[start], chosen[1:][chosen[1:] == chosen[:-1]])
    content = _hashes(_sums(text, 1), start, end) + (end - start).astype(np.uint64)
    return start, end, least[start].view(np.int64), content.view(np.int64), again


def all_segments(docs: DataFrame) -> DataFrame:
    """(key, start, end, least, content, again) of the segments of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, BATCH_ROWS // 4) for b in batches for k in range(0, b.num_rows, BATCH_ROWS // 4)):
            owner, found = [], []
            for row, text in enumerate(batch["text"]):
                text = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
                for at in range(0, len(text) - WINDOW + 1, PART):
                    start, end, *others = segments(text[at : at + PART + WINDOW - 1])
                    owner.append(np.full(len(start), row))
                    found.append((start + at, end + at, *others))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                keys = batch["key"].take(pa.array(np.concatenate(owner)))
                yield pa.RecordBatch.from_arrays([keys, *columns], names=["key", "start", "end", "least", "content", "again"])

    return docs.mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, start long, end long, least long, content long, again boolean")


def _shared(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the suffixes at ``a`` and at ``b``."""
    length, open_pairs = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_pairs):
        x, y = a[open_pairs] + length[open_pairs], b[open_pairs] + length[open_pairs]
        rows = np.arange(32)
        equal = np.minimum.accumulate(text[x[:, None] + rows] == text[y[:, None] + rows], axis=1).sum(axis=1)
        length[open_pairs] += equal
        open_pairs = open_pairs[equal == 32]
    return length


def longest_matches(content: bytes) -> np.ndarray:
    """For each place, the length of the longest string from there that also starts elsewhere."""
    n = len(content)
    # Behind the end, every byte differs from all others, so that no match runs over it.
    text = np.concatenate([np.frombuffer(content, np.uint8).astype(np.int16), 256 + np.arange(64, dtype=np.int16)])
    # Suffixes are sorted by their first seven bytes (nine bits each), then by twice as many each time.
    size, rank = 7, np.zeros(n, np.int64)
    pairs = sum(text[k : n + k].astype(np.int64) << 9 * (6 - k) for k in range(7))
    while True:
        order = np.argsort(pairs)
        ordered = pairs[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        rank[order] = np.cumsum(new)
        if new.all():
            break
        pairs = rank << 32
        pairs[: n - size] += rank[size:]
        size *= 2
    # The transform is the byte before each sorted suffix. Inside a run of equal bytes a match is
    # one shorter than that of the place before it, so only run ends are measured.
    before = text[order - 1]
    before[order == 0] = 300
    ends = np.flatnonzero(before[1:] != before[:-1])
    reach = np.zeros((2, n), np.int64)
    matches = _shared(text, order[ends], order[ends + 1])
    reach[0, order[ends + 1]] = order[ends + 1] + matches
    reach[1, order[ends]] = order[ends] + matches
    return np.maximum.accumulate(reach, axis=1).max(axis=0) - np.arange(n)


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)


def partial_matches(pieces: DataFrame) -> DataFrame:
    """(key, start, end) of what segments share with other segments of the same least hash.

    ``pieces``: key, start, least, alone (whether the segment occurs once), and its bytes."""
    kind = pieces.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, last = [], 0, None

        def flush() -> pa.RecordBatch:
            lengths = longest_matches(b"\xff".join(p["content"] for p in block) + b"\xff")
            found, at = [], 0
            for p in block:
                n = len(p["content"])
                if p["alone"]:
                    for a, b in _runs(lengths[at : at + n - WINDOW + 1] >= WINDOW):
                        found.append({"key": p["key"], "start": p["start"] + a, "end": p["start"] + b + WINDOW - 1})
                at += n + 1
            return pa.RecordBatch.from_pylist(found, schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("key"), ("start", pa.int64()), ("end", pa.int64())])
            for piece in batch.to_pylist():
                if size > INDEX_BYTES and piece["least"] != last:
                    yield flush()
                    block, size = [], 0
                block.append(piece)
                size, last = size + len(piece["content"]), piece["least"]
        if block:
            yield flush()

    return pieces.repartition("least").sortWithinPartitions("least").mapInArrow(run, f"key {kind}, start long, end long")


def _cut(docs: DataFrame, wanted: DataFrame, windows: bool) -> DataFrame:
    """The bytes of wanted segments (key, start, end, least, alone), or hashes of their windows."""
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "end", "least", "alone")).alias("cuts"))
    rows = docs.join(small(lists.select("key")), "key", "left_semi").join(lists, "key")
    if not windows:
        content = F.substring(F.col("text").cast("binary"), F.col("cut.start").cast("int") + 1, (F.col("cut.end") - F.col("cut.start")).cast("int"))
        return rows.select("key", "text", F.explode("cuts").alias("cut")).select("key", "cut.start", "cut.least", "cut.alone", content.alias("content"))
    kind = docs.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, cuts in zip(batch["key"], batch["text"], batch["cuts"].to_pylist(), strict=True):
                text = text.as_py().encode()
                at = [p for c in cuts for p in range(c["start"], c["end"] - WINDOW + 1)]
                alone = [c["alone"] for c in cuts for _ in range(c["start"], c["end"] - WINDOW + 1)]
                hashes = [hashlib.blake2b(text[p : p + WINDOW], digest_size=16).digest() for p in at]
                keys = pa.array([key.as_py()] * len(at), key.type)
                yield pa.RecordBatch.from_arrays([keys, pa.array(at, pa.int64()), pa.array(alone), pa.array(hashes, pa.binary())],
                                                 names=["key", "start", "alone", "window"])

    return rows.select("key", "text", "cuts").mapInArrow(run, f"key {kind}, start long, alone boolean, window binary")


def repeated_spans(docs: DataFrame, indexed: int = INDEXED) -> DataFrame:
    """(key, spans) for rows (key, text) that hold a window which also starts elsewhere; the spans,
    arrays of start and end in bytes, cover all such windows and may overlap."""
    found = materialize(all_segments(docs), "segments")
    first = F.min(F.struct("key", "start", "end")).alias("first")
    alike = materialize(found.groupBy("least", "content").agg(F.count("*").alias("n"), F.max("again").alias("again"), first), "segment-counts")
    groups = alike.groupBy("least").agg(F.count("*").alias("different"), F.max("again").alias("any")).where("different > 1 or any")
    twice = alike.where("n > 1").select("least", "content")
    whole = found.join(small(twice), ["least", "content"], "left_semi").select("key", "start", "end")
    open_segments = materialize(
        alike.join(small(groups), "least").select("first.*", "least", (F.col("n") == 1).alias("alone"), "different"), "open-segments"
    )
    spans = whole.union(partial_matches(_cut(docs, open_segments.where(F.col("different") <= indexed), False)))
    crowded = open_segments.where(F.col("different") > indexed)
    if not crowded.isEmpty():
        windows = materialize(_cut(docs, crowded, True), "windows")
        again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
        spans = spans.union(windows.where("alone").join(again, "window", "left_semi").select("key", "start", F.col("start") + WINDOW))
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated(df: DataFrame, text: str = "text", indexed: int = INDEXED) -> DataFrame:
    """Remove from each text every byte of a 200-byte string that also starts anywhere else.

    New columns, replacing input columns of the same names: ``n_bytes`` and ``kept`` (binary: the
    remaining UTF-8 bytes, which may begin inside a character), and ``removed``, an array of the
    ``start`` and ``end`` of each removed run. Strings are judged on the input texts; they do not
    run over the end of a text, but may overlap each other. A null text counts as empty; a repeated
    row repeats every string of its text. Rows are told apart by ``doc_id`` and text."""
    kept = df.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    keyed = kept.withColumn("_key", F.struct("doc_id", F.xxhash64(text).alias("text")))
    docs = keyed.select(F.col("_key").alias("key"), F.col(text).alias("text"))
    spans = materialize(repeated_spans(docs, indexed), "repeated-spans").select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    keys = small(spans.select("_key"))
    # Most texts repeat nothing; they need not be moved to meet their spans.
    none = keyed.join(keys, "_key", "left_anti").withColumn("_spans", F.lit(None).cast(spans.schema["_spans"].dataType))
    both = keyed.join(keys, "_key", "left_semi").join(spans, "_key").select(*none.columns).union(none)

    def make():
        def one(row: dict) -> tuple[int, bytes, list[dict]]:
            content, runs = row["text"].encode(), []
            for span in sorted(row["spans"] or [], key=lambda s: s["start"]):
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(dict(span))
            edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(content)]
            return len(content), b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), runs

        def compute(rows: list[dict]) -> list[pa.Array]:
            sizes, kept, runs = zip(*map(one, rows), strict=True) if rows else ((), (), ())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(runs, kind)]

        return compute

    run = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("kept", T.BinaryType()), T.StructField("removed", run)]
    rows = both.withColumn("_row", F.struct(F.col(text).alias("text"), F.col("_spans").alias("spans"))).drop("_key", "_spans")
    return add_columns(rows, "_row", fields, make).drop("_row")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes and runs are removed, and a digest of what remains."""
    cleaned = remove_repeated(read_documents(spark, data_dir, "doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
