"""Near-duplicate documents by a MinHash forest.

A document is the set of its distinct five-word shingles. Its MinHash signature is cut into
several short sequences, one for each tree. The documents are sorted by each tree's sequence, so
that those with the longest common prefix stand together. A region is a run of documents that share
a prefix. Three passes find the links: every document is compared with the first one of its region,
then with the one that is like most others there, and at last with all documents of the region that
are still in other groups. The first two only spare the last one work. Every link is confirmed on
the full sets of shingles, in the last pass within the region itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import add_columns, read_documents, small
from orderlens.operators.components import components
from orderlens.session import materialize

SHINGLE_WORDS = 5

# Trees of the forest, hashes in the sequence of each, and the shortest common prefix compared.
# Two documents of similarity 0.8 miss each other in all trees once in 25,000 pairs.
TREES, DEPTH, LEAST_DEPTH = 16, 8, 3

# Documents that share a prefix before the first pass asks for a longer one.
CROWDED = 32

# Documents of a region that are compared in one piece; larger regions are cut into several.
PIECE = 250

_random = np.random.default_rng(20_240_607)
WORD_FACTORS = _random.integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
HASH_FACTORS = _random.integers(0, 2**63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a whole text.

    A text of fewer words is one shingle; one without words has none."""
    from xxhash import xxh3_64_intdigest

    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    k = min(len(words), SHINGLE_WORDS)
    mixed = sum(hashes[i : len(words) - k + 1 + i] * WORD_FACTORS[i] for i in range(k))
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * WORD_FACTORS[0] + np.uint64(k))


def signature(hashes: np.ndarray) -> bytes:
    """The least value under each of the forest's hash functions, as big-endian 32-bit numbers."""
    least = np.full(len(HASH_FACTORS), 2**32 - 1, np.uint64)
    for start in range(0, len(hashes), 2_000):
        block = hashes[start : start + 2_000, None] * HASH_FACTORS
        least = np.minimum(least, (block >> np.uint64(32)).min(axis=0))
    return least.astype(">u4").tobytes()


def sketch(df: DataFrame, text: str) -> DataFrame:
    """Add the number of shingles, a digest of the whole set, the signature, and its ``marks``: the
    last byte of each hash."""

    def make():
        def compute(texts: list[str | None]) -> list[pa.Array]:
            sets = [shingles(t) for t in texts]
            signatures = [signature(s) if len(s) else None for s in sets]
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array(signatures, pa.binary()),
                pa.array([s and s[3::4] for s in signatures], pa.binary()),
            ]

        return compute

    fields = [T.StructField("n_shingles", T.LongType()), *[T.StructField(c, T.BinaryType()) for c in ("set", "signature", "marks")]]
    return add_columns(df, text, fields, make)


def first_pairs(sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of each document and the least one before it in its region of a tree."""
    rows = sketches.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "tree", F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("hashes"), "doc_id"
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_tree, last = -1, b""
        size, least = [0] * (DEPTH + 1), [0] * (DEPTH + 1)
        for batch in batches:
            a, b = [], []
            for tree, hashes, doc_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shared = 0
                while tree == last_tree and shared < DEPTH and hashes[4 * shared : 4 * shared + 4] == last[4 * shared : 4 * shared + 4]:
                    shared += 1
                for d in range(shared + 1, DEPTH + 1):
                    size[d], least[d] = 0, doc_id
                if shared >= LEAST_DEPTH:
                    a.append(doc_id)
                    b.append(least[next((d for d in range(LEAST_DEPTH, shared) if size[d] <= CROWDED), shared)])
                for d in range(LEAST_DEPTH, DEPTH + 1):
                    size[d], least[d] = size[d] + 1, min(least[d], doc_id)
                last_tree, last = tree, hashes
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    # The id is part of the order, so that even equal sequences can be dealt out to several tasks.
    order = ["tree", "hashes", "doc_id"]
    return distinct_pairs(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(walk, "a long, b long"))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def least_agreement(percent: int) -> int:
    """Equal hashes that a pair with this similarity has in all but one of a million cases."""
    n, p, below = len(HASH_FACTORS), percent / 100, 0.0
    for equal in range(n):
        below += comb(n, equal) * p**equal * (1 - p) ** (n - equal)
        if below > 1e-6:
            return equal
    return n


def agreement(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many marks each row of ``x`` has in common with each row of ``y``."""
    out = np.empty((len(x), len(y)), np.uint8)
    step = max(1, 2**20 // y.size)
    for start in range(0, len(x), step):
        # Eight marks are added up at a time, one in each byte of a number.
        equal = (x[start : start + step, None] == y[None]).view(np.uint64).sum(axis=2)
        out[start : start + step] = (equal * np.uint64(0x0101010101010101)) >> np.uint64(56)
    return out


def region_pieces(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of all regions that hold several groups, cut into pieces so that each two meet in one.

    ``regions`` are a document's regions in all trees; ``tree`` is the place of this one among them."""
    rows = sketches.join(small(groups), F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group"), "marks",
        F.expr(f"transform(sequence(0, {TREES - 1}), t -> xxhash64(t, substring(signature, t * {4 * DEPTH} + 1, {4 * LEAST_DEPTH})))").alias("regions"),
    ).select("*", F.posexplode("regions").alias("tree", "region"))
    mixed = rows.groupBy("region").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    mixed = materialize(mixed.select("region", F.ceil(F.sqrt(F.col("n") / PIECE)).cast("int").alias("parts")), "regions")
    dealt = rows.join(small(mixed), "region").withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
    piece = F.xxhash64("region", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        piece.alias("piece"), "part", "doc_id", "group", "marks", "regions", "tree")


def by_piece(pieces: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch | pa.Table], schema: str | T.StructType) -> DataFrame:
    """``compare`` for each whole piece, one after the other."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, last = [], None
        for batch in batches:
            piece = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(piece, prepend=piece[:1] - 1))
            for start, end in zip(starts, [*starts[1:], len(piece)], strict=True):
                if held and piece[start] != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = piece[start]
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole(batches):
            found = compare(table)
            yield from found.to_batches() if isinstance(found, pa.Table) else [found]

    return pieces.repartition("piece").sortWithinPartitions("piece", "part", "doc_id").mapInArrow(run, schema)


def open_in_piece(table: pa.Table, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows of a piece form its two sides, and how many marks each two of them share.

    Pairs of one group, or with fewer than ``least`` common marks, count 0."""
    part, group = table.column("part").to_numpy(), table.column("group").to_numpy()
    marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(len(part), -1)
    x = np.flatnonzero(part == part[0])
    y = x if len(x) == len(part) else np.flatnonzero(part != part[0])
    equal = agreement(marks[x], marks[y])
    equal[(group[x][:, None] == group[y]) | (equal < max(1, least))] = 0
    return x, y, equal


def likely_pairs(pieces: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b): each document with that one of its possible partners that has the most such partners."""
    least, likely = least_agreement(percent), len(HASH_FACTORS) * percent // 100

    def compare(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("doc_id").to_numpy()
        x, y, equal = open_in_piece(table, least)
        near = equal > 0
        rows, columns = (np.argsort(-(equal >= likely).sum(axis=axis), kind="stable") for axis in (1, 0))
        a, b = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        a, b = np.r_[a, rows[near[rows].argmax(axis=0)[b]]], np.r_[columns[near[:, columns].argmax(axis=1)[a]], b]
        return pa.RecordBatch.from_arrays([pa.array(ids[x[a]]), pa.array(ids[y[b]])], names=["a", "b"])

    return distinct_pairs(by_piece(pieces, compare, "a long, b long"))


def remaining_links(pieces: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups: all pairs that are still open are compared on their full sets.

    That happens within the pieces, and each pair is compared in one of them only. What leaves a piece
    is one link for each two groups that it joins, so the rows don't grow with the number of pairs."""
    least = least_agreement(percent)

    def pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Open pairs of rows that share no earlier tree's region."""
        x, y, equal = open_in_piece(table, least)
        a, b = (side[i] for side, i in zip((x, y), np.nonzero(equal), strict=True))
        regions = table.column("regions").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        first = np.concatenate([(regions[a[i : i + 10_000]] == regions[b[i : i + 10_000]]).argmax(axis=1) for i in range(0, len(a), 10_000)] or [a])
        own = first == table.column("tree").to_numpy()[a]
        return a[own], b[own]

    def concerned(table: pa.Table) -> pa.Table:
        return table.take(pa.array(np.unique(np.concatenate(pairs(table)))))

    def compare(table: pa.Table) -> pa.RecordBatch:
        ids, group = table.column("doc_id").to_numpy(), table.column("group").to_numpy().copy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sizes, links = np.array(list(map(len, sets))), []
        a, b = pairs(table)
        order = np.argsort(a, kind="stable")
        rows, starts = np.unique(a[order], return_index=True)
        for row, others in zip(rows, np.split(b[order], starts[1:]), strict=True):
            others = others[group[others] != group[row]]
            if len(others) == 0 or sizes[row] == 0:
                continue
            values = np.concatenate([sets[i] for i in others])
            place = np.minimum(np.searchsorted(sets[row], values), sizes[row] - 1)
            common = np.add.reduceat(sets[row][place] == values, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            similar = others[100 * common >= percent * (sizes[row] + sizes[others] - common)]
            joined, one_each = np.unique(group[similar], return_index=True)
            links += [(ids[row], ids[i]) for i in similar[one_each]]
            group[np.isin(group, joined)] = group[row]
        return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    left = materialize(by_piece(pieces, concerned, pieces.schema), "open-documents")
    if left.isEmpty():
        return left.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))

    def make():
        return lambda texts: [pa.array([shingles(t).tobytes() for t in texts], pa.binary())]

    texts = docs.join(small(left.select("doc_id").distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = materialize(add_columns(texts, "text", [T.StructField("shingles", T.BinaryType())], make).drop("text"), "open-sets")
    return distinct_pairs(by_piece(left.join(sets, "doc_id").select("piece", *[c for c in left.columns if c != "piece"], "shingles"),
                                   compare, "a long, b long"))


def confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets share at least ``percent`` hundredths of their union."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(docs.join(small(ends), "doc_id", "left_semi"), "pair-texts")

    def side(end: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}"))

    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_id, last = None, None
        for batch in batches:
            keep = []
            for a, b, text_a, text_b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last_id != b:  # rows come in the order of b, which many pairs share
                    last_id, last = b, shingles(text_b)
                one = shingles(text_a)
                common = len(np.intersect1d(one, last, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(last) - common) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def group_near_duplicates(df: DataFrame, percent: int = 80, text: str = "text") -> DataFrame:
    """Group the documents (``doc_id``, ``text``) that are linked, directly or through others.

    Two documents are linked if they share at least ``percent`` hundredths of all their shingles.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least id of the group) and ``kept``
    (whether it is the document's own), one row for each input row. Texts that are null, empty or
    blank have no shingles and are linked with nothing. Rows that share an id count as one
    document; a row without an id stays alone, with a null component, and is kept."""
    docs = df.select("doc_id", F.col(text).alias("text"))
    sketches = materialize(sketch(docs, "text").drop("text"), "sketches")
    # Equal sets, however many, are one document from here on: the one with the least id.
    equal = sketches.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("same"), F.count("*").alias("n"))
    rows = sketches.join(small(equal.where("n > 1").drop("n")), "set", "left").withColumn("same", F.coalesce("same", "doc_id"))
    different = materialize(
        rows.where("doc_id = same and set is not null").select("doc_id", "signature", "marks").dropDuplicates(["doc_id"]), "different"
    )
    groups = components(materialize(confirm(materialize(first_pairs(different), "pairs"), docs, percent), "confirmed"))
    for last in (False, True):
        pieces = region_pieces(different, groups)
        links = remaining_links(pieces, docs, percent) if last else confirm(materialize(likely_pairs(pieces, percent), "pairs"), docs, percent)
        links = materialize(links, "confirmed")
        if not links.isEmpty():
            groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    found = rows.select("doc_id", "n_shingles", "same").join(small(groups), F.col("same") == F.col("node"), "left")
    return found.select(
        "doc_id", "n_shingles", F.coalesce("component", "same").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at a similarity of 0.85."""
    return group_near_duplicates(read_documents(spark, data_dir, "doc_id", "text"), percent=85)
