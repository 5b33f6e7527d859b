"""Alignment of the tokens of two vocabularies, for carrying token data from one to the other.

Both tokenizers spell the same bytes, so their tokens can be laid side by side. Places where a token
of each ends cut a text into groups; within a group, tokens whose bytes overlap are linked. How many
documents hold a pair of ids linked says how well the second id stands for the first.

Most groups are one token of each with the same bytes. An array from each id of the first vocabulary
to the id of the same bytes in the second recognises them, so they are counted in vectors as long as
the vocabulary. Only the pairs of the other groups are shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import add_columns, fresh, read_documents, small, without
from orderlens.session import materialize

# How byte-level vocabularies of this family cut a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of the texts that are aligned together.
RUN_CHARACTERS = 2_000_000

FIELDS = [
    *[T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")],
    T.StructField("groups", T.StringType()),
    *[T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("same_ids", "same_times")],
    T.StructField("other_pairs", T.ArrayType(T.LongType())),
    T.StructField("other_times", T.ArrayType(T.IntegerType())),
]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow, in order, from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def runs(texts: list[str]) -> Iterator[list[str]]:
    """The texts in lists of a bounded number of characters; a longer text is a list of its own."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > RUN_CHARACTERS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def per_text(keys: np.ndarray, bits: int, n: int) -> tuple[pa.Array, pa.Array]:
    """Lists, one for each of ``n`` texts, of the distinct low ``bits`` of its keys and how often each occurs."""
    distinct, times = np.unique(keys, return_counts=True)
    offsets = pa.array(np.searchsorted(distinct, np.arange(n + 1, dtype=np.int64) << bits).astype(np.int32))
    low = distinct & ((1 << bits) - 1)
    return pa.ListArray.from_arrays(offsets, pa.array(low)), pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))


class Aligner:
    """Aligns a byte-level BPE vocabulary (a tokenizer's JSON) with a SentencePiece one (a model file)."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        about, letters = json.loads(byte_level), byte_letters()
        special = {t["content"] for t in about["added_tokens"]}
        vocabulary = {bytes(letters[c] for c in p): i for p, i in about["model"]["vocab"].items() if p not in special}
        # Ids follow the order of merges, so they serve as ranks.
        self.encode_a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary
        self.library = sp = SentencePieceProcessor(model_proto=pieces)
        ids = range(sp.get_piece_size())
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if sp.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(sp.id_to_piece, ids))]
        self.size_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size_a[list(vocabulary.values())] = list(map(len, vocabulary))
        self.size_b = np.array(list(map(len, self.bytes_b)))
        # Among ids of equal bytes, a written piece goes before a single byte, as in encoding.
        plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i))]
        b_of = {self.bytes_b[i]: i for i in sorted(plain, key=lambda i: not sp.is_byte(i))}
        self.same = np.full(len(self.size_a), -1)
        self.same[list(vocabulary.values())] = [b_of.get(p, -1) for p in vocabulary]
        self.bytes_a = dict(zip(vocabulary.values(), vocabulary))
        self.spelt = [f"{i}{end}" for i in range(max(len(self.size_a), len(ids))) for end in ",|;"]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text in both vocabularies; none if one of them doesn't spell its exact bytes."""
        all_a, all_b = [self.encode_a(" " + t) if t else [] for t in texts], self.library.encode(texts, num_threads=1)
        for i, (text, a, b) in enumerate(zip(texts, all_a, all_b, strict=True)):
            raw = (" " + text).encode()
            if b"".join(map(self.bytes_b.__getitem__, b)) != raw or b"".join(map(self.bytes_a.__getitem__, a)) != raw:
                all_a[i] = all_b[i] = []
        return all_a, all_b

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The values of FIELDS for each text."""
        n, (all_a, all_b) = len(texts), self.encode(texts)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, n) for ids in (all_a, all_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (all_a, all_b))
        text_of = np.repeat(np.arange(n), n_a)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # The token of b that holds the last byte of each token of a, and the groups that end with both.
        last = np.searchsorted(end_b, end_a)
        closes = end_b[last] == end_a
        close_a, close_b = np.flatnonzero(closes), last[closes]
        size_a, size_b = np.diff(close_a, prepend=-1), np.diff(close_b, prepend=-1)
        exact = (size_a == 1) & (size_b == 1) & (self.same[a[close_a]] == b[close_b])

        odd = np.flatnonzero(~np.repeat(exact, size_a))
        first = np.searchsorted(end_b, end_a[odd] - self.size_a[a[odd]], "right")
        links = last[odd] - first + 1
        link_a = np.repeat(odd, links)
        link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(links) + links, links)
        ids_a, ids_b, owner = a[link_a], b[link_b], text_of[link_a]
        equal = self.same[ids_a] == ids_b  # such pairs can also overlap in part
        exact_a = close_a[exact]
        same = np.concatenate([(text_of[exact_a] << 24) + a[exact_a], (owner[equal] << 24) + ids_a[equal]])
        other = (owner[~equal] << 48) + (ids_a[~equal] << 24) + ids_b[~equal]
        n_links = np.bincount(text_of[exact_a], minlength=n) + np.bincount(owner, minlength=n)

        # Written down group by group: the ids of a, then those of b, each with the sign that follows it.
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(close_b + 1 - size_b, size_a)] = 3 * a + closes
        ends = np.zeros(len(b), np.int64)
        ends[close_b] = 2
        written[np.arange(len(b)) + np.repeat(close_a + 1, size_b)] = 3 * b + ends
        signs, borders = list(map(self.spelt.__getitem__, written.tolist())), [0, *np.cumsum(n_a + n_b).tolist()]
        groups = ["".join(signs[lo:hi])[:-1] for lo, hi in zip(borders, borders[1:])]
        same_ids, same_times = per_text(same, 24, n)
        counts = [n_a, n_b, np.bincount(text_of[close_a], minlength=n), n_links]
        return [*map(pa.array, counts), pa.array(groups, pa.string()), same_ids.cast(pa.list_(pa.int32())), same_times, *per_text(other, 48, n)]


def align_texts(df: DataFrame, byte_level: bytes, pieces: bytes, text: str = "text") -> DataFrame:
    """Add the alignment of each whole text, with a space before it, in two vocabularies a and b.

    ``byte_level``: content of a byte-level BPE tokenizer's JSON file (a). ``pieces``: content of a
    SentencePiece BPE model with byte fallback (b). New columns, replacing input columns of the same names:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of each, groups, and linked tokens;
    * ``groups``: the ids of all groups, as ``a1,a2|b1;a3|b2,b3``;
    * ``same_ids``, ``same_times``: ids of a linked to the id of the same bytes in b, and how often;
    * ``other_pairs``, ``other_times``: the other linked pairs, as a * 2**24 + b, and how often.

    Texts that are null, empty or not spelt byte by byte by both vocabularies have no tokens: zeros,
    an empty text and empty lists. Strings of special tokens are plain text."""
    # A worker loads the broadcast dictionary once and keeps it, with the aligner put into it.
    shared = df.sparkSession.sparkContext.broadcast({"files": (byte_level, pieces)})

    def make():
        state = shared.value
        aligner = state.get("aligner") or state.setdefault("aligner", Aligner(*state["files"]))

        def compute(texts: list[str | None]) -> list[pa.Array]:
            parts = [aligner.align(run) for run in runs([t or "" for t in texts])]
            return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]

        return compute

    return add_columns(df, text, FIELDS, make)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(``a``, ``pair``, ``documents``): how many rows of ``align_texts`` hold each pair of ids linked.

    ``pair`` is null for the pair of an id and the one of the same bytes. Each task counts these in one
    vector, indexed by id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            new = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            new[: len(total)] += total
            total = new
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["a", "documents"])

    same = aligned.select("same_ids").mapInArrow(count, "a long, documents long").groupBy("a").agg(F.sum("documents").alias("documents"))
    other = aligned.select(F.explode("other_pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    return same.select("a", F.lit(None).cast("long").alias("pair"), "documents").union(
        other.select(F.shiftright("pair", 24), "pair", "documents"))


def with_agreement(aligned: DataFrame) -> DataFrame:
    """Add to the rows of ``align_texts`` how common their links are among all rows, and drop their lists.

    ``count_sum``: over the links, the number of rows that hold the same pair; ``n_best``: links whose
    pair is the commonest of its id in vocabulary a, ties included. The driver holds two numbers per id."""
    row, more_best, more_sum = (fresh(aligned, c) for c in ("_row", "_best", "_sum"))
    kept = materialize(without(aligned, ["n_best", "count_sum"]).withColumn(row, F.monotonically_increasing_id()), "alignments")
    counts = materialize(pair_counts(kept), "pair-counts")
    best = counts.groupBy("a").agg(F.max("documents").alias("best"), F.max(F.expr("if(pair is null, documents, 0)")).alias("same")).collect()
    most, same = np.zeros((2, 1 + max((r.a for r in best), default=0)), np.int64)
    for r in best:
        most[r.a], same[r.a] = r.best, r.same
    fields = [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]
    schema = T.StructType([*kept.drop("same_ids", "same_times", "other_pairs", "other_times").schema.fields, *fields])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = batch.column("same_ids"), batch.column("same_times").flatten().to_numpy().astype(np.int64)
            flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())
            sums = [np.diff(np.r_[0, np.cumsum(v)][ends], prepend=0) for v in (times * (same[flat] == most[flat]), times * same[flat])]
            columns = [batch.column(c) for c in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums)], names=schema.names)

    top = F.broadcast(aligned.sparkSession.createDataFrame([(r.a, r.best) for r in best], "a long, best long"))
    others = counts.where("pair is not null").join(top, "a").select("pair", "documents", (F.col("documents") == F.col("best")).cast("int").alias("is_best"))
    linked = kept.select(row, F.explode(F.arrays_zip("other_pairs", "other_times")).alias("link")).select(
        row, F.col("link.other_pairs").alias("pair"), F.col("link.other_times").alias("times"))
    more = linked.join(small(others), "pair").groupBy(row).agg(
        F.sum(F.expr("times * is_best")).alias(more_best), F.sum(F.expr("times * documents")).alias(more_sum))
    both = kept.drop("other_pairs", "other_times").mapInArrow(look_up, schema).join(more, row, "left")
    return both.select(*schema.names[:-3], *[(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_best", more_best), ("count_sum", more_sum))])


def document_alignments(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Align all documents in the byte-level and the piece vocabulary of a folder (default: TOKENIZER_DIR)."""
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    aligned = align_texts(read_documents(spark, data_dir, "doc_id", "text"), *contents).drop("text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = with_agreement(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
