"""Find documents that hold items of a benchmark, by MinHash containment search.

The items are put into partitions by their number of shingles. In a partition each item is
represented by its least shingle hashes, as many as its partition needs so that a document that
contains enough of any item of that size must hold at least one of them. Documents of any length
are looked up by their own hashes, so a short item is found inside a long text. Each candidate is
verified on the shingles themselves. Column expressions and joins only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import let, read_documents, small
from orderlens.llm.licenses import words_of
from orderlens.session import materialize

SHINGLE_WORDS = 5


def _shingles(text: Column, make) -> Column:
    """``make(words, start)`` for each distinct shingle of a text; none for fewer than five words."""
    return let(words_of(text), lambda ws: F.when(F.size(ws) >= SHINGLE_WORDS, F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.size(ws) - SHINGLE_WORDS), lambda i: make(ws, i))
    )))


def _hash(words: Column, start: Column) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(SHINGLE_WORDS)])


def _spelt(words: Column, start: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, SHINGLE_WORDS), " ")


def item_sketches(items: DataFrame, percent: int) -> DataFrame:
    """(item_id, hash, least_hits) for the hashes that represent each item.

    Partition p holds the items of 2**(p-1)+1 to 2**p shingles. A document with ``percent``
    hundredths of an item lacks at most the rest, so one hash more than the rest of the
    partition's largest size is enough, and ``least_hits`` of them must be found."""
    sized = items.select("item_id", F.sort_array(_shingles(F.col("text"), _hash)).alias("hashes")).where("hashes is not null")
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes")))).cast("int")
    kept = F.least(F.size("hashes"), F.floor(largest * (100 - percent) / 100).cast("int") + 1)
    may_lack = F.floor(F.size("hashes") * (100 - percent) / 100)
    return sized.select(
        "item_id", F.explode(F.slice("hashes", F.lit(1), kept)).alias("hash"), (kept - may_lack).alias("least_hits")
    ).distinct()


def _runs(text: Column, length: Column) -> Column:
    """Each distinct run of ``length`` words of a text, spelt out."""
    return let(words_of(text), lambda ws: F.when(F.size(ws) >= length, F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.size(ws) - length), lambda i: F.array_join(F.slice(ws, i + 1, length), " "))
    )))


def find_short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """As ``find_items``, for items of one to four words: their words must stand together in the document."""
    sized = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words").between(1, SHINGLE_WORDS - 1))
    short = materialize(sized.select("item_id", F.size("words").alias("length"), F.array_join("words", " ").alias("run")), "short-items")
    lengths = [r.length for r in short.select("length").distinct().collect()]  # four at most
    looked_up = docs.select("doc_id", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("length"), "text").select(
        "doc_id", F.explode(_runs(F.col("text"), F.col("length"))).alias("run"))
    found = looked_up.join(small(short.select("item_id", "run")), "run").where("doc_id is not null and item_id is not null")
    one = F.lit(1).cast("long")
    return found.select("doc_id", "item_id", one.alias("n_shared"), one.alias("n_shingles"), F.lit(1.0).alias("containment")).distinct()


def find_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of a document (``doc_id``, ``text``) and an item (``item_id``, ``text``) it holds.

    A document holds an item if it has at least ``percent`` hundredths of the item's distinct
    five-word shingles, anywhere in the text; case and punctuation don't count. Returns
    ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` (of the item) and ``containment``.
    An item of fewer than five words counts as one shingle. Texts that are null or have no words hold
    nothing and are found nowhere. Rows without an id are left out; rows that share an id count as one
    document or item."""
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text").dropna().distinct()
    looked_up = docs.select("doc_id", F.explode(_shingles(F.col("text"), _hash)).alias("hash"))
    hits = looked_up.join(small(item_sketches(items, percent)), "hash")
    pairs = hits.groupBy("doc_id", "item_id").agg(F.count_distinct("hash").alias("hits"), F.min("least_hits").alias("least_hits"))
    pairs = materialize(pairs.where("hits >= least_hits").select("doc_id", "item_id"), "suspected-pairs")

    wanted = items.select("item_id", F.explode(_shingles(F.col("text"), _spelt)).alias("shingle")).distinct()
    sizes = wanted.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    suspects = docs.join(small(pairs.select("doc_id").distinct()), "doc_id", "left_semi")
    shared = suspects.select("doc_id", F.explode(_shingles(F.col("text"), _spelt)).alias("shingle")).join(small(wanted), "shingle")
    found = (
        shared.groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("n_shared"))
        .join(small(sizes), "item_id").where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
        .join(pairs, ["doc_id", "item_id"], "left_semi")
        .select("doc_id", "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
    )
    return found.union(find_short_items(docs, items))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark table, with the item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return find_items(read_documents(spark, data_dir), items)
