"""Quality rules that clean line by line first and then judge what is left of a document.

Column expressions only: every text is handled inside its row, nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import let, read_documents, without

BLANKS = r"[\x20\x09-\x0D]+"

# A document is rejected if its good lines hold less than this share of its characters.
LEAST_KEPT = 0.5

# Separators of menus and breadcrumbs; a line with two or more of them, each between blanks.
NAVIGATION = r"(?s)(?:^|\s)[|»›·>/](?:\s.*\s|\s)[|»›·>/](?:\s|$)"

# Wording of page furniture, in the languages of the corpus.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|accept (?:all )?cookies"
    r"|enable javascript|click here|read more|sign (?:in|up)|log ?in to|subscribe to our|share (?:this|on)"
    r"|tous droits réservés|mentions légales|alle rechte vorbehalten|datenschutzerklärung"
    r"|todos los derechos reservados|política de privacidad)\b"
)

# Lines end like sentences, headings' colons and closing quotes or brackets included: with Latin, Greek
# and Cyrillic, full-width, Indic, Arabic, Armenian, Ethiopic, Khmer, Burmese or Tibetan signs. Thai and
# Lao have no such sign, so their lines end with a letter.
SENTENCE_END = r"(?:[.!?…:;。！？：；।॥؟۔؛։።។။།][\"'”’»)\]」』）]*|[\p{IsThai}\p{IsLao}])$"

# Words that end in stray symbols or doubled marks.
NOISY_WORD = r"[#*$%&|<>^~=]{2,}|[!?]{2,}"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _twins(ordered: Column, same, place) -> Column:
    """Places of elements that equal a neighbour, in an array where equal ones are neighbours."""
    pairs = let(ordered, lambda s: F.zip_with(
        s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(same(a, b), F.array(place(a), place(b)))
    ))
    return F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull())))


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text.

    Each window is first one number, 36 bits of its hash above 28 bits of its place, because
    numbers sort fast; only windows that look repeated are compared by their words."""

    def count(ws: Column) -> Column:
        numbers = F.transform(F.sequence(F.lit(0), F.size(ws) - 3), lambda i: F.shiftleft(
            F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)), 28).bitwiseOR(i.cast("long")))
        alike = _twins(
            F.sort_array(numbers), lambda a, b: F.shiftright(a, 28) == F.shiftright(b, 28),
            lambda x: x.bitwiseAND(F.lit(2**28 - 1)).cast("int"),
        )
        windows = F.transform(alike, lambda i: F.struct(F.slice(ws, i + 1, 3).alias("words"), i.alias("i")))
        starts = F.sort_array(_twins(F.sort_array(windows), lambda a, b: a["words"] == b["words"], lambda x: x["i"]))
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            starts, none,
            lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end")),
            lambda a: a["n"],
        )

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(words, count)).cast("long")


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose: ends like a sentence, is no menu, no page furniture (which
    is short), and at most a tenth of its words carry stray symbols."""
    furniture = (F.length(line) <= 200) & line.rlike(BOILERPLATE)
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    noisy = line.rlike(NOISY_WORD) & (F.regexp_count(line, F.lit(NOISY_WORD)) * 10 > n_words)
    return F.right(F.rtrim(line, F.lit("\x20\x09\x0B\x0C\x0D")), F.lit(5)).rlike(SENTENCE_END) & ~line.rlike(NAVIGATION) & ~furniture & ~noisy


def clean_lines(df: DataFrame, text: str = "text") -> DataFrame:
    """Judge each line of a text, drop those that fail, and judge the document by what is left.

    New columns, replacing input columns of the same names: ``clean_text`` (the lines that
    pass), ``kept_share`` (their share of the characters of all lines with a word, from 0 to 1)
    and ``lines_kept`` (that share is at least ``LEAST_KEPT``). A null, empty or blank text has
    an empty ``clean_text``, share 0, and is not kept. Repeated rows are judged alike."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.length(F.trim(x)) > 0)
    def length(some: Column) -> Column:
        return F.aggregate(some, F.lit(0).cast("long"), lambda n, x: n + F.length(x))

    judged = without(df, ["clean_text", "kept_share", "lines_kept"]).withColumn("clean_text", let(
        lines, lambda all_lines: let(F.filter(all_lines, line_passes), lambda good: F.struct(
            F.array_join(good, "\n").alias("text"), length(good).alias("kept"), length(all_lines).alias("all")
        ))
    ))
    share = F.coalesce(F.col("clean_text.kept") / F.nullif(F.col("clean_text.all"), F.lit(0)), F.lit(0.0))
    return judged.withColumns({"kept_share": share, "lines_kept": share >= LEAST_KEPT}).withColumn(
        "clean_text", F.col("clean_text.text")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document: too short or repetitive texts fail, others are
    kept if enough of their lines pass the line rules."""
    docs = read_documents(spark, data_dir, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    text, words = F.col("text"), words_of(F.col("text"))

    def counts(ws: Column) -> Column:
        full_lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(ws).alias("n_repeat_words"),
        )

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = clean_lines(docs).select("doc_id", let(words, counts).alias("c"), "lines_kept", "kept_share")
    return counted.select("doc_id", "c.*", "lines_kept", "kept_share").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("lines_kept")).alias("kept"), "kept_share",
    )
