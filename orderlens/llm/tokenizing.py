"""Encoding to token ids and decoding back, for merge-type (BPE) SentencePiece vocabularies.

A text is encoded by an agenda: all adjacent pairs of symbols that form a piece wait in it, the
best-scored (then leftmost) pair is merged, and the pairs that the merge creates join the agenda. No piece of a word-splitting vocabulary runs from a word into the next space, so every
run of spaces with its word is merged on its own and its ids are remembered by the worker.

Words that were not yet known are encoded by the sentencepiece library too. Other ids there mean
that the vocabulary is not of this type, and end the job.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import add_columns, read_documents

SPACE = "▁"

# Encoded words remembered per worker (about 250 bytes each); the memory is emptied when full.
WORDS_REMEMBERED = 250_000

# New words encoded at a time: it bounds the memory of a worker's first texts, whose words are all new.
WORDS_AT_ONCE = 10_000

# Words of at most this many characters are merged many at a time, longer ones each with a heap.
SHORT_WORD = 40

# Stands for "no piece" in an agenda; greater than every rank and place.
NO_MERGE = np.int64(2**62)


class MergeEncoder:
    """Token ids of texts by score-ordered merging; ``model`` is the content of a .model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        sp, ids = self.library, range(self.library.get_piece_size())
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.pieces = {sp.id_to_piece(i): (-sp.get_score(i), i) for i in plain}
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}
        self.text_of = {i: sp.id_to_piece(i) for i in plain}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        crosses = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces)
        self.split = re.compile(r"(?s).+" if crosses else f"{SPACE}+[^{SPACE}]*").findall
        self.known: dict[str, tuple[bytes, str]] = {}
        self.letters = {p for p in self.pieces if len(p) == 1}
        self.piece_of_letter = np.zeros(0x110000, np.int32)
        for p in self.letters:
            self.piece_of_letter[ord(p)] = self.pieces[p][1]
        # Pairs of pieces that form a piece: their ids, and the rank and id of what they form.
        ranks = {score: rank for rank, score in enumerate(sorted({score for score, _ in self.pieces.values()}))}
        pairs = sorted(
            ((self.pieces[p[:k]][1] << 32) + self.pieces[p[k:]][1], (ranks[self.pieces[p][0]] << 32) + self.pieces[p][1])
            for p in self.pieces for k in range(1, len(p)) if p[:k] in self.pieces and p[k:] in self.pieces
        )
        self.pair_keys, self.pair_merges = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def merge(self, word: str) -> list[int]:
        """Ids of one run of symbols."""
        symbols, find = list(word), self.pieces.get
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        symbols.append("")  # stands behind the last symbol and never merges
        pairs = enumerate(map("".join, zip(symbols, symbols[1:])))
        agenda = [(found[0], left, left + 1, pair) for left, pair in pairs if left < size - 1 and (found := find(pair))]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged with another neighbour meanwhile
            following, previous = after[right], before[left]
            symbols[left], symbols[right] = pair, ""
            after[left], after[right], before[following] = following, -1, left
            if following < size and (found := find(joined := pair + symbols[following])):
                heapq.heappush(agenda, (found[0], left, following, joined))
            if previous >= 0 and (found := find(joined := symbols[previous] + pair)):
                heapq.heappush(agenda, (found[0], previous, left, joined))
        out: list[int] = []
        for s in filter(None, symbols):
            if found := find(s):
                out.append(found[1])
            elif self.bytes:
                out += [self.bytes[b] for b in s.encode()]
            else:
                out.append(self.library.unk_id())
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of ids; begin and end ids have none, wrong bytes become U+FFFD."""
        return self._spelt(ids).replace(SPACE, " ").removeprefix(" ")

    def _spelt(self, ids: list[int]) -> str:
        try:
            return "".join(map(self.text_of.__getitem__, ids))
        except KeyError:
            pass  # bytes or special ids among them
        parts, raw = [], bytearray()
        for i in ids:
            if (piece := self.text_of.get(i)) is None and i in self.byte_of:
                raw.append(self.byte_of[i])
                continue
            if raw:
                parts.append(raw.decode("utf-8", "replace"))
                raw.clear()
            parts.append(piece or (" ⁇ " if i == self.library.unk_id() else ""))
        return "".join(parts) + raw.decode("utf-8", "replace")

    def merge_together(self, words: list[str]) -> list[bytes]:
        """Packed ids of many short words: one agenda row per word, one merge per word and step.

        Every character must be a piece of its own."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols, owner = self.piece_of_letter[letters].astype(np.int64), np.repeat(np.arange(len(words)), lengths)
        joined, places = self._offers(symbols[:-1], symbols[1:]), np.arange(len(symbols))
        agenda = np.append(np.where(owner[:-1] == owner[1:], joined, NO_MERGE), NO_MERGE)
        done_ids, done_owner = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            # The rank in the high bits and the place in the low ones: the least is the next merge.
            best = np.minimum.reduceat((agenda >> 32 << 32) + places[: len(symbols)], starts)
            merges = best < NO_MERGE
            left = best[merges] & 0xFFFFFFFF
            symbols[left] = agenda[left] & 0xFFFFFFFF
            stays = np.repeat(merges, np.diff(starts, append=len(symbols)))
            done_ids.append(symbols[~stays])
            done_owner.append(owner[~stays])
            stays[left + 1] = False
            changed = (np.cumsum(stays) - 1)[left]
            symbols, owner, agenda = symbols[stays], owner[stays], agenda[stays]
            for at in (changed[changed > 0] - 1, changed):
                after = np.minimum(at + 1, len(symbols) - 1)
                pair = (owner[at] == owner[after]) & (at != after)
                agenda[at] = np.where(pair, self._offers(symbols[at], symbols[after]), NO_MERGE)
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        packed = np.concatenate(done_ids)[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _offers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of pieces the rank of their merge and the piece it gives, or NO_MERGE."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_merges[at], NO_MERGE)

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet, and hold their ids against the library's."""
        short = [w for w in words if len(w) <= SHORT_WORD and self.letters.issuperset(w)]
        new = dict(zip(short, self.merge_together(short))) if short else {}
        for w in words:
            if w not in new:
                new[w] = array("I", self.merge(w)).tobytes()
        # The library puts a space before each text, but none before an empty one.
        theirs = self.library.encode([w[1:] for w in new if w != SPACE], num_threads=1)
        if b"".join(ids for w, ids in new.items() if w != SPACE) != array("I", chain.from_iterable(theirs)).tobytes():
            raise ValueError("the vocabulary is not of the merge type, or normalises texts")
        for w, ids in new.items():
            spelt = self._spelt(memoryview(ids).cast("I"))
            self.known[w] = ids, w if spelt == w else spelt

    def __call__(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Per text its packed ids, without begin and end, and the text decoded from them."""
        split = [self.split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        for start in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[start:start + WORDS_AT_ONCE])
        out = []
        for words in split:
            ids, spelt = zip(*map(self.known.__getitem__, words)) if words else ((), ())
            out.append((b"".join(ids), "".join(spelt).replace(SPACE, " ")[1:]))
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        return out


def encode_texts(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add to each row the token ids of its whole text, and what they decode to.

    ``model``: content of a SentencePiece model file of the merge (BPE) type that leaves texts
    as they are (no normalisation besides the leading space). New columns, replacing input
    columns of the same names:

    * ``token_ids`` binary: little-endian unsigned 32-bit ids with the begin and end id, as in
      packed token files (``numpy.frombuffer(token_ids, "<u4")``);
    * ``decoded`` string: the text that the ids decode to.

    A null text counts as empty: it gets the begin and end id only. Rows are independent, so
    repeated rows, ties and empty tables need no rule."""
    # A worker loads the broadcast dictionary once and keeps it, so the encoder put into it, with
    # the words it remembers, serves all later tasks of that worker.
    shared = df.sparkSession.sparkContext.broadcast({"model": model})

    def make():
        state = shared.value
        encoder = state.get("encoder") or state.setdefault("encoder", MergeEncoder(state["model"]))
        begin, end = (array("I", [i]).tobytes() for i in (encoder.library.bos_id(), encoder.library.eos_id()))

        def compute(texts: list[str | None]) -> list[pa.Array]:
            done = encoder([t or "" for t in texts])
            packed = pa.array([begin + ids + end for ids, _ in done], pa.binary())
            return [packed, pa.array([t for _, t in done], pa.string())]

        return compute

    fields = [T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return add_columns(df, text, fields, make)


def token_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode all documents; per document, the number of ids and digests of ids and decoded text.

    ``model_path`` defaults to the BPE piece model in the folder that TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        encoded = encode_texts(read_documents(spark, data_dir, "doc_id", "text"), file.read())
    return encoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
