"""Personal data in texts: a semi-Markov conditional random field beside fixed patterns.

The field scores whole spans, not single tokens: a span's digits, separators, checksum and the
word before it say together what it is. Texts are searched around digits and at-signs; there every
span of bounded length is a candidate, and dynamic programming picks the best sequence of
entities and other tokens. E-mail addresses, IP addresses, card and phone numbers in their usual
forms are also found by patterns, whose spans always stand; secrets such as access tokens and
passwords have no usual form and are found by the field alone.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import add_columns, read_documents

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, str]

# ---- patterns ---------------------------------------------------------------------------------

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_domain = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_card = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_digits = re.compile(r"[0-9]").findall


def luhn(digits: list[str]) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four kinds in their usual forms, by start and then kind."""
    found: list[Span] = []
    last, after_at = 0, 0
    at = text.find("@")
    while at >= 0:
        low = max(last, after_at)
        start = low + len(text[low:at].rstrip(LOCAL))
        if start < at and (domain := _domain.match(text, at + 1)):
            last = domain.end()
            found.append((start, last, "email"))
        after_at = at + 1
        at = text.find("@", max(after_at, last))
    for m in _ip.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _card.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in _phone.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# ---- the random field -------------------------------------------------------------------------

LABELS = ("other", *KINDS, "secret")

# Tokens in the longest entity.
LONGEST = 24

# A long run of both letters and digits is one token.
_tokens = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16,}|[^\W\d_]+|[0-9]+|[^\S\n]|[^\w\s]|_|\n").finditer

# Tokens that the field reads at once; longer stretches are read in overlapping pieces.
PIECE = 10 * LONGEST

# What a stretch worth a look is built around.
_sign = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,}|[0-9]+|@|[(\[](?:at|dot)[)\]]|[:=]")
_secret_name = re.compile(r"(?i)(?:key|token|secret|passw\w*|pwd)[\"']?\s*$")
_value = re.compile(r"(?:[A-Za-z]{2,6}[_-])*(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_=!.-]+")

_clue = re.compile(r"(?i)(mail|e-mail|contact|write)|(ip|host|server|addr\w*)|(card|visa|karte|tarjeta|carte)|(tel|phone|call|fax|mobile|fon)|(key|token|secret|passw|pwd|bearer)|(sha|md5|hash|sum|commit)")


def span_features(text: str, start: int, end: int, before: str) -> list[str]:
    """What a whole span looks like, and whether the word before it is a clue."""
    span = text[start:end]
    digits = _digits(span)
    rest = re.sub(r"[A-Za-z0-9]", "", span)
    sizes = "-".join(str(min(5, len(d))) for d in re.findall("[0-9]+", span)[:6])
    octets = re.fullmatch(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})", span)
    clue = _clue.search(before)
    touches = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    given = bool(re.search(r"[:=]\s*[\"']?$", before))
    value = "other" if not _value.fullmatch(span) else "long" if len(span) >= 16 else "short"
    mail = re.fullmatch(r"[\w.+-]+ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+", span)
    return [
        "span", f"digits {min(20, len(digits))}", f"marks {''.join(sorted(set(rest)))[:6]}", f"sizes {sizes}",
        f"letters {any(map(str.isalpha, span))}", f"touches {touches}", f"mail {bool(mail)}",
        f"octets {bool(octets) and all(int(x) < 256 for x in octets.groups())}",
        f"luhn {14 <= len(digits) <= 19 and luhn(digits)}", f"first {'0' if span[0].isdigit() else span[0]}",
        f"clue {clue.lastindex if clue else 0}", f"value {value} {given} {clue.lastindex if clue else 0}",
    ]


class SpanField:
    """Weights of span features by label, and of one label following another."""

    def __init__(self, size: int = 2**12):
        self.size = size
        self.weights = np.zeros((size + 1, len(LABELS)))
        self.follows = np.zeros((len(LABELS), len(LABELS)))

    def spans(self, text: str) -> tuple[list[int], list[bool], list[tuple[int, int]], np.ndarray]:
        """Token edges, and per candidate whether it may be an entity, its first token and the one
        after its last, and the places of its features."""
        tokens = [m.span() for m in _tokens(text)]
        edges = [0, *(end for _, end in tokens)]
        found, rows = [], []
        for i, (start, end) in enumerate(tokens):
            found.append((i, i + 1))
            kind = "space" if text[start].isspace() else "0" if text[start].isdigit() else "a" if text[start].isalpha() else text[start]
            rows.append([self._place(f"token {kind}"), self._place(f"length {min(20, end - start)}")])
            if kind not in ("0", "a", "+", "("):
                continue
            before = text[max(0, start - 12) : start]
            for j in range(i, min(len(tokens), i + LONGEST)):
                last = text[tokens[j][1] - 1]
                if last.isalnum() and tokens[j][1] - start >= 7:
                    found.append((i, j + 1))
                    rows.append([-1 - self._place(f) for f in span_features(text, start, tokens[j][1], before)])
        places = np.full((len(rows), 12), self.size)
        for k, row in enumerate(rows):
            places[k, : len(row)] = [p if p >= 0 else -1 - p for p in row]
        return edges, [len(r) > 2 for r in rows], found, places

    def _place(self, feature: str) -> int:
        return crc32(feature.encode()) % self.size

    def _scores(self, entity: list[bool], places: np.ndarray) -> np.ndarray:
        """Score of each candidate as each label; only entities span several tokens."""
        scores = self.weights[places].sum(axis=1)
        entity = np.array(entity)
        scores[entity, 0] = -1e9
        scores[~entity, 1:] = -1e9
        return scores

    def find(self, text: str) -> list[Span]:
        """The entities of the best sequence."""
        edges, entity, found, places = self.spans(text)
        if not any(entity):
            return []
        scores = self._scores(entity, places)
        ending: list[list[int]] = [[] for _ in edges]
        for k, (_, j) in enumerate(found):
            ending[j].append(k)
        best, come, back = np.full((len(edges), len(LABELS)), -1e18), np.zeros((len(edges), len(LABELS))), {}
        best[0, 0] = 0
        come[0] = (best[0][:, None] + self.follows).max(axis=0)
        for j in range(1, len(edges)):
            ks = ending[j]
            totals = come[[found[k][0] for k in ks]] + scores[ks]
            picked = totals.argmax(axis=0)
            best[j] = totals[picked, range(len(LABELS))]
            back[j] = [ks[p] for p in picked]
            come[j] = (best[j][:, None] + self.follows).max(axis=0)
        out, j, label = [], len(edges) - 1, int(best[-1].argmax())
        while j > 0:
            i = found[back[j][label]][0]
            if label:
                out.append((edges[i], edges[j], LABELS[label]))
            j, label = i, int((best[i] + self.follows[:, label]).argmax())
        return out[::-1]

    def learn(self, examples: list[tuple[str, list[Span]]], epochs: int = 6, rate: float = 0.3) -> None:
        """Raise the likelihood of the marked sequences by stochastic gradient steps."""
        seen = []
        for text, marked in examples:
            edges, entity, found, places = self.spans(text)
            true = {(edges.index(a), edges.index(b)): LABELS.index(kind) for a, b, kind in marked}
            inside = {t for i, j in true for t in range(i, j)}
            gold = [(k, true[s]) if e and s in true else (k, 0) for k, (s, e) in enumerate(zip(found, entity, strict=True))
                    if (e and s in true) or (not e and s[0] not in inside)]
            seen.append((len(edges), entity, np.array(found), places, sorted(gold, key=lambda g: found[g[0]])))
        for epoch in range(epochs):
            for n, entity, found, places, gold in seen:
                self._step(n, self._scores(entity, places), found, places, gold, rate / (1 + epoch))

    def _step(self, n: int, scores: np.ndarray, found: np.ndarray, places: np.ndarray, gold: list, rate: float) -> None:
        forward, backward = np.full((n, len(LABELS)), -1e18), np.full((n, len(LABELS)), -1e18)
        forward[0, 0], backward[-1] = 0, 0
        enter = np.zeros((n, len(LABELS)))
        enter[0] = np.logaddexp.reduce(forward[0][:, None] + self.follows)
        by_end, by_start = np.argsort(found[:, 1], kind="stable"), np.argsort(found[:, 0], kind="stable")
        ends, starts = np.searchsorted(found[by_end, 1], np.arange(n + 1)), np.searchsorted(found[by_start, 0], np.arange(n + 1))
        for j in range(1, n):
            ks = by_end[ends[j] : ends[j + 1]]
            forward[j] = np.logaddexp.reduce(enter[found[ks, 0]] + scores[ks])
            enter[j] = np.logaddexp.reduce(forward[j][:, None] + self.follows)
        leave = np.zeros((n, len(LABELS)))
        for i in range(n - 2, -1, -1):
            ks = by_start[starts[i] : starts[i + 1]]
            leave[i] = np.logaddexp.reduce(scores[ks] + backward[found[ks, 1]])
            backward[i] = np.logaddexp.reduce(self.follows + leave[i], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        slope = -np.exp(np.minimum(0, enter[found[:, 0]] + scores + backward[found[:, 1]] - total))
        follow = -sum(np.exp(np.minimum(0, forward[i][:, None] + self.follows + leave[i] - total)) for i in range(n - 1))
        label = 0
        for k, after in gold:
            slope[k, after] += 1
            follow[label, after] += 1
            label = after
        np.add.at(self.weights, places, rate * slope[:, None, :])
        self.weights[self.size] = 0
        self.follows += rate * follow


def invented_examples(n: int, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """Stretches of text with invented personal data, and with numbers that are none."""
    pick = np.random.default_rng(seed)
    one = lambda *options: options[pick.integers(len(options))]
    number = lambda size: "".join(map(str, pick.integers(0, 10, size)))
    word = lambda: "".join(one(*"abdeghilmnorstu") for _ in range(pick.integers(2, 8)))

    def card(valid: bool) -> str:
        digits = one("4", "5") + number(14)
        check = next(c for c in "0123456789" if luhn([*digits, c]) == valid)
        full = digits + check
        return one(full, "-".join(full[i : i + 4] for i in range(0, 16, 4)), ".".join(full[i : i + 4] for i in range(0, 16, 4)))

    def mixed(size: int, signs: str = "0123456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ") -> str:
        return "".join(one(*signs) for _ in range(size - 2)) + "7e"

    def entity(kind: str) -> str:
        if kind == "secret":
            return one(mixed(40, "0123456789abcdef"), mixed(one(20, 32, 64)), f"{one('sk', 'pk', 'ghp')}{one('-', '_')}{mixed(36)}", mixed(one(9, 12)))
        if kind == "email":
            at, dot = one(("@", "."), ("@", "."), (" (at) ", "."), (" [at] ", " [dot] "), ("(at)", "(dot)"))
            return f"{word()}{one('.', '_', '')}{one(number(2), word())}{at}{word()}{dot}{one('com', 'org', 'net', 'de')}"
        if kind == "ip":
            return ".".join(str(pick.integers(1, 256)) for _ in range(4))
        if kind == "card":
            return card(True)
        area, a, b = number(3), number(3), number(4)
        return one(f"+1 ({area}) {a}-{b}", f"({area}) {a}-{b}", f"+49 {area} {a}{b}", f"{area}-{a}-{b}", f"+33 {area} {a} {b}")

    def nothing() -> str:
        return one(card(False), number(one(1, 2, 4, 6, 8, 12, 16, 18)), f"{number(1)}.{number(1)}", f"{number(1)}.{number(2)}.{number(1)}",
                   f"20{number(2)}-0{number(1)}-1{number(1)}", f"{number(2)}:{number(2)}", f"{number(1)},{number(3)}.{number(2)}",
                   f"{one('sha1', 'commit', 'md5', 'checksum')}{one(' ', ': ', ' = ')}{mixed(40, '0123456789abcdef')}", f"{word()}{number(2)}", f"{one('300', '612')}.{number(3)}.1.2")

    out = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(pick.integers(1, 4)):
            text += one("", f"{word()} ", f"{one('tel', 'mail', 'card', 'ip', 'id', 'order')}{one(':', '')} ")
            kind = one(*LABELS[1:], "none", "none", "none")
            piece = nothing() if kind == "none" else entity(kind)
            if kind == "secret":
                quote = one("", '"', "'")
                text += one("token", "api_key", "secret", "password", "access_token", "key") + one(" = ", "=", ": ", ":") + quote
            if kind != "none":
                spans.append((len(text), len(text) + len(piece), kind))
            text += piece + (quote if kind == "secret" else "") + one(" ", " ", ", ", "### ", ". ", "!! ")
        out.append((text.rstrip(), spans))
    return out


@cache
def trained_field() -> SpanField:
    """The field, trained once per process on invented examples."""
    field = SpanField()
    field.learn(invented_examples(700))
    return field


# ---- on Spark ---------------------------------------------------------------------------------


def stretches(text: str, covered: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Parts of lines that may hold an entity outside the ``covered`` spans (sorted by start).

    Each sign brings its word and the one before it, and a spelt or plain at-sign or dot also the
    one after it; what touches is one stretch. The patterns find every IP address, so an entity
    they leave has an at-sign, at least seven digits, a long run of letters and digits, or a
    name such as "password" and a colon or equals sign before it."""
    start = end = digits = done = k = 0
    mail = False
    for sign in _sign.finditer(text):
        a, b = sign.span()
        while k < len(covered) and covered[k][0] <= a:
            done = max(done, covered[k][1])
            k += 1
        if b <= done:
            continue
        if sign[0] in ":=" and not _secret_name.search(text, max(0, a - 16), a):
            continue
        if sign[0].isalpha() and not _digits(sign[0]):
            continue
        number = sign[0].isdigit()
        left = text[max(0, a - 80) : a].rpartition("\n")[2]
        words = left.rsplit(None, 2)
        low = a - len(left) + (len(words[0]) if len(words) == 3 else 0)
        right = text[a : b + 120].partition("\n")[0]
        words = right.split(None, 1 if number else 2)
        high = max(b, a + len(right) - (len(words[-1]) if len(words) == (2 if number else 3) else 0))
        if low > end:
            if mail or digits >= 7:
                yield start, end
            start, digits, mail = low, 0, False
        end = max(end, high)
        digits += (b - a) * number
        mail = mail or not number
    if mail or digits >= 7:
        yield start, end


def field_spans(text: str, start: int, end: int, field: SpanField) -> Iterator[Span]:
    """What the field finds in a stretch of any length.

    Pieces overlap by twice the longest entity, and each entity is taken from the piece that has
    as many tokens as that on both sides of its start."""
    edges = [start, *(m.end() for m in _tokens(text, start, end))]
    first, done = 0, start
    while True:
        last = first + PIECE >= len(edges) - 1
        stop = len(edges) - 1 if last else first + PIECE
        low = first + LONGEST if first else 0
        for a, b, kind in field.find(text[edges[first] : edges[stop]]):
            a, b = a + edges[first], b + edges[first]
            if a >= done and low <= bisect_left(edges, a) and (last or a < edges[stop - LONGEST]):
                yield a, b, kind
                done = b
        if last:
            return
        first = stop - 2 * LONGEST


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans by the patterns, and these with what the field finds elsewhere in the text."""
    base = pattern_spans(text)
    covered = [s[:2] for s in base]
    more = []
    for start, end in stretches(text, covered):
        near = [(a, b) for a, b in covered if a < end and b > start]
        more += [s for s in field_spans(text, start, end, field) if not any(x < s[1] and y > s[0] for x, y in near)]
    return base, sorted(base + more, key=lambda s: (s[0], LABELS.index(s[2])))


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the personal data of each whole text.

    New columns, replacing input columns of the same names: ``pattern_spans`` and ``spans`` (these
    and what the random field adds), arrays of ``start``, ``end`` (exclusive, in code points) and
    ``kind``, by start and then kind. Spans of different kinds may overlap. A null or empty text
    has empty arrays; repeated rows get the same spans."""
    shared = df.sparkSession.sparkContext.broadcast((trained_field().weights, trained_field().follows))

    def make():
        field = SpanField()
        field.weights, field.follows = shared.value
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

        def compute(texts: list[str | None]) -> list[pa.Array]:
            found = [all_spans(t, field) if t else ([], []) for t in texts]
            row = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
            return [pa.array([row(f[i]) for f in found], kind) for i in (0, 1)]

        return compute

    kind = T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())
    ]))
    return add_columns(df, text, [T.StructField("pattern_spans", kind), T.StructField("spans", kind)], make)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    done = F.aggregate(spans, start, lambda a, s: F.when(s["start"] < a["end"], a).otherwise(F.struct(
        F.concat(a["text"], F.substring(text, a["end"] + 1, s["start"] - a["end"]), F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("text"),
        s["end"].alias("end"),
    )), lambda a: F.concat(a["text"], F.substring(text, a["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many spans of each kind the patterns find, their digest, and all spans with their number."""
    found = find_personal_data(read_documents(spark, data_dir, "doc_id", "text"))

    def spelt(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in KINDS], F.size("spans").cast("long").alias("n_spans"), F.sha2(spelt("pattern_spans").cast("binary"), 256).alias("base_sha256"),
        spelt("spans").alias("spans"),
    )
