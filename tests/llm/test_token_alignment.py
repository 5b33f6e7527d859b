"""Token alignment against a plain version that links tokens one by one."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from orderlens.llm import token_alignment


@pytest.fixture(scope="module")
def vocabularies() -> list[bytes]:
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return contents


# Invented texts, some deliberately corrupt.
TEXTS = ["The unbelievable tokenization of cats.", "The unbelievable tokenization of cats.", "die Straßenbahnhaltestelle  \n\t x", None, "", " ",
         "a▁b", "<|endoftext|> and </s>", "\x00\r\n<0x41>", "नमस्ते दुनिया, 東京 😀😀", "x" * 3000, "aaa aaaa aaaaa", "don't we'LL 12345 ₂½", "of cats " * 900]


def plain(texts: list[str | None], byte_level: bytes, pieces: bytes) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(byte_level.decode()), SentencePieceProcessor(model_proto=pieces)
    first.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    rows, documents = [], Counter()
    for text in texts:
        sides = []
        for ids, spell in (
            (first.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in first.id_to_token(i))),
            (second.encode(text or ""), lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
             else second.id_to_piece(i).replace("▁", " ").encode())):
            at, side = 0, []
            for i in ids:
                side.append((at, at := at + len(spell(i)), i))
            sides.append(side if text and b"".join(map(spell, ids)) == (" " + text).encode() else None)
        a, b = sides if None not in sides else ([], [])
        ends = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups = [[",".join(str(i) for lo, hi, i in side if start <= lo and hi <= end) for side in (a, b)] for start, end in zip([0, *ends], ends)]
        links = [(i, j) for lo, hi, i in a for start, end, j in b if lo < end and start < hi]
        documents.update(set(links))
        rows.append((len(a), len(b), ";".join(map("|".join, groups)), links))
    best: dict[int, int] = {}
    for (i, _), n in documents.items():
        best[i] = max(best.get(i, 0), n)
    return [(n_a, n_b, groups, len(links), sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links))
            for n_a, n_b, groups, links in rows]


def test_alignment_equals_plain_version(spark, vocabularies):
    table = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, Groups string, _row int")
    aligned = token_alignment.align_texts(table.repartition(3), *vocabularies)
    found = {r.doc_id: r for r in token_alignment.with_agreement(aligned).collect()}
    want = plain(TEXTS, *vocabularies)
    for i, row in enumerate(want):
        r = found[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) == row and r._row == i, TEXTS[i]
        assert r.n_groups == (row[2].count(";") + 1 if row[2] else 0)
    assert want[6][0] == 0 < want[7][0]
    assert token_alignment.with_agreement(token_alignment.align_texts(table.limit(0), *vocabularies)).count() == 0
