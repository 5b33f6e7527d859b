"""Corpus operators against plain Python versions, on small invented rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pytest

from orderlens.llm import (
    archives,
    decontamination,
    languages,
    licenses,
    line_rules,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    tokenizing,
)
from orderlens.operators.components import components

WORDS = "the of and river stone house green walks under bright morning paper window old road sings".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 9)) * rng.randint(0, 1) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    base = prose(1, 120)
    return [None, "", " \n\t", "one", base, base, base.replace("river", "lake", 1), prose(2, 3000), base + " " + prose(3, 60),
            "word " * 400, "x" * 5000, "é日😀" * 90, prose(4, 40) + "\n" + prose(4, 40)]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    """The odd texts, with columns named like those that operators add."""
    rows = [(i, t, "en", float(i), "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, Kept string")


def test_encoding_equals_library(docs, odd_texts):
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = SentencePieceProcessor(model_proto=model)
    texts = [*odd_texts, " a  b ▁c ", "\x00\r\n<s> <0x41>", "a" * 300]
    frame = docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in tokenizing.encode_texts(frame, model).collect():
        want = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want)
    assert tokenizing.encode_texts(docs.limit(0), model).count() == 0


def test_new_words_are_encoded_in_groups(monkeypatch):
    """However many new words a worker's first texts hold, few are encoded at a time; the ids are the same."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder, whole = (tokenizing.MergeEncoder(model) for model in [file.read()] * 2)
    texts, sizes, learn = ["one two three four five", "six seven  eight", ""], [], encoder.learn
    want = whole(texts)
    monkeypatch.setattr(tokenizing, "WORDS_AT_ONCE", 3)
    monkeypatch.setattr(encoder, "learn", lambda words: (sizes.append(len(words)), learn(words)))
    assert encoder(texts) == want
    assert max(sizes) == 3 and sum(sizes) == len(whole.known)


def test_near_duplicates_equal_brute_force(docs, odd_texts):
    sets = []
    for text in odd_texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(sets))] == group
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def changed(words: list[str], places: Sequence[int], mark: str) -> list[str]:
    return [f"{mark}x{i}" if i in places else w for i, w in enumerate(words)]


def test_near_duplicates_in_crowded_regions_equal_brute_force(spark):
    # Copies are like their original (0.88), whose id is not the least, but not like each other (0.78).
    original = prose(61, 400).split()
    texts = [changed(original, random.Random(i).sample(range(5, 395, 5), 5), f"c{i}") for i in range(300)]
    texts[150] = original
    # Pages that share three quarters of their words; every tenth has a slightly changed copy.
    frame = prose(62, 300).split()
    for i in range(400):
        page = frame + prose(1000 + i, 100).split()
        texts += [page, changed(page, range(310, 400, 30), f"p{i}")] if i % 10 == 0 else [page]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * (common := len(one & sets[j])) >= 85 * (len(one) + len(sets[j]) - common):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(df, percent=85).collect()}
    assert found == dict(enumerate(group))
    assert group[:300] == [0] * 300


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_benchmark_items_are_found_inside_long_texts(spark):
    item, short = prose(50, 30), "only four words here"
    near = " ".join(w if i != 2 else "other" for i, w in enumerate(item.split()))
    texts = [prose(51, 2000) + " " + item.upper() + " " + prose(52, 900), near, " ".join(item.split()[:15]), short, None, prose(53, 500)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, short), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_items(frame, items).collect()}
    assert set(found) == {(0, 1), (1, 1), (3, 2)} and found[0, 1] == found[3, 2] == 1.0 and 0.8 <= found[1, 1] < 1
    assert decontamination.find_items(frame, items.limit(0)).count() == 0


@pytest.mark.parametrize("indexed", [1, 20_000])
def test_repeated_passages_equal_brute_force(docs, odd_texts, indexed):
    texts = [(t or "").encode() for t in odd_texts]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for row in repeated_passages.remove_repeated(docs, indexed=indexed).collect():
        text = texts[row.doc_id]
        marks = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                marks[i : i + 200] = b"\1" * 200
        assert row.kept == bytes(c for c, m in zip(text, marks, strict=True) if not m)
        assert [(r.start, r.end) for r in row.removed] == [m.span() for m in re.finditer(b"\1+", bytes(marks))]


def test_line_rules(docs, odd_texts, spark):
    for row in docs.select("doc_id", line_rules.repeated_words(line_rules.words_of(docs.text)).alias("n")).collect():
        words = (odd_texts[row.doc_id] or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n or 0) == len(covered)
    text = "A good line of plain text ends here.\nHome | News | Sport\nAll rights reserved.\nBad### words$$$ here***.\n"
    cleaned = line_rules.clean_lines(spark.createDataFrame([(text, 1), (None, 2), ("", 3)], "text string, clean_text int")).collect()
    assert cleaned[0].clean_text == "A good line of plain text ends here." and not cleaned[0].lines_kept
    assert [(r.clean_text, r.kept_share) for r in cleaned[1:]] == [("", 0.0)] * 2


def test_lines_of_other_scripts_are_prose_too(spark):
    good = ["यह एक साधारण वाक्य है।", "هل هذه جملة عادية؟", "یہ ایک عام جملہ ہے۔", "นี่คือประโยคธรรมดา", "「これは普通の文です。」", "A line with a tab at its end.\t"]
    bad = ["यह एक शीर्षक", "عنوان قصير", "Home", "A heading\t"]
    rows = line_rules.clean_lines(spark.createDataFrame([(t, t in good) for t in good + bad], "text string, good boolean")).collect()
    assert all(r.lines_kept == r.good for r in rows), [r.text for r in rows if r.lines_kept != r.good]


def test_licenses(spark):
    mit = licenses.TEMPLATES[0][1]
    texts = ["Some code.\n" + mit + "\nmore", "under the Apache License, and the MIT license", "a licence for cats", None, ""]
    rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [t.label for t in rows[0].templates] == ["mit"] and not rows[0].named
    assert [(n.label, n.word) for n in rows[1].named] == [("apache", 2), ("mit", 6)]
    assert all(not r.named and not r.templates for r in rows[2:]) and rows[3].n_words == 0


def test_languages_are_told_apart_on_unseen_words(spark):
    rng = random.Random(3)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["ße", "sch", "ung", "ein"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(40))
    train = spark.createDataFrame([(text(lang), lang) for lang in ("aa", "bb") * 30] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = languages.train(train)
    asked = [(text(lang), lang) for lang in ("aa", "bb") * 20] + [(None, "und"), ("12 ?!", "und"), ("½ ²", "und"), ("", "und")]
    for row in languages.identify(spark.createDataFrame(asked, "text string, want string"), model).collect():
        assert row.lang_pred == row.want and 0 <= row.score <= 1
    assert languages.identify(train, languages.train(train.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_patterns_and_span_field(spark):
    # Invented personal data.
    text = "é Mail an.na_7@host.example.org, ip 10.0.0.255 not 10.0.0.256; +1 (017) 555-7713 or 4111 1111 1111 1111"
    spans = personal_data.pattern_spans(text)
    assert [text[a:b] for a, b, _ in spans] == ["an.na_7@host.example.org", "10.0.0.255", "+1 (017) 555-7713", "4111 1111 1111 1111"]
    field = personal_data.trained_field()
    right = wrong = marked = 0
    for example, want in personal_data.invented_examples(200, seed=99):
        found = set(field.find(example))
        right, wrong, marked = right + len(found & set(want)), wrong + len(found - set(want)), marked + len(want)
    assert right >= 0.95 * marked and wrong <= 0.05 * marked
    frame = spark.createDataFrame([(text, 1), (None, 2), ("", 3), ("plain words", 4)], "text string, spans int")
    found = personal_data.find_personal_data(frame)
    rows = found.withColumn("clean", personal_data.redact(found.text, found.spans)).collect()
    assert [len(r.pattern_spans) for r in rows] == [4, 0, 0, 0]
    assert rows[0].clean == "é Mail [EMAIL], ip [IP] not 10.0.0.256; [PHONE] or [CARD]"
    assert rows[3].clean == "plain words"


def test_personal_data_is_found_in_whole_texts(spark):
    # Invented personal data.
    examples = personal_data.invented_examples(300, seed=98)
    numbers = [f"({200 + i}) 555-{1000 + 7 * i}" for i in range(100)]
    texts = [*(f"Some words first\n{text}\nand some more" for text, _ in examples), " ".join(numbers),
             "please write to anna (at) example.org soon", "or to anna [at] example [dot] org"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {(texts[r.doc_id][s.start : s.end], s.kind) for s in r.spans} for r in personal_data.find_personal_data(df).collect()}
    for kind in personal_data.LABELS[1:]:
        wanted = [(i, text[a:b]) for i, (text, spans) in enumerate(examples) for a, b, k in spans if k == kind]
        assert sum((span, kind) in found[i] for i, span in wanted) >= 0.9 * len(wanted), kind
    assert found[300] == {(n, "phone") for n in numbers}
    assert ("anna (at) example.org", "email") in found[301]
    assert ("anna [at] example [dot] org", "email") in found[302]


def test_secrets_are_told_from_digests():
    # Invented secrets; none of these texts was trained on.
    field = personal_data.trained_field()
    text = prose(7, 40)
    for before, secret, after in [
        ('token = "', "24be64439e3e49cf46b2d7c90f3602a3d0b907ff", '" '), ("so the password: ", "hunter2xyz", " was changed "),
        ('api_key="', "sk-a8Bc7dE6f5Gh4iJ3k2Lm1nOp", '" '), ("Bearer ", "eyJhbGciOiJIUzI1NiJ9abc9", "\n"),
    ]:
        base, spans = personal_data.all_spans(f"{text} {before}{secret}{after}{text}", field)
        start = len(text) + 1 + len(before)
        assert (base, spans) == ([], [(start, start + len(secret), "secret")])
    for clean in ["commit 24be64439e3e49cf46b2d7c90f3602a3d0b907ff fixes it", "key = value", 'secret: ""', "monkey: 12 bananas", "token"]:
        assert personal_data.all_spans(clean, field) == ([], [])


def test_quality_is_learned_from_two_views(spark):
    rng = random.Random(8)
    rows = [(i, prose(i, 60) if i % 2 else " ".join(w + "###" for w in prose(i, 60).split()), "a" if i % 2 or rng.random() < 0.2 else "b")
            for i in range(400)]
    frame = spark.createDataFrame([*rows, (None, None, None), (401, "", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(0, 400) if i % 5 < 3], "doc_id long, quality int, toxic int")
    found = quality.score_quality(frame, quality.train(frame, labels)).collect()
    unseen = [r.accepted == bool(r.doc_id % 2) for r in found if r.text and r.doc_id % 5 >= 3]
    assert sum(unseen) >= 0.95 * len(unseen), sum(unseen) / len(unseen)
    assert all(not r.accepted for r in found if not r.text)
    assert quality.train(frame, labels.limit(0)) is None


def test_quality_features_are_judged_where_they_are_stored(spark, monkeypatch):
    """Only ids and log odds are dealt out to meet the labels, not the features of whole texts."""
    plans, store = [], quality.materialize

    def noted(df, name):
        if name == "quality-odds":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(quality, "materialize", noted)
    frame = spark.createDataFrame([(i, f"{'good' if i % 2 else 'poor'} words {i}") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    quality.train(frame, labels)
    assert plans and all(plan.index("Join LeftAnti") < plan.index("MapInArrow") for plan in plans)


def test_quality_learns_words_that_only_unlabelled_documents_hold(spark):
    # The source tells good from bad; the telling words stand in documents without a label alone.
    def text(i: int) -> str:
        return prose(i, 30) + (" splendid" if i % 2 else " dreadful") * (i >= 300)

    rows = [(i, text(i), "a" if i % 2 else "b", float("nan"), i) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars double, _page long")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    words = quality.train(frame, labels)["weights"][0]
    assert words[quality._place("splendid")] > 0.1 > -0.1 > words[quality._place("dreadful")]
    scored = quality.score_quality(frame, quality.train(frame, labels))
    assert scored.where("_page = doc_id and accepted = (doc_id % 2 = 1)").count() >= 880


def test_archives_survive_conversion(spark, tmp_path):
    # An invented archive with both header versions, a repeated payload and a length beyond the end.
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>\xffsame\r\n\r\nWARC/ text</p>"
    line = b"http://a.example/%d 192.0.2.1 2024010%d000000 text/html; charset=utf-8%s %d\n%s\n"
    records = [(1, 1, b"", len(page), page), (2, 2, b" 200 - - 0 f.arc", len(page), page), (3, 3, b"", 900, b"HTTP/1.1 200 OK\r\n\r\nshort")]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(b"filedesc://one.arc 0.0.0.0 20240101 text/plain 4\n1 0\n\n" + b"".join(line % r for r in records))
    archives.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = {r.uri: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    first, second, third = (found[f"http://a.example/{i}"] for i in (1, 2, 3))
    assert (first.warc_type, first.refers_to, second.warc_type) == ("revisit", second.record_id, "response")
    assert second.payload == page.partition(b"\r\n\r\n")[2] and second.date == "2024-01-02T00:00:00Z"
    assert second.payload_digest == first.payload_digest == archives.digest(second.payload)
    assert third.payload == b"short\n" and found["filedesc://one.arc"].warc_type == "warcinfo"
