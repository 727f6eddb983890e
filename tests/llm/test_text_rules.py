"""Line rules, personal data and dialogue rendering against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from fareline.llm import personal_data
from fareline.llm.line_rules import clean_lines, line_report
from fareline.llm.personal_data import personal_data_report, redacted
from fareline.llm.perspectives import rotate_perspectives
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, documents, sentences

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str) -> tuple:
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_line_counts_match_brute_force(spark):
    texts = [*ODD_TEXTS, "a b a b a b a", "x y z\nx y z\nq", "a b c d a b c", sentences(1, 60) + " # | " + sentences(1, 9)]
    found = line_report(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: counts(t or "") for i, t in enumerate(texts)}


def test_prose_stays_and_menus_go(spark):
    prose = ". ".join(sentences(i, 12) for i in range(6)) + "."
    menu = "\n".join("Home | News | Shop | Help | More" for _ in range(40))
    kept = {r.doc_id: r.kept for r in line_report(documents(spark, [prose, menu, prose + "\nHome", "Too short."])).collect()}
    assert kept == {0: True, 1: False, 2: True, 3: False}
    cleaned = clean_lines(documents(spark, [prose + "\nHome\nAll rights reserved.", None])).orderBy("doc_id").collect()
    assert [r.text for r in cleaned] == [prose, None]


def test_prose_of_other_scripts_stays(spark):
    lines = [
        "यह एक छोटा वाक्य है जो पूरा है।",
        "क्या आप कल यहाँ आए थे?",
        "یہ ایک مکمل جملہ ہے۔",
        "هل كنت هنا أمس؟",
        "วันนี้อากาศดีมากเราจึงออกไปเดินเล่นที่สวนสาธารณะ",
        "Սա մի նախադասություն է։",
    ]
    menu = ["मुख्य पृष्ठ | समाचार", "หน้าแรก | ข่าว"]
    row = clean_lines(documents(spark, ["\n".join(lines + menu)])).first()
    assert row.text.split("\n") == lines


# The personal data here is made up for the test.
PERSONAL = [
    "mail a.b+c@x-y.co.uk_d@e.fr, x@y or @z.com, q@w..com",
    "ip 10.0.0.255 and 1.2.3.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111-1111 1111, 4111111111111112 and 1 2 3",
    "call +1 (499) 555-6503 or +12 or +++44 20 7946 0958.",
    "🙂 a@b.cd 1.1.1.1",
    "9" * 30_000 + " " + "a" * 30_000,
    "a@" + "b." * 9000 + "c",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit() and c.isascii()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_checked_spans_match_brute_force(spark):
    texts = [*PERSONAL, *ODD_TEXTS]
    for row in personal_data_report(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        if len(text) > 20_000 and "a" * 9 in text:
            text = text[:30_000]  # the plain pattern takes quadratic time on one long word without an @
        spans = sorted(
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text)
            if valid(kind, m[0])
        )
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))


def test_redaction_names_the_kind(spark):
    docs = documents(spark, ["write a@b.cd now", None, "nothing"]).withColumnsRenamed({"score": "spans", "size": "certain"})
    rows = redacted(docs).orderBy("doc_id").collect()
    assert [(r.text, r.spans, r.certain) for r in rows] == [(t, "x", "y") for t in ("write [email] now", None, "nothing")]


def test_trees_learn_which_proposals_are_personal(spark):
    # Made-up numbers: every + number is a phone number, no order number is.
    texts = [f"phone +1 499 555 {i:04d} today, order 77{i:05d} shipped" for i in range(400)]
    texts += [f"phone: 1 499 555 {i:04d}" for i in range(5)]
    rows = personal_data_report(documents(spark, texts)).collect()
    assert all(r.n_phone == (r.doc_id < 400) for r in rows)
    assert all(len(r.spans.split(",")) == 1 for r in rows)


def test_numbers_without_a_checked_form_are_found(spark):
    # Made-up numbers: some phone numbers lack the country code that the check asks for.
    texts = [f"phone: +1 (499) 555-{i:04d} today, order 77{i:05d} shipped" for i in range(300)]
    texts += [f"phone: (555) 123-{i:04d}" for i in range(50)]
    texts += [f"order 49955{i:05d} and part 12-{i:04d}-77 left" for i in range(200)]
    texts += [f"phone: 4111 1111 1111 {i:04d}" for i in (1112, 1113)]  # no card number: the check digit is wrong
    spans = {r.doc_id: r.spans for r in personal_data_report(documents(spark, texts)).collect()}
    assert all(spans[i] == "phone:7:21" for i in range(300, 350))
    assert all(spans[i] == "phone:7:24" for i in range(300))
    assert all(spans[i] == "" for i in range(350, 552))


def test_all_proposals_teach_the_trees(spark, monkeypatch):
    # Made-up numbers: a phone number and 99 order numbers in each text.
    orders = " ".join(f"order 49955{i:05d}," for i in range(99))
    docs = documents(spark, [f"phone +1 499 555 {i:04d} {orders}" for i in range(300)])
    counts, fit = [], personal_data.fit_trees
    monkeypatch.setattr(personal_data, "fit_trees", lambda e: counts.append(e.groupBy().sum("count").first()[0]) or fit(e))
    personal_data_report(docs)
    assert 23_000 < counts[0] < 25_000  # four fifths of 30,000


def test_every_speaker_is_assistant_once(spark):
    # A made-up conversation.
    turns = spark.createDataFrame(
        [(1, 2, "bo", "Fine."), (1, 0, "system", "Be kind."), (1, 1, "ann", "How are you?"), (2, None, None, None), (None, 0, "cy", "Hi")],
        "conv_id long, turn long, role string, text string",
    )
    rows = {(r.conv_id, r.speaker): r for r in rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, "ann"), (1, "bo"), (2, "unknown"), (None, "cy")}
    bo = rows[1, "bo"]
    assert bo.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHow are you?<|im_end|>\n"
        "<|im_start|>assistant\nFine.<|im_end|>\n"
    )
    assert [bo.text[s.start : s.end] for s in bo.learned] == ["Fine.<|im_end|>"]
    assert [rows[1, "ann"].text[s.start : s.end] for s in rows[1, "ann"].learned] == ["How are you?<|im_end|>"]


def test_long_dialogues_come_in_parts(spark):
    turns = spark.createDataFrame([(1, i, "ab"[i % 2], str(i)) for i in range(10)], "conv_id long, turn long, role string, text string")
    rows = rotate_perspectives(turns, turns_per_part=4).collect()
    assert sorted((r.speaker, r.part, r.n_turns) for r in rows) == [(s, p, n) for s in "ab" for p, n in enumerate((4, 4, 2))]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert line_report(empty).count() == personal_data_report(empty).count() == 0
    assert rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
