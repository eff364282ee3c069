"""Identifiers against plain patterns, and terms that give an identifier away. All people and numbers are made up."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardflow.llm.personal_data import find_personal_data, identifiers, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    def passes(kind, found):
        digits = [int(d) for d in found if d in "0123456789"]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "phone":
            return 9 <= len(digits) <= 15
        if kind == "card":
            doubled = [sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return True

    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if passes(k, m.group())]


@settings(max_examples=1500, deadline=None)
@given(st.text("1045a.@+- ()é%_", max_size=60) | st.lists(st.sampled_from(["a@b.c", "4111 1111 1111 1111", "+1 (22) 333-4444", "10.2.255.1", ".", "@", "-", " ", "256", "é", "4"]), max_size=12).map("".join))
def test_identifiers_match_the_patterns(text):
    assert identifiers(text) == by_pattern(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "1." * 10**6, "a@" * 10**5, "+1 " * 10**5, "a@b-" * 10**5):
        identifiers(text)


def prose(r, n=80):
    return " ".join("".join(r.choice("aeiou" if i % 2 else "bdklmnrst") for i in range(r.randint(2, 7))) for _ in range(n))


def test_terms_that_disclose_an_identifier(spark):
    r = random.Random(5)
    docs = [prose(r) for _ in range(600)]
    common = "the contact is here"
    for i in range(12):
        docs[i] = f"{prose(r, 40)} {common} Zorvexa Quillby zq@mail.example {prose(r, 40)}"
    for i in range(12, 20):
        docs[i] = f"{prose(r)} said Zorvexa about it"
    for i in range(20, 300):
        docs[i] += " " + common
    # Many near copies of one text make none of its words telling.
    copied = f"{prose(r, 50)} other@mail.example {prose(r, 50)}".split()
    for i in range(300, 380):
        words = list(copied)
        words[r.randrange(40)] = prose(r, 1)
        docs[i] = " ".join(words)
    rows = [*enumerate(docs), (1000, None), (1001, ""), (3, docs[3]), (None, "a@b.c")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = find_personal_data(table).collect()
    assert sorted(r.doc_id or -1 for r in found) == sorted(i or -1 for i, _ in rows)
    texts = dict(rows)
    terms = {(row.doc_id, texts[row.doc_id][s.start : s.end]) for row in found for s in row.spans if s.kind == "term"}
    assert terms == {(i, "Zorvexa") for i in range(20)} | {(i, "Quillby") for i in range(12)}
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind != "term"] == by_pattern(texts[row.doc_id] or "")


def test_redacted_text(spark):
    spans = "array(named_struct('kind','email','start',3,'end',8,'put','[email]'), named_struct('kind','term','start',0,'end',2,'put','Zo*'), named_struct('kind','x','start',5,'end',9,'put','?'))"
    rows = spark.createDataFrame([("Zo a@b.c", 1), (None, 0), ("", 0)], "text string, n int")
    got = rows.select(redact(F.col("text"), F.expr(f"if(n = 1, {spans}, null)"))).collect()
    assert [r[0] for r in got] == ["Zo* [email]", None, ""]


def test_an_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
