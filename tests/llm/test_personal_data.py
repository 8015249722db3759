"""Personal data found natively against plain regular expressions.

All names, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tidepool.llm import personal_data
from tidepool.llm.columns import running_sums

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if "0" <= c <= "9"]
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
            if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15 \
                    or kind == "card" and not (13 <= len(digits) <= 19 and sum(doubled) % 10 == 0):
                continue
            found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


TEXTS = [
    None, "", "nothing here", "a.b+c@mail.example.com, x@y x@y.z", "a@b.c_d@e.f a@b.c@d.e.f", "é🙂x@mail.example.org 🙂 10.0.0.1",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0004 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112 or 4111111111111111",
    "41111111111111111111111", "+1 (487) 555-7209 +1 555 +49 30 1234567 8901234567", "+1 4111111111111111", "0" * 40,
    "mail a@b.example " * 700, "9" * 5_000 + ".1.2", "a" * 5_000 + "@", "x.y" * 2_000, "+1((((" * 5_000, "a@" + "b." * 20_000 + "c",
    "4 2 4 2 4 2 4 2 4 2 4 2 4 2 4 2", "4242  4242 4242 4242", "١٢٣.1.1.1",
]


def test_fixed_patterns_match_plain_search(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, TEXTS[5]), (None, TEXTS[3])], "doc_id long, text string")
    rows = docs.select("doc_id", "text", personal_data._said(personal_data.fixed_spans(F.coalesce("text", F.lit("")))).alias("said")).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.said == ",".join(plain_spans(row.text)), (row.text or "")[:80]


def test_contexts_of_known_data_find_more(spark):
    texts = [f"Written by person {i}. You can call me at +1 (20{i}) 555-010{i} today" for i in range(5)]
    texts += ["Please call me at 555-0177 today", "It was 555-0188 or so", "a" * 100 + " call\nme at 5550199.", "call me at noon1"]
    texts += [f"The year was {1900 + i}5 and at {i}00000 of +1 (300) 555-0{i}00" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: [s.value for s in r.learned] for r in personal_data.find_personal_data(docs).collect()}
    assert {i: values for i, values in got.items() if values} == {5: ["555-0177"], 7: ["5550199"]}


def test_copies_of_one_text_teach_nothing(spark):
    texts = ["call me at +1 (200) 555-0100 today"] * 20 + ["call me at 555-0177"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert personal_data.find_personal_data(docs).where("size(learned) > 0").isEmpty()


@pytest.mark.parametrize("size", [0, 1, 499, 500, 501, 2_000])
def test_running_sums(spark, size):
    got = spark.range(1).select(running_sums(F.lit(list(range(size))).cast("array<int>"))).first()[0]
    assert got == [i * (i + 1) // 2 for i in range(size)]


def test_report_on_odd_documents(spark, odd):
    rows = personal_data.personal_data_report(spark, odd).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        said = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(said).encode()).hexdigest() and set(said) <= {*r.spans.split(","), ""}
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in said) for k in PLAIN]
