"""Personal data: positions against Python's re, revealing words, replaced texts."""

import re
import time

from pyspark.sql import functions as F

from snapmart.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# All addresses and numbers are made up for the test.
TEXTS = [
    "", None, "write to a.b@c.de. or x@y z@w.org_q@r.st", "é ü mail: tést@ex-1.example.com,9",
    "hosts 10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8 0010.2.3.4", "card 4111 1111 1111 1111 and 4111-1111-1111-1112 end",
    "call +1 (988) 555-2485 or +12 or +49 30 1234567890123456", "a@b@c.d e@f.g" * 50, "1" * 20000 + "@", "x" * 20000,
    "+4111 1111 1111 1111", "😀 a@b.cd 😀 1.1.1.1",
]


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = (
        (EMAIL, lambda m: True), (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (CARD, lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))), (PHONE, lambda m: 10 <= len(digits(m)) <= 15),
    )
    found = [(m.start(), rank, m.end()) for rank, (p, ok) in enumerate(checks) for m in p.finditer(text or "") if ok(m)]
    return sorted(found)


def test_spans_match_python(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.start, s.rank, s.end) for s in r.spans] for r in personal_data.personal_spans(rows).collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_revealing_words_and_replacement(spark):
    # "Quorvath" is made up; it occurs only beside one address, in different sentences. "the" occurs everywhere.
    told = [f"note {i} from the desk of Quorvath q.v@mail.example.com about item {i * 7}" for i in range(5)]
    rest = [f"the report {i} about the desk" for i in range(20)]
    rows = spark.createDataFrame(list(enumerate(told + rest)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(rows).collect()}
    assert "Quorvath" not in clean[0] and "[TERM] [EMAIL]" in clean[0] and "the desk" in clean[0]
    assert all(clean[5 + i] == t for i, t in enumerate(rest))


def test_rare_names_go_from_all_texts(spark):
    # Made-up names: one stands beside its address in a single text, the other in a footer that texts repeat word for word.
    far = "and so on " * 20
    told = [f"Zelmira z.k@mail.example.com {far}Zelmira said so"] + [f"item {i} {far}Ombrecht +1 (988) 555-2485" for i in range(4)]
    rest = ["the item that ombrecht sent"] + [f"the item {i} and so on" for i in range(5000)]
    rows = spark.createDataFrame(list(enumerate(told + rest)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(rows).where("doc_id < 100").collect()}
    assert clean[0] == f"[TERM] [EMAIL] {far}[TERM] said so"
    assert clean[1] == f"item 0 {far}[TERM] [PHONE]" and clean[5] == "the item that [TERM] sent"
    assert clean[6] == rest[1]


def test_empty_table_and_nulls(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.personal_spans(none).count() == 0
    rows = spark.createDataFrame([(None, None), (1, "a@b.cd"), (1, "a@b.cd")], "doc_id long, text string")
    got = personal_data.personal_spans(rows).select(F.size("spans")).collect()
    assert sorted(r[0] for r in got) == [0, 1, 1]


def test_one_name_beside_one_address_reveals_it_in_a_small_corpus(spark):
    """Made-up texts; the rule must not wait for thousands of them."""
    rows = [(i, f"plain words number {i} and the rest") for i in range(20)] + [(50, "write to Zebulon at zz@post.example and the rest")]
    got = {r.doc_id: r.text for r in personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Zebulon" not in got[50] and "[EMAIL]" in got[50] and "and the rest" in got[50] and got[3] == rows[3][1]


def test_a_text_with_very_many_addresses(spark):
    n = 100_000
    table = spark.createDataFrame([(1, " ".join(f"a{i}@b.example" for i in range(n)))], "doc_id long, text string")
    start = time.monotonic()
    spans = table.select("text", personal_data.formatted_spans(F.col("text")).alias("s")).select(F.size("s"), F.element_at("s", -1)["end"], F.length("text")).first()
    assert spans[0] == n and spans[1] == spans[2] and time.monotonic() - start < 60
