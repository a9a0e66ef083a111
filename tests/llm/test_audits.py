"""Filter audit, benchmark passages and source divergence against plain calculations. All texts are made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from snapmart.llm import decontamination, filter_audit, queries, source_divergence

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(n=400, seed=3):
    random, words = np.random.default_rng(seed), ["The", "été", "Straße", "a1b", "rain", "x", "MOON", "tide", "über", "salt", "oak", "elm"]
    rows = []
    for i in range(n):
        size = int(random.choice([0, 1, 5, 30, 190, 260]))
        text = " ".join(random.choice(words[: random.integers(2, 13)], size)) + str(random.choice(["", "\n", " #", "..  ", " z"]))
        if i % 7 == 3:
            text = rows[i // 2][1]
        rows.append((i, None if i % 31 == 0 else text, [None, "", "en", "de"][i % 4], [None, "web", "news", "wiki"][int(random.integers(0, 4))], 0))
    return rows


def plain_filter_steps(documents, labels):
    first, judged = {}, defaultdict(list)
    for doc_id, text, *_ in sorted(documents):
        first.setdefault(text or "", doc_id)
    for doc_id, text, lang, *_ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id}
        judged[lang or ""].append(({f for f in fails if fails[f]}, *labels.get(doc_id, (None, None))))
    for part, rows in judged.items():
        found = []
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                all_failing, alone = sum(name in r[0] for r in rows), sum(r[0] == {name} for r in rows)
                found.append([part, "".join(order), step, len(left), len(removed), all_failing - len(removed), alone, sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed), name])
        shares = Counter()
        for row in found:
            shares[row[-1]] += row[4]
        yield from ((*row[:7], shares[row[-1]], *row[7:9]) for row in found)


def test_filter_steps_equal_a_plain_run_of_every_order(spark):
    documents = made_up_documents()
    labels = {i: (i % 2, None if i % 5 == 0 else i % 3 == 0) for i in range(0, 400, 3)}
    table = spark.createDataFrame([(i, a, None if b is None else int(b)) for i, (a, b) in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.document_filter_steps(spark.createDataFrame(documents, DOCUMENTS), table.union(table.limit(9)))
    assert sorted(map(tuple, got.collect())) == sorted(plain_filter_steps(documents, labels))
    assert filter_audit.document_filter_steps(spark.createDataFrame([], DOCUMENTS), table).count() == 0


def test_repeated_rows_and_null_ids_repeat_no_smaller_document(spark):
    rows = [(5, "same", "en"), (5, "same", "en"), (None, "same", "en"), (8, "same", "en"), (9, None, "en"), (10, "", "en")]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = filter_audit.document_filter_steps(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels)
    assert {r.removed for r in got.where("filter_order like 'E%' and step = 1").collect()} == {2}


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_neighbour_swaps_reach_every_order_once(n):
    order, seen = list(range(n)), [tuple(range(n))]
    for i in filter_audit.neighbour_swaps(n):
        order[i], order[i + 1] = order[i + 1], order[i]
        seen.append(tuple(order))
    assert sorted(seen) == sorted(permutations(range(n)))


def terms_of(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_runs(benchmark, window=10):
    """The items of every run of words that counts as a passage."""
    runs = defaultdict(set)
    for item_id, item in benchmark:
        item = terms_of(item)
        for i in range(max(1, len(item) - window + 1)):
            runs[tuple(item[i : i + window])].add("" if item_id is None else str(item_id))
    runs.pop((), None)
    return runs


def plain_matches(text, runs):
    words, hit, items = terms_of(text), set(), set()
    for n in set(map(len, runs)):
        for i in range(len(words) - n + 1):
            if found := runs.get(tuple(words[i : i + n])):
                hit |= set(range(i, i + n))
                items |= found
    return len(words), len(hit), sorted(items)


@pytest.fixture(params=["whole", "in parts"])
def small_parts(request, monkeypatch):
    """With 'in parts', texts, suffix arrays and the benchmark are cut into many small parts."""
    if request.param == "in parts":
        monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 700)
        monkeypatch.setattr(decontamination, "SUFFIXES", 64)


def test_benchmark_matches_equal_a_plain_search(spark, small_parts):
    random = np.random.default_rng(8)
    words = ["Sun", "sea", "a1", "élan", "low", "high", "tide", "run"]
    passages = [" ".join(random.choice(words, n)) for n in (40, 12, 10, 9, 3, 25, 30)]
    benchmark = [*enumerate(passages), (20, passages[0]), (21, None), (22, "--"), (None, "zebra lion"), (3, "lion zebra fish"), (23, "low " * 14)]
    documents = []
    for i in range(120):
        parts = [" ".join(random.choice(words, random.integers(0, 30))) for _ in range(3)]
        passage = passages[i % 7].upper().replace(" ", ", ").split()
        parts.insert(1, " ".join(passage[i % 5 :] if i % 3 else []))
        documents.append((i, "\n".join(parts)))
    documents += [(200, None), (201, ""), (202, "Zebra lion"), (203, "lion " * 3), (204, "LOW. " * 300), (None, passages[1]), (1, documents[1][1])]
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(2)
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    got = decontamination.benchmark_matches(table, items).collect()
    runs = plain_runs(benchmark)
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=key) == sorted(((i, *plain_matches(text, runs)) for i, text in documents), key=key)
    assert all(r.n_hit == sum(s.stop - s.start for s in r.spans) for r in got)
    kept = decontamination.without_benchmark(table, items)
    assert kept.columns == table.columns and kept.count() == sum(r.n_hit == 0 for r in got)
    assert decontamination.benchmark_matches(table, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_matches(table.limit(0), items).count() == 0


def plain_divergence(documents, least=10):
    texts = defaultdict(list)
    for _, text, lang, source, _ in documents:
        texts[lang or "", source or ""].append(terms_of(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"))
    for lang in {lang for lang, _ in texts}:
        sources = sorted(source for known, source in texts if known == lang)
        held = Counter(term for source in sources for text in texts[lang, source] for term in set(text))
        kept = {term for term in held if held[term] >= least}
        counts = {source: Counter(term for text in texts[lang, source] for term in text if term in kept) for source in sources}
        counts[None] = sum(counts.values(), Counter())
        shares = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept} for s, c in counts.items()}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for source in sources:
            own, whole = shares[source], shares[None]
            pairs = [(other, sum(far(own[t], shares[other][t]) for t in kept)) for other in sources if other != source]
            terms = [(t, far(own[t], whole[t])) for t in kept if counts[source][t] and own[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                for rank, (item, value) in enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most], 1):
                    yield lang, source, part, item, value, rank


@pytest.mark.parametrize("cells", [1 << 20, 8])
def test_source_divergence_equals_exact_arithmetic(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
    documents = made_up_documents() + [(1000, "seldom", "fr", "web", 0), (1001, None, "fr", None, 0), (1002, "x", "it", "web", 0)]
    got = source_divergence.source_divergence(spark.createDataFrame(documents, DOCUMENTS))
    assert sorted(map(tuple, got.collect())) == sorted(plain_divergence(documents))
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_audit_queries_on_whole_tables(spark, data_root):
    """Digests and columns of the queries, on a folder with nulls and repeated texts."""
    root = f"{data_root}/odd"
    documents = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    benchmark = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    assert sorted(map(tuple, queries.audit_filters(spark, root).collect())) == sorted(plain_filter_steps(documents, labels))
    assert sorted(map(tuple, queries.compare_sources(spark, root).collect())) == sorted(plain_divergence(documents))
    found = {r.doc_id: r for r in queries.find_benchmark_passages(spark, root).collect()}
    assert len(found) == len(documents) and any(r.contaminated for r in found.values())
    runs = plain_runs(benchmark)
    for doc_id, text, *_ in documents:
        n_words, n_hit, items = plain_matches(text, runs)
        r = found[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(items), n_hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(items).encode()).hexdigest()
