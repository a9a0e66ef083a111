"""Toxicity, mixing, resharding, url filter and chat format on small rows. All texts are made up for the tests."""

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from snapmart.llm import chat_format, host_trust, mixing, queries, resharding, toxicity
from snapmart.llm.stored import with_row_ids


def test_toxicity_on_held_out_texts(spark):
    random, words = np.random.default_rng(4), [f"w{i}" for i in range(300)]
    rows = []
    for i in range(900):
        text = list(random.choice(words, random.integers(1, 60)))
        if i % 3 == 0:
            text.insert(random.integers(0, len(text) + 1), ("grumblefool", "nastybrick")[i % 2])
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.trained_model(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 700"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (None, "w1")], "doc_id long, text string")
    got = toxicity.scored_documents(table.where("doc_id >= 700").select("doc_id", "text").union(odd), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in got if r.doc_id is not None and r.doc_id < 1000]
    assert len(got) == 203 and all(0 <= r.score <= 1 for r in got) and np.mean(right) >= 0.95


def test_toxicity_learns_from_every_labelled_text(spark):
    """Each toxic word, made up for the test, is in a few texts only, so a model of fewer texts would not know them all."""
    rows = [(i, f"plain words {'badword' + chr(97 + i // 2 % 20) if i % 2 else 'fine'} here", i % 2) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.trained_model(table, table.select("doc_id", "toxic"), toxicity.Settings(part=400))
    assert {(r.doc_id % 2, r.score >= 0.5) for r in toxicity.scored_documents(table, model).collect()} == {(0, False), (1, True)}


def test_labelled_texts_are_shuffled_once(spark, monkeypatch):
    plans, work = [], toxicity._round
    monkeypatch.setattr(toxicity, "_round", lambda texts, *rest: (plans.append(texts._jdf.queryExecution().executedPlan().toString()), work(texts, *rest))[1])
    # Made-up texts with their labels.
    table = spark.range(90).selectExpr("id as doc_id", "if(id % 2 = 0, 'good day', 'bad day') as text", "id % 2 as toxic")
    toxicity.trained_model(table, table.select("doc_id", "toxic"), toxicity.Settings(part=40))
    assert len(plans) == 3 and "REPARTITION" not in plans[0] and "Broadcast" not in plans[0]


def test_parts_of_a_partition_hold_every_row_once():
    rows = pa.record_batch({"n": range(7)})
    seen = []
    list(toxicity._by_part(lambda part: seen.append(part["n"].to_pylist()) or part, 3)(iter([rows, rows])))
    assert seen == [[0, 1, 2], [3, 4, 5], [6, 0, 1], [2, 3, 4, 5, 6]]


def test_mix_meets_targets(spark):
    random = np.random.default_rng(5)
    rows = [(i, " ".join(["w"] * int(random.integers(0, 40))), ("a", "b", "c", None)[min(3, int(random.integers(0, 6)))]) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_documents(table).toPandas()
    assert len(got) == 6000 and got.times.between(0, 2).all()
    taken = (got["size"] * got.times).groupby([got.source_size, got.target]).sum()
    assert all(abs(words - target) <= 80 for (_, target), words in taken.items())
    again = mixing.mixed_documents(table.repartition(3)).toPandas()
    assert got.sort_values("doc_id").times.tolist() == again.sort_values("doc_id").times.tolist()
    assert mixing.mixed_documents(table.limit(0)).count() == 0


def test_targets_have_one_order_in_every_process():
    """The order of sources decides random choices, so it must not follow Python's hash seed."""
    code = "from snapmart.llm.mixing import source_targets; print(list(source_targets({f's{i}': 9 + i for i in range(9)} | {None: 5}, (5.0, 2.0, 1.0), 1.5, 2.0).items()))"
    runs = [subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONHASHSEED": seed}, capture_output=True, text=True, check=True).stdout for seed in ("1", "2", "3")]
    assert runs[0] and len(set(runs)) == 1


def test_toxic_rows_go_with_all_their_columns(spark):
    rows = spark.createDataFrame([(i, ("fine words here", "nastybrick here")[i % 2], i % 2, "x") for i in range(200)], "doc_id long, text string, toxic int, extra string")
    model = toxicity.trained_model(rows, rows.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(None, None, None, None), (1, "nastybrick", 1, "y")], rows.schema)
    got = toxicity.without_toxic(rows.union(odd), model)
    assert got.columns == rows.columns and {r.toxic for r in got.collect() if r.doc_id is not None} == {0}
    assert toxicity.without_toxic(rows.limit(0), model).count() == 0


def test_cheapest_transfers_move_the_surplus_only():
    sizes, capacities = [50, 30, 20, 0], [10, 40, 25, 25]
    plan = resharding.cheapest_transfers(sizes, capacities)
    assert [sum(n for i, _, n in plan if i == k) for k in range(4)] == sizes
    assert [sum(n for _, j, n in plan if j == k) for k in range(4)] == capacities
    assert sum(n for i, j, n in plan if i != j) == 40


def test_resharding_balances_and_rewrites(spark, scratch_dir):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"), (F.col("id") % 3).alias("old_shard"))
    rows = with_row_ids(rows, "rows")
    placed = resharding.resharded(rows, 3, 4, keep=("row_id",))
    shards = placed.groupBy("shard").agg(F.sum("size"), F.count("*"), F.min("slot"), F.max("slot"), F.count_distinct("slot")).collect()
    assert len(shards) == 4 and max(s[1] for s in shards) - min(s[1] for s in shards) < 200
    assert all(s[3] == 0 and s[4] == s[2] - 1 and s[5] == s[2] for s in shards)
    resharding.rewrite_affected(rows, placed, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 3000


def test_fewer_shards_keep_every_document_once(spark, scratch_dir):
    # Every tenth document has no doc_id, and each row comes twice.
    doc_id = F.when(F.col("id") % 10 > 0, F.col("id")).alias("doc_id")
    rows = spark.range(400).select(doc_id, F.concat(F.lit("text "), "id").alias("text"), (F.col("id") % 4).alias("old_shard"))
    old = with_row_ids(rows.union(rows), "old-shards", by=("old_shard",))
    placed = resharding.resharded(old, 4, 2, keep=("row_id",))
    new = resharding.rewrite_affected(old, placed, f"{scratch_dir}/new")
    # The files hold each row where it was placed.
    assert new.select("row_id", "shard").exceptAll(placed.select("row_id", "shard")).isEmpty()
    assert sorted(r.text for r in new.collect()) == sorted(2 * [f"text {i}" for i in range(400)])
    assert {r.shard for r in new.select("shard").distinct().collect()} == {0, 1}
    # Nothing moves: the shards are read where they are.
    same = resharding.resharded(old, 4, 4, keep=("row_id",)).withColumn("shard", F.col("old_shard").cast("int"))
    unmoved = resharding.with_slots(resharding.rewrite_affected(old, same, f"{scratch_dir}/same"), same)
    assert unmoved.where("slot is not null and shard = old_shard").count() == 800


def test_resharding_query_lists_the_written_files(spark, scratch_dir, monkeypatch):
    rows = [(i, "w" * (i % 30)) for i in range(500)] + [(None, "no id"), (None, None), (7, "twice"), (7, "twice")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    monkeypatch.setattr(queries, "new_path", lambda spark, name: f"{scratch_dir}/{name}")
    got = queries.reshard_documents(spark, scratch_dir).collect()
    assert sorted((r.doc_id or -1, r["size"]) for r in got) == sorted((i or -1, len(t or "") + 16) for i, t in rows)
    assert {f"shard={r.shard}" for r in got} >= {f for f in os.listdir(f"{scratch_dir}/new-shards") if f.startswith("shard=")} != set()


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = '<a href="http://bad.net/x">x</a>'
    rows = [(1, "http://bad.net/", None), (2, "HTTP://Farm.example.com/a?b", link * 3), (3, "http://fine.org/fr/x#y", '<a href="/z">'), (4, None, link), (5, "no url", ""), (6, "http://a.example.net/en/1", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judged_pages(pages).collect()}
    assert got[1] == ("bad.net", "/", "net/", "block") and got[2][:2] == ("farm.example.com", "/a") and got[2][2:] == (None, "block")
    assert got[3] == ("fine.org", "/fr/x", "org/fr/", "allow") and got[6][2:] == ("example.net/en/", "allow") and got[5][:3] == ("", "", None)


def test_distrust_fades_along_a_chain(spark):
    hosts = [f"h{i}.example.org" for i in range(10, 0, -1)] + ["bad.net"]
    rows = [(10 - i, f"http://{a}/", f'<a href="http://{b}/">') for i, (a, b) in enumerate(zip(hosts, hosts[1:]))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in host_trust.judged_pages(pages).collect()}
    assert all(abs(got[n].distrust - 0.15 * 0.85**n) < 1e-3 for n in got)
    assert {n for n in got if got[n].verdict == "block"} == {1, 2, 3, 4}


def test_only_longest_logs_stay(spark):
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), (None, "ok")]
    logs = {1: 2, 2: 4, 3: 4, 4: 3}
    rows = [(c, t, *turns[t]) for c, n in logs.items() for t in range(n)] + [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.rendered_conversations(table).collect()}
    assert set(got) == {2, 5} and got[5].n_turns == 1
    assert got[2].text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n")
    parts = chat_format.rendered_conversations(table, turn_range=2).where("conv_id = 2").orderBy("part").collect()
    assert "".join(p.text for p in parts) == got[2].text
