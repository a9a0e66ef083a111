"""Stages of the corpus pipeline on repeated rows and rows without doc_id. All texts are made up for the tests."""

import glob
import os
import random

import corpus_pipeline
from snapmart.llm.jaccard_join import similarity_classes
from snapmart.llm.stored import stored
from snapmart.sinks.tables import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def row(doc_id, text):
    return doc_id, text, "en", "a", len(text)


def test_mix_takes_each_row_on_its_own(spark):
    rows = [row(None, f"no id {i}") for i in range(30)] + 10 * [row(1, "the same row")] + [row(i, f"row number {i}") for i in range(2, 40)]
    taken = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    # One source: the mix takes one and a half times its 234 words, each row once or twice.
    assert abs(sum(len(r.text.split()) for r in taken) - 351) <= 3
    assert {r.text for r in taken} == {r[1] for r in rows}
    assert 10 <= sum(r.doc_id == 1 for r in taken) <= 20


def test_one_row_of_each_class_stays(spark):
    rows = 3 * [row(5, "a b c d e f")] + [row(4, "a b c d e f"), row(None, "a b c d e f")] + 2 * [row(None, "g h i j k l")] + 2 * [row(None, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, ""), (0, ""), (0, "g h i j k l"), (4, "a b c d e f")]


def test_stored_texts_take_less_disk_than_by_default(spark, scratch_dir):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(2000)]
    texts = spark.createDataFrame([row(i, " ".join(draw.choices(words, k=200))) for i in range(1000)], SCHEMA).coalesce(1)
    texts.write.parquet(f"{scratch_dir}/default")
    kept = stored(texts, "texts")

    def size(files):
        return sum(os.path.getsize(file.removeprefix("file:")) for file in files)

    assert size(path.replace("file://", "") for path in kept.inputFiles()) < 0.8 * size(glob.glob(f"{scratch_dir}/default/*.parquet"))
    assert kept.count() == 1000


def test_search_for_classes_leaves_only_its_result_on_disk(spark):
    folder = shared_folder(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    texts = [row(1, "a b c d e f g h i j k l m n"), row(2, "a b c d e f g h i j k l m n o"), row(3, "p q r s t u")]
    classes = similarity_classes(spark.createDataFrame(texts, SCHEMA))
    assert len(set(os.listdir(folder)) - before) == 1
    assert sorted((r.doc_id, r.component_id) for r in classes.collect()) == [(1, 1), (2, 1), (3, 3)]
