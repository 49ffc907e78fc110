"""The whole corpus pipeline on a small made-up corpus."""

import random

import pytest

from corpus_pipeline import STAGES, run


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)

    def words(count):
        return [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(900)}x" for _ in range(count)]

    passage, exam, base = words(60), words(15), words(200)
    texts = {i: words(120) for i in range(200)}
    # Insults (invented words) mark half of the first documents as toxic.
    for i in range(0, 100, 2):
        texts[i] += ["grobnik", "snarfle"]
    texts[150] = texts[151] = base
    texts[152] = [*base[:199], "changed"]
    texts[160], texts[161] = texts[160] + passage, texts[161] + passage
    texts[170] += exam
    path = tmp_path_factory.mktemp("corpus")
    documents = [(i, " ".join(t), "en", "web", 1) for i, t in texts.items()] + [(900, None, None, None, None), (901, "", "en", "web", 0)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i < 100 and i % 2 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(exam))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_takes_out_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in STAGES[:-1]:
        before, columns = {r.doc_id: r.text for r in docs.collect()}, docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        after = {r.doc_id: r.text for r in docs.collect()}
        left.append((name, before.keys() - after.keys(), {i for i in after if after[i] != before[i]}))
    assert left == [
        ("toxicity", set(range(0, 100, 2)), set()),
        ("near_duplicates", {151, 152}, set()),
        ("repeated_passages", set(), {161}),
        ("decontamination", {170}, set()),
    ]


def test_run_packs_every_document_that_is_left(spark, folder):
    packed = run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {*range(200), 900, 901} - {*range(0, 100, 2), 151, 152, 170}
