"""The corpus pipeline on stored tables and on odd rows."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, small_dir, documents):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))
    passage, base = words(60), words(200)
    texts = [words(150) for _ in range(10)] + [words(40) + " " + passage + " " + words(40) for _ in range(3)]
    texts += [base, base.upper(), base + " more", None, "", "é"]
    docs = documents(texts).unionByName(spark.createDataFrame([(None, "no id", None, None, None), (3, "same id", None, None, None)], documents(["a"]).schema))
    for name, stage in pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, small_dir).persist()
        assert docs.columns == before.columns, name
        assert {r.doc_id for r in docs.collect()} >= {*range(13), None}, name
    rows = {r.doc_id: r.text for r in docs.collect() if r.text != "same id"}
    assert len({13, 14, 15} & rows.keys()) == 1
    assert all(rows[i] == texts[i] for i in range(10))
    assert not any(passage[:150] in (t or "") for t in rows.values())
    packed = pipeline.pack_sequences(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_a_near_copy_takes_no_other_text_of_its_id_along(spark, small_dir, documents):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))
    base, unique = words(200), words(200)
    kept = [r.text for r in pipeline.drop_near_copies(spark, documents([(1, base), (7, base + " more"), (7, unique), (None, base)]), small_dir).collect()]
    assert unique in kept and len(kept) == 3


def test_near_copies_leave_columns_of_any_name_alone(spark, small_dir, documents):
    from pyspark.sql import functions as F
    docs = documents(["one text", "another text"]).select("*", F.col("doc_id").alias("key"), F.lit("x").alias("row"))
    assert {(r.doc_id, r.key, r.row) for r in pipeline.drop_near_copies(spark, docs, small_dir).collect()} == {(0, 0, "x"), (1, 1, "x")}


def test_cutting_passages_leaves_other_characters_alone(spark, small_dir, documents):
    # made-up text with replacement characters, as badly decoded pages have them
    passage = "é" + "".join(random.Random(5).choices("abcdefgh ", k=300)) + "é"
    texts = ["caf\ufffd au lait", "one \ufffd " + passage + " \ufffd two", "three è" + passage[1:-1] + "è four"]
    rows = {r.doc_id: r for r in pipeline.cut_passages(spark, documents(texts), small_dir).collect()}
    assert [rows[i].text for i in range(3)] == [texts[0], "one \ufffd é \ufffd two", "three è four"]
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_whole_run(spark, small_dir):
    packed = pipeline.run(spark, small_dir)
    assert packed.count() > 100 and packed.agg({"length": "max"}).first()[0] <= 4096
