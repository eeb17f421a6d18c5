"""Held-out accuracy of the classifiers, and misspelling matches against edit distances."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from servicelake.llm.lexicon import EXACT, MISSPELT, MIN_MISSPELT, Lexicon
from servicelake.llm.quality import quality_scores
from servicelake.llm.toxicity import held_out, text_features, toxicity_scores
from servicelake.sources.tables import read_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i))
    return row[-1]


def test_matches_are_those_within_one_edit():
    rng = random.Random(4)
    terms = ["abcabc", "abcb", "bbbbbbb", "cabcab", "aab*"]
    words = ["".join(rng.choices("abcd", k=rng.randint(0, 9))) for _ in range(4000)] + ["abcab", "xabcabc", "abcabcé", "aabzz"]
    for word, got in zip(words, Lexicon(terms).match(words)):
        near = any(t[-1] != "*" and len(t) >= MIN_MISSPELT and distance(t, word) <= 1 for t in terms)
        assert got == (EXACT if word in terms or word.startswith("aab") else MISSPELT if near else 0), word


def test_beginnings_words_and_masked_letters_match_misspelt():
    lexicon = Lexicon(["scum", "moro*", "moron", "worthle*", "idiot"])
    words = ["mron", "wrthless", "worthless", "worhtless", "1diot", "sc*m", "scam", "morons", "marooned", "5cum", "orthless", "idiom"]
    assert lexicon.match(words).tolist() == [MISSPELT, MISSPELT, EXACT, 0, MISSPELT, MISSPELT, 0, EXACT, 0, MISSPELT, MISSPELT, MISSPELT]
    lexicon.ordinary = frozenset({"idiom", "worthless"})
    assert lexicon.match(["idiom", "worthless", "1diot"]).tolist() == [0, EXACT, MISSPELT]


def test_learned_terms_are_found_misspelt_at_their_start(documents, spark):
    # made-up texts
    rng = random.Random(6)
    insults = {"idiot": "1diot", "moron": "mron", "stupid": "stpid", "worthless": "wrthless", "scum": "sc*m"}
    plain = lambda: ["".join(rng.choices("aeghkpy", k=rng.randint(2, 7))) for _ in range(30)]
    texts = [" ".join(plain() + (["you", rng.choice(list(insults)), rng.choice(list(insults))] if i % 4 == 0 else [])) for i in range(800)]
    misspelt = [" ".join([*plain(), "you", wrong, wrong]) for wrong in insults.values()]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(800)], "doc_id long, quality int, toxic int")
    scores = {r.carried.doc_id: r.score for r in toxicity_scores(documents(texts + misspelt), labels).collect()}
    assert all(scores[800 + i] >= 0.5 for i in range(len(misspelt)))
    assert sum(scores[i] >= 0.5 for i in range(800) if i % 4) == 0


def test_context_tells_quotation_from_abuse():
    lexicon = Lexicon(["nastyword"])
    plain, quoted, misspelt = text_features(lexicon, ["you nastyword!", 'they said "nastyword" again', "you nastywurd"])
    assert plain[0] > 0 and quoted[2] > 0 and misspelt[1] > 0
    assert quoted[0] == plain[2] == plain[1] == 0


def test_held_out_toxic_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels")
    scored = toxicity_scores(read_table(spark, folder, "documents"), labels).select("carried.doc_id", "score").join(labels, "doc_id").where(held_out())
    right = scored.select(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right >= 0.97


def test_held_out_quality_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels")
    scored = quality_scores(read_table(spark, folder, "documents"), labels).join(labels, "doc_id").where(held_out())
    rates = scored.groupBy("quality").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("good")).collect()
    rates = {r.quality: r.good for r in rates}
    assert rates[1] >= 0.97 and rates[0] <= 0.35


def test_without_labels_and_with_odd_rows(documents, spark):
    docs = documents([None, "", "a", "x" * 9000]).unionByName(spark.createDataFrame([(9, "t", None, None, None)], "doc_id long, text string, lang string, source string, n_chars long"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in toxicity_scores(docs, labels).collect()] == [0.0] * 5
    assert [r.score for r in quality_scores(docs, labels).collect()] == [0.5] * 5
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(300)], labels.schema)
    docs = docs.unionByName(documents([(i + 10, "bad nastyword" if i % 2 else "good") for i in range(290)]))
    assert toxicity_scores(docs, labels).where("score BETWEEN 0 AND 1").count() == 295
    assert quality_scores(docs, labels).where("score BETWEEN 0 AND 1").count() == 295
