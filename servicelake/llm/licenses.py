"""Licence statements in texts, found by rare words and their positions.

Every statement is a phrase of words. Document frequencies of the phrases' words over the
whole collection tell which of them are rare. For each text the places of those rare words
are listed once; a phrase can only begin where its two rarest words stand at the right
distance, and there all of its words are verified. Everything is a built-in Spark function.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from servicelake.llm.documents import lower_ascii, read_documents, text_or_empty

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# phrases that name a licence outright, with the licence's label
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
# further statements, by wording of the licences themselves or of usual notices
STATEMENTS = [
    ("gnu general public license version 2", "gpl-2"),
    ("gnu general public license version 3", "gpl-3"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license version 2", "mpl-2"),
    ("eclipse public license", "epl"),
    ("cc by sa", "cc-by-sa"),
    ("cc by nd", "cc-by-nd"),
    ("creative commons attribution", "cc-by"),
    ("dedicated to the public domain", "public-domain"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("spdx license identifier mit", "mit"),
    ("spdx license identifier apache 2", "apache-2"),
]


def word_weights(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each of ``vocabulary`` in ``words(words array)``; one row per word comes back."""
    present = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}
    rows = words.count()
    return {w: math.log((rows + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}


def _starts(rare: Column, phrase: list[str], anchors: list[str]) -> Column:
    """Where the phrase would begin, judged by the places of its rarest words."""
    def begins(word: str) -> Column:
        return F.transform(F.filter(rare, lambda r: r["word"] == word), lambda r: r["at"] - phrase.index(word))
    first = begins(anchors[0])
    return F.array_intersect(first, begins(anchors[1])) if len(anchors) > 1 else first


def _places(starts: Column, phrase: list[str], label: str, plain: bool) -> Column:
    """The starts at which every word of the phrase stands."""
    words = F.array(*map(F.lit, phrase))
    whole = F.filter(starts, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(phrase)) == words))
    return F.transform(whole, lambda s: F.struct(s.cast("long").alias("at"), F.lit(label).alias("label"), F.lit(plain).alias("plain")))


def _shares(starts: Column, phrase: list[str], weight: dict[str, float]) -> Column:
    """For each start, the share by weight of the phrase's words that stand in place."""
    total = sum(weight[w] for w in phrase)

    def share(start: Column) -> Column:
        return sum((F.when(F.get("words", start + i) == w, weight[w] / total).otherwise(0.0) for i, w in enumerate(phrase)), F.lit(0.0))
    return F.transform(starts, share)


def find_statements(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, n_words, found, score)``.

    ``found`` lists each place of a phrase as ``(at, label, plain)``: its first word's number, its label and
    whether it is one of ``PHRASES``. ``score`` is 1 for a text with a statement; otherwise the largest share, by
    weight, of a phrase's words that stand together where its rarest words suggest it. Null is the empty text."""
    texts = docs.select("doc_id", F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD), F.lit(0)).alias("words"))
    known = [(p.split(" "), label, plain) for group, plain in ((PHRASES, True), (STATEMENTS, False)) for p, label in group]
    weight = word_weights(texts, sorted({w for p, _, _ in known for w in p}))
    rarest = [sorted(dict.fromkeys(p), key=lambda w: -weight[w])[:2] for p, _, _ in known]
    anchors = sorted({w for r in rarest for w in r})
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(anchors), F.struct(i.alias("at"), w.alias("word")))),
                      lambda r: r.isNotNull())
    rare = texts.withColumn("rare", F.when(F.arrays_overlap("words", F.array(*map(F.lit, anchors))), places))

    starts = [_starts(F.col("rare"), p, own) for (p, _, _), own in zip(known, rarest)]
    found = [_places(s, *k) for s, k in zip(starts, known)]
    near = [F.array_max(_shares(s, p, weight)) for s, (p, _, _) in zip(starts, known)]
    matched = rare.select("doc_id", F.size("words").cast("long").alias("n_words"),
                          F.when(F.col("rare").isNotNull(), F.concat(*found)).alias("found"),
                          F.when(F.col("rare").isNotNull(), F.greatest(*near)).alias("near"))
    return matched.select("doc_id", "n_words", F.coalesce("found", F.array().cast(matched.schema["found"].dataType)).alias("found"),
                          F.when(F.size("found") > 0, 1.0).otherwise(F.least(F.coalesce("near", F.lit(0.0)), F.lit(1.0))).alias("score"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words, the places of plain licence phrases, the labels of these and of all statements, and a score."""
    found = find_statements(read_documents(spark, data_dir))
    plain = F.filter("found", lambda f: f["plain"])
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda f: f["label"]))), ",")
    places = F.transform(plain, lambda f: f["at"])
    return found.select("doc_id", "n_words", F.size(plain).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), labels(plain).alias("base_labels"), labels("found").alias("labels"), "score")
