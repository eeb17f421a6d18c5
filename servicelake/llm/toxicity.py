"""Toxicity scores from a learned lexicon, misspellings included.

Terms are words, or beginnings of words, that labelled toxic texts use far more than others.
Texts are searched for them with one edit allowed, except in words that clean texts use. The words around each match tell quotation
and report from abuse. A logistic model weighs the counts.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.llm.documents import column_blocks, packed_bytes, read_documents, text_bytes
from servicelake.llm.lexicon import MIN_BEGINNING, MISSPELT, Lexicon
from servicelake.llm.logistic import Logistic
from servicelake.sources.tables import read_table

TRAINING_TEXTS = 20_000   # labelled texts that are learned from at most
BEGINNINGS = range(4, 9)  # letters of the beginnings of words that can be terms
BLOCK = 1 << 19
WINDOW = 4                # words on either side of a match that count as its context
AROUND = ".,;:!?()[]{}<>*_#&%$|\"'«»„“”‘’"
QUOTES = set("\"«»„“”‘’")
REPORTING = {"said", "says", "called", "wrote", "quote", "quoted", "word", "term", "reported"}


def _terms(text: str) -> set[str]:
    words = {w.strip(AROUND) for w in text.lower().split()}
    return {w for w in words if w.isalpha()} | {w[:n] + "*" for w in words if w.isalpha() for n in BEGINNINGS if len(w) > n}


def _count_terms(among):
    """How many texts of a partition have each term, of those in ``among`` if given."""
    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for data in batch.column(0).to_pylist():
                terms = _terms(data.decode())
                counts.update(terms if among is None else terms & among.value)
        if counts:
            yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["term", "n"])
    return run


def learn_terms(toxic: DataFrame, clean: DataFrame) -> list[str]:
    """Terms that set ``toxic(data)`` apart from ``clean(data)``, both bounded samples of texts.

    A term counts when chance would hardly put it into so many toxic texts, given all terms there are."""
    spark, schema = toxic.sparkSession, "term string, n long"
    texts, others = toxic.count(), clean.count()
    if not texts or not others:
        return []
    used = toxic.mapInArrow(_count_terms(None), schema).groupBy("term").agg(F.sum("n").alias("n")).where("n >= 3")
    used = {r.term: r.n for r in used.collect()}
    among = spark.sparkContext.broadcast(frozenset(used))
    also = {r.term: r.n for r in clean.mapInArrow(_count_terms(among), schema).groupBy("term").agg(F.sum("n").alias("n")).collect()}
    base, strength = texts / (texts + others), {}
    for term, n in used.items():
        share = n / (n + also.get(term, 0))
        if share >= 0.75:
            m = also.get(term, 0)
            strength[term] = n * math.log(share / base) + (m * math.log((1 - share) / (1 - base)) if m else 0)
    enough = math.log(len(used) + 1) + 1
    kept: list[str] = []
    covering: set[str] = set()
    # beginnings stand for longer ones once they are long enough to match misspelt; words stay, to match misspelt as a whole
    for term in sorted(strength, key=lambda t: (len(t.rstrip("*")), t)):
        if strength[term] >= enough and (term[-1] != "*" or not any(term[:n] + "*" in covering for n in range(MIN_BEGINNING, len(term) - 1))):
            kept.append(term)
            covering.add(term)
    return sorted(kept, key=lambda t: -strength[t])


def _count_misspelt(lexicon):
    """How many toxic and clean texts of a partition have each word that matches a term only with an edit."""
    def run(batches):
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for label, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = list({w.strip(AROUND) for w in data.as_py().decode().lower().split()})
                for i in np.flatnonzero(lexicon.value.match(words) == MISSPELT).tolist():
                    counts.setdefault(words[i], [0, 0])[int(label)] += 1
        if counts:
            clean, toxic = zip(*counts.values())
            yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())], names=["word", "clean", "toxic"])
    return run


def ordinary_words(lexicon: Lexicon, training: DataFrame) -> frozenset[str]:
    """Words close to a term that are no misspellings of it: ``training(label, data)`` has them in clean texts too."""
    counts = training.mapInArrow(_count_misspelt(training.sparkSession.sparkContext.broadcast(lexicon)), "word string, clean long, toxic long")
    return frozenset(r.word for r in counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                     .where("clean >= 2 AND clean >= toxic").collect())


FEATURES = ["plain", "misspelt", "quoted", "share", "kinds"]


def text_features(lexicon: Lexicon, texts: list[str]) -> np.ndarray:
    """Per text: terms in plain use, those of them misspelt, terms quoted or reported, their share of words, and different terms.

    Misspelt terms count as plain use too."""
    split = [t.lower().split() for t in texts]
    words = list(set().union(*split)) if split else []
    verdicts = lexicon.match([w.strip(AROUND) for w in words])
    hits = {words[i]: int(verdicts[i]) for i in np.flatnonzero(verdicts).tolist()}
    known = hits.keys()
    out = np.zeros((len(texts), len(FEATURES)))
    for row, own in zip(out, split):
        if known.isdisjoint(own):
            continue
        places = [i for i, w in enumerate(own) if w in hits]
        for i in places:
            near = own[max(0, i - WINDOW):i + WINDOW + 1]
            quoted = bool(QUOTES & set(own[i])) or any(w.strip(AROUND) in REPORTING for w in near)
            row[2 if quoted else 0] += 1
            row[1] += not quoted and hits[own[i]] == MISSPELT
        row[3] = len(places) / len(own)
        row[4] = len({own[i] for i in places})
    return np.log1p(out * [1, 1, 1, 1000, 1])


def _features(lexicon):
    def run(batches):
        for batch in batches:
            _, offsets = packed_bytes(batch.column(1))
            for first, last in column_blocks(offsets, BLOCK):
                rows = text_features(lexicon.value, [x.decode() for x in batch.column(1)[first:last].to_pylist()])
                yield pa.record_batch([batch.column(0)[first:last], pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "features"])
    return run


def _scores(lexicon, model):
    """A column function from a text's bytes to its score. Only the bytes go to the worker; other columns stay where they are."""
    def score(data: pa.Array) -> pa.Array:
        _, offsets = packed_bytes(data)
        return pa.array(np.concatenate([model.score(text_features(lexicon.value, [x.decode() for x in data[first:last].to_pylist()]))
                                        for first, last in column_blocks(offsets, BLOCK)] or [np.zeros(0)]), pa.float64())
    return F.arrow_udf(score, "double")


def held_out(doc_id: str = "doc_id"):
    """Whether a row's label is kept for measuring and never learned from: one row in five, by a hash of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_TEXTS) -> DataFrame:
    """At most ``most`` labelled texts as ``(doc_id, data, label)``, none of them held out; chosen by a hash of the id."""
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("double").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", text_bytes().alias("data")).join(F.broadcast(chosen), "doc_id")


def toxicity_scores(docs: DataFrame, labels: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``docs(doc_id, text)`` and ``labels(doc_id, toxic)`` -> ``(carried, score)`` for every document.

    ``score`` lies between 0 and 1, higher where a toxic label is likelier; null and empty texts get the score of a
    text without terms. Without labels of both kinds every score is 0. ``carried`` is a struct of the columns named
    by ``carry``."""
    spark = docs.sparkSession
    texts = docs.select(F.struct(*carry).alias("carried"), text_bytes().alias("data"))
    training = training_texts(docs, labels, "toxic").select("label", "data").persist()
    terms = learn_terms(training.where("label = 1").select("data"), training.where("label = 0").select("data"))
    if not terms:
        training.unpersist()
        return texts.select("carried", F.lit(0.0).alias("score"))
    lexicon = Lexicon(terms)
    lexicon.ordinary = ordinary_words(lexicon, training)
    lexicon = spark.sparkContext.broadcast(lexicon)
    rows = training.mapInArrow(_features(lexicon), "label double, features array<double>").collect()
    training.unpersist()
    features, label = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    # labelled texts may hold few misspellings, so each is learned from again as if all its terms were misspelt
    misspelt = features.copy()
    misspelt[:, FEATURES.index("misspelt")] = features[:, FEATURES.index("plain")]
    model = Logistic(np.concatenate([features, misspelt]), np.concatenate([label, label]))
    return texts.select("carried", _scores(lexicon, model)("data").alias("score"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, a toxicity score, the label it predicts, and whether its own label was held out."""
    scores = toxicity_scores(read_documents(spark, data_dir), read_table(spark, data_dir, "labels")).select("carried.doc_id", "score")
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
