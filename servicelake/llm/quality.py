"""Quality scores by co-training on two views of a page.

One classifier sees what the text looks like, the other only the page's metadata. Over some
rounds each labels the unlabelled pages it is surest of for the other. Both are then
calibrated on labelled pages that neither has learned from, and combined.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.llm.documents import column_blocks, packed_bytes, read_documents, text_bytes
from servicelake.llm.logistic import Logistic
from servicelake.llm.toxicity import held_out
from servicelake.sources.tables import read_table

SAMPLE = 20_000     # labelled pages learned from at most, and as many unlabelled ones
ROUNDS = 3
SURE = 0.95         # confidence that a pseudo-label needs
HANDED_OVER = 0.1   # share of the unlabelled pages that a view labels per round at most
BLOCK = 4 << 20
HASHED = 16         # columns for the source's name


def text_view(data: bytes) -> list[float]:
    """What a text looks like: length, letters, capitals, digits, signs, repeated words and lines."""
    text = data.decode()
    words, lines = text.split(), text.split("\n")
    size, n = max(1, len(text)), max(1, len(words))
    letters = np.frombuffer(data, np.uint8)
    counts = np.bincount(letters, minlength=256) / max(1, len(letters))
    again = sum(a == b for a, b in zip(words, words[1:]))
    signs = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    return [np.log1p(len(words)), size / n, counts[65:91].sum(), counts[48:58].sum(), signs, counts[ord("|")], counts[ord("!")],
            signs - counts[ord(".")] - counts[ord(",")], len(set(words)) / n, again / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
            counts[128:].sum(), max((len(list(g)) for _, g in groupby(words)), default=0) / n]


def metadata_view(lang: str | None, source: str | None, n_chars: int | None) -> list[float]:
    """What is known of a page besides its text."""
    size = np.log1p(max(0, n_chars or 0))
    name = [0.0] * HASHED
    name[sum((source or "").encode()) % HASHED] = 1.0
    return [size, size * size, float(n_chars is None), *(float(lang == x) for x in ("en", "de", "fr", "es")), *name]


def _views(batches):
    for batch in batches:
        _, offsets = packed_bytes(batch.column("data"))
        for first, last in column_blocks(offsets, BLOCK):
            part = batch.slice(first, last - first)
            meta = zip(*(part.column(c).to_pylist() for c in ("lang", "source", "n_chars")))
            yield part.column("doc_id"), part.column("label"), \
                np.array([text_view(x) for x in part.column("data").to_pylist()]), np.array([metadata_view(*m) for m in meta])


def _view_rows(batches):
    for _, label, text, meta in _views(batches):
        yield pa.record_batch([label, pa.array(list(text), pa.list_(pa.float64())), pa.array(list(meta), pa.list_(pa.float64()))],
                              names=["label", "text", "meta"])


class CoTrained:
    """Two views, each trained on the given labels and those that the other was sure of."""

    def __init__(self, views: list[np.ndarray], labels: np.ndarray, rounds: int = ROUNDS):
        """``labels`` holds 0, 1, or nan for unlabelled rows."""
        known = np.flatnonzero(~np.isnan(labels))
        calibration, learned = known[::4], np.setdiff1d(known, known[::4])
        own = [np.full(len(labels), np.nan) for _ in views]
        for y in own:
            y[learned] = labels[learned]
        unlabelled = np.isnan(labels)
        for turn in range(rounds + 1):
            self.models = [Logistic(x[~np.isnan(y)], y[~np.isnan(y)]) for x, y in zip(views, own)]
            if turn == rounds:
                break
            most = int(HANDED_OVER * unlabelled.sum())
            for k, (model, x) in enumerate(zip(self.models, views)):
                score, other = model.score(x), own[1 - k]
                free = np.flatnonzero(unlabelled & np.isnan(other) & (np.maximum(score, 1 - score) >= SURE))
                surest = free[np.argsort(-np.abs(score[free] - 0.5), kind="stable")[:most]]
                other[surest] = np.round(score[surest])
        self.combined = Logistic(self._margins([v[calibration] for v in views]), labels[calibration])

    def _margins(self, views: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([m.margin(x) for m, x in zip(self.models, views)])

    def score(self, views: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The combined score, and each view's own."""
        return self.combined.score(self._margins(views)), [m.score(x) for m, x in zip(self.models, views)]


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs(doc_id, text, lang, source, n_chars)`` and ``labels(doc_id, quality)`` -> ``(doc_id, score, text_score, metadata_score)``.

    Scores lie between 0 and 1, higher where a good label is likelier. Nulls in any column have values of their own.
    With no labels, or one kind only, there is nothing to learn and every score is 0.5."""
    pages = docs.select("doc_id", text_bytes().alias("data"), "lang", "source", F.col("n_chars").cast("long").alias("n_chars"))
    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.when(~held_out(), F.col("quality").cast("double")).alias("label"))
    chosen = usable.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    labelled = pages.join(F.broadcast(chosen), "doc_id")
    share = min(1.0, SAMPLE / max(1, docs.count()))
    rest = pages.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    sample = labelled.unionByName(rest.withColumn("label", F.lit(None).cast("double")))
    rows = sample.mapInArrow(_view_rows, "label double, text array<double>, meta array<double>").toPandas()
    known = rows["label"].astype(float).to_numpy() if len(rows) else np.zeros(0)
    if min((known == 0).sum(), (known == 1).sum()) < 8:
        return pages.select("doc_id", *(F.lit(0.5).alias(c) for c in ("score", "text_score", "metadata_score")))
    model = CoTrained([np.stack(rows["text"]), np.stack(rows["meta"])], known)

    def run(batches):
        for ids, _, text, meta in _views(batches):
            score, (by_text, by_meta) = model.score([text, meta])
            yield pa.record_batch([ids, pa.array(score), pa.array(by_text), pa.array(by_meta)],
                                  names=["doc_id", "score", "text_score", "metadata_score"])
    return pages.withColumn("label", F.lit(None).cast("double")).mapInArrow(
        run, "doc_id long, score double, text_score double, metadata_score double")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, a quality score, the label it predicts, both views' scores, and whether its own label was held out."""
    scores = quality_scores(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "text_score", "metadata_score")
