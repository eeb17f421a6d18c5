"""From collected documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns packed pieces. ``run`` stores every stage's rows and reads them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.llm.copies import mark_copies
from servicelake.llm.documents import read_documents, store, text_or_empty
from servicelake.llm.packing import pack
from servicelake.llm.passages import cut_repeats
from servicelake.llm.shingles import linked_documents
from servicelake.llm.toxicity import toxicity_scores
from servicelake.llm.vocabulary import tokenizer_path
from servicelake.sources.tables import read_table

NEAR_WORDS, NEAR_PERCENT = 5, 80
PASSAGE_BYTES = 200  # less than any passage of over 50 words


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.5 or more."""
    scored = toxicity_scores(docs, read_table(spark, data_dir, "labels"), tuple(docs.columns))
    return scored.where("score < 0.5").select("carried.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return mark_copies(docs, tuple(docs.columns)).where("kept").select("carried.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is linked by similar wording. Documents without an id stay.

    Ids may be repeated: documents are told apart by a hash of id and text together."""
    key = F.xxhash64("doc_id", text_or_empty())
    linked = linked_documents(docs.where("doc_id IS NOT NULL").select(key.alias("doc_id"), "text"), NEAR_WORDS, NEAR_PERCENT)
    others = linked.where("doc_id != component_id").select(F.col("doc_id").alias("key"))
    rows = docs.select(F.struct("*").alias("row"), F.when(F.col("doc_id").isNotNull(), key).alias("key"))  # whatever columns the documents have
    return rows.join(others, "key", "left_anti").select("row.*")


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in more than one place out of the texts; every document stays. Null texts become empty."""
    cut = cut_repeats(docs, PASSAGE_BYTES, tuple(c for c in docs.columns if c != "text"), characters=True)
    text = F.col("kept").cast("string")
    changed = F.when(F.col("n_removed") > 0, F.char_length(text)).otherwise(F.col("carried.n_chars"))
    return cut.select(*((text if c == "text" else changed if c == "n_chars" else F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and lay them out in sequences of 4,096 tokens."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents: the packed pieces."""
    rows = read_documents(spark, data_dir)
    for name, stage in STAGES:
        rows = store(stage(spark, rows, data_dir), name.replace(" ", "-"))
    return rows
