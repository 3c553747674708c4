"""From raw documents to training tokens, in stages that each read what the one before has written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.llm.piece_transducer import encode_texts
from svcwatch.llm.repeated_text import remove_repeats
from svcwatch.llm.shingle_join import shingle_components
from svcwatch.llm.source_mix import mix_documents
from svcwatch.llm.toxic_spans import fit_on_labels, score_toxicity
from svcwatch.session import materialize
from svcwatch.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the folder's labels scores under 0.5."""
    model = fit_on_labels(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Rows of one id stay or go together."""
    found = shingle_components(docs, SIMILAR_PERCENT, SHINGLE_WORDS)
    gone = materialize(found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct(), "near-duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that an earlier document has; a document goes if nothing else was in it."""
    cut = remove_repeats(docs)
    left = F.length(F.translate("text", " \t\n\x0b\f\r", "")) > 0
    return cut.where((F.col("n_removed") == 0) | left).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: some not at all, those of small sources up to three times."""
    taken = mix_documents(docs).where("copies > 0").select(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_from"), "copies").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("taken_from"))
    return docs.join(taken, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document."""
    coded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again, so a lost executor costs one stage at most."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
