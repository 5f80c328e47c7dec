"""Turn raw documents into training tokens: language, near copies, secrets, mixture, encoding.

``python -m corpus_pipeline SOURCE_DIR OUTPUT`` runs all stages over ``SOURCE_DIR/documents.parquet``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import byte_bpe, jobs, language_id, mixing, secret_scan, simhash
from pitwall.session import build_session, materialize

#: The mixture: four fifths of the corpus, each document at most once, with prose and English favoured.
MIX_SHARE = 0.8
MIX_WEIGHTS = {"lang": {"en": 2.0}, "domain": {"prose": 4.0}}


#: Columns that the stages use; all others pass through them.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: From this score on, a predicted language replaces a stated one. On held-out documents no such prediction was wrong.
CONFIDENT = 0.9


def keeps_other_columns(stage: Callable) -> Callable:
    """Let columns beyond those of documents pass a stage unchanged, whatever their names."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        passing = {name: name if name in DOCUMENT_COLUMNS else f"_other_{i}" for i, name in enumerate(docs.columns)}
        done = stage(spark, docs.toDF(*passing.values()), sf_dir)
        return done.select(*passing.values()).toDF(*docs.columns)
    return run


@keeps_other_columns
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; give the predicted language to those that lack one or clearly have another."""
    pieces = jobs.language_pieces()
    model = language_id.learn_languages(docs, pieces)
    kept = language_id.with_language(docs, model, pieces, keep=docs.columns).where(F.col("lang_pred") != language_id.UNDETERMINED)
    stated = F.when(F.col("score") < CONFIDENT, F.col("lang"))
    return kept.withColumn("lang", F.coalesce(stated, "lang_pred")).select(*docs.columns)


@keeps_other_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the smallest id, then the smallest text digest; null ids come last.

    Different texts stay even if they share an id or have none.
    """
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    prints = materialize(simhash.with_fingerprints(keyed, shingle_words=4, keep=["doc_id", "text_key"]), spark, "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), spark, "distinct-fingerprints")
    first = simhash.with_roots(spark, distinct, radius=4).groupBy("root").agg(F.min("first").alias("first"))
    kept = first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select(*docs.columns)


@keeps_other_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials that look live by a mark of their kind; published examples stay."""
    found = secret_scan.find_secrets(spark, docs).where(F.exists("secrets", lambda s: s.live))
    found = found.dropDuplicates(["doc_id", "text_key"]).select(F.col("doc_id").alias("found_id"), "text_key", "secrets")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("text_key"))
    text = F.when(F.col("secrets").isNull(), F.col("text")).otherwise(secret_scan.redacted(F.col("text"), F.col("secrets")))
    return (docs.join(found, same, "left").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


@keeps_other_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the weighted mixture of domains, languages and sources uses."""
    keyed = docs.withColumn("mix_key", F.xxhash64("doc_id", "text"))  # ids may be null or repeated
    used = mixing.mix_sources(spark, keyed, MIX_SHARE, MIX_WEIGHTS, epochs=1, doc_id="mix_key").select(F.col("doc_id").alias("used_key")).distinct()
    return keyed.join(used, F.col("mix_key") == F.col("used_key"), "left_semi").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its packed token ids."""
    return byte_bpe.encode_texts(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixture", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder and read by the next."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
