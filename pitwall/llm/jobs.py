"""Entry points ``*_job(spark, source_dir)``: each applies one operator to a whole delivered table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    byte_bpe,
    collocations,
    embedding_dedup,
    language_id,
    metric_tree,
    mixing,
    quality_rules,
    repetitions,
    resharding,
    secret_scan,
    simhash,
    token_counts,
    warc,
)
from pitwall.session import materialize, new_work_dir

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a public tokenizer file; it is read once and sent to the tasks."""
    with open(os.path.join(folder or TOKENIZER_DIR, name), "rb") as file:
        return file.read()


def byte_bpe_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the digests of both."""
    docs = read_table(spark, source_dir, "documents")
    coded = byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep=["doc_id"], decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def secret_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document, with how many are live and how many are widely copied examples."""
    found = secret_scan.find_secrets(spark, read_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    base = F.filter("secrets", lambda s: s.kind.isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"), secret_scan.span_list("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"))


def simhash_near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: 4-word shingles, at most 4 differing bits."""
    groups = simhash.simhash_groups(spark, read_table(spark, source_dir, "documents"), shingle_words=4, radius=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def language_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen the held-out quarter."""
    docs = read_table(spark, source_dir, "documents")
    pieces = language_pieces()
    model = language_id.learn_languages(docs.where(~language_id.held_out("doc_id")), pieces)
    predicted = language_id.with_language(docs, model, pieces, keep=["doc_id"])
    return predicted.select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def language_pieces(folder: str | None = None) -> list[str]:
    """The letter pieces of the public multilingual vocabulary."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model", folder))
    return language_id.letter_pieces(vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size()))


def token_counts_job(spark: SparkSession, source_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context of 2,048 tokens."""
    counts = token_counts.count_tokens(spark, read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                       cache or new_work_dir(spark, "token-count-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def web_archive_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write all pages to web archives, read those back, and report each page's record."""
    path = path or new_work_dir(spark, "web-archive")
    warc.write_archive(read_table(spark, source_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = materialize(warc.read_archive(spark, path, payloads=False), spark, "archive-records")
    return warc.resolved(records).select(
        number("record_id").alias("page_id"), F.col("full_bytes").alias("payload_bytes"), F.col("full_digest").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def mix_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fifth of what four passes could give: English twice the weight of each other language, sources even."""
    return mixing.mix_sources(spark, read_table(spark, source_dir, "documents"), share=0.2, weights={"lang": {"en": 2.0}, "domain": {"prose": 4.0}})


def reshard_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Move the corpus from one shard a source to 40 shards of near equal bytes."""
    docs = read_table(spark, source_dir, "documents")
    stored = resharding.reshard(spark, docs, F.col("source"), 40, path or new_work_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    rows = materialize(stored.select("doc_id", (F.octet_length(text) + resharding.ROW_BYTES).cast("long").alias("size"),
                                     F.crc32(text).alias("text_crc32"), "shard"), spark, "stored-shards")
    return resharding.with_slots(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                              F.lit(None).cast("int").alias("grown_shard"))


def embedding_near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings with equal labels, at a cosine of 0.98 or more."""
    groups = embedding_dedup.embedding_groups(spark, read_table(spark, source_dir, "embeddings"), threshold=0.98)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def top_inner_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in whole numbers."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", metric_tree.whole_numbers("embedding").alias("vector"))
    return metric_tree.top_inner_products(spark, vectors, vectors.where("vec_id % 50 = 0"), k=5)


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations.find_collocations(spark, read_table(spark, source_dir, "documents"), longest=3, least=10, share_percent=50, top=2000)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the text without repetitions."""
    found = repetitions.with_runs(docs, keep=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("step"))))
    rows = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.step")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
                       F.expr("1000 * longest.length div -longest.step").alias("exponent_milli"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every document by rules whose cutoffs reject at most 2% of the good documents of a language."""
    judged = quality_rules.judge_documents(spark, read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
