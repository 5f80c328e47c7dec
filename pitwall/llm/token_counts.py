"""Token counts of documents, kept in a table by content digest so that no content is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.texts import text_slices
from pitwall.session import materialize, table_exists

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"
KNOWN_WORDS = 500_000


class WordCounter:
    """Counts the tokens of a tokenizer that drops white space, each word once.

    Such a tokenizer treats words between blanks apart from each other, so a text has as many tokens as its words.
    """

    def __init__(self, tokenizer_json: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if len(self._known) > KNOWN_WORDS:  # common words were met first
            self._known = dict(islice(self._known.items(), KNOWN_WORDS // 2))
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*words).difference(self._known))
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            coded = self._tokenizer.encode_batch(part, add_special_tokens=False)
            self._known.update(zip(part, (len(c) for c in coded)))
        return [sum(map(self._known.__getitem__, own)) for own in words]


@lru_cache(maxsize=1)
def word_counter(tokenizer_json: bytes) -> WordCounter:
    """The counter that all tasks of a worker process share: each new tokenizer would leave memory behind."""
    return WordCounter(tokenizer_json)


def content_digest(text: Column) -> Column:
    """SHA-256 of the text without blanks and line ends around it, which add no token; null counts as empty."""
    return F.sha2(F.trim(F.coalesce(text, F.lit("")), F.lit(" \n")), 256)


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_json: bytes, cache: str,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``, null and repeated ones included.

    ``cache`` is the folder of a Parquet table of counts by tokenizer digest and content digest. Each content that it
    lacks is encoded once and appended; one job at a time may append. The tokenizer must drop white space.
    """
    version = hashlib.sha256(tokenizer_json).hexdigest()
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        content_digest(F.col(text)).alias("digest"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = materialize(keyed.drop("text"), spark, "content-digests")
    # Repeats are found among digests alone, so that no text is sorted; a hot content's copies spread by their ids.
    misses = own.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    if table_exists(spark, cache):
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        misses = misses.join(stored.select("digest"), "digest", "left_anti")
    misses = misses.withColumnRenamed("digest", "missing").hint("shuffle_hash")
    texts = keyed.join(misses, (F.col("digest") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(tokenizer_json)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * len(texts)), part.column("digest"), pa.array(counter.count(texts), pa.int64())],
                    names=["tokenizer", "digest", "n_tokens"])

    counted = texts.select("digest", "text").mapInArrow(run, CACHE_SCHEMA)
    counted.dropDuplicates(["digest"]).write.mode("append").parquet(cache)
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return own.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
