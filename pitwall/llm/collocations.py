"""Collocations: phrases whose words occur together more often than their parts suggest.

Counts are kept as sorted streams, as language-model estimators do on disk. Each task counts phrases in blocks of
text; the sums over all blocks are stored once. The phrase stream is then put in the order of each phrase's first
part and in the order of its remaining part, and merge joins move through it and the count stream in step. That
gives the count of the left part, of the right part, and the most frequent extension, with no hash table of phrases.

Phrases of three words and more are counted in a pass of their own each, only where both parts that are one word
shorter are frequent. A bit map of fixed size tells which are; it may pass a rare part, never miss a frequent one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitwall.llm.texts import text_slices
from pitwall.session import materialize

#: Marks that end a piece of text; no phrase reaches over them.
PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Characters of text that a task counts at a time.
BLOCK_CHARS = 2_000_000
#: Rows handed over to Spark at a time.
BATCH_ROWS = 100_000
#: Bits of the map of frequent phrases that all tasks get: 8 MB.
MAP_BITS = 2**26
#: Bits of one row of the map, as Spark's bitmap functions make them.
ROW_BITS = 32_768
HASH_SEED = 42

_BREAK = b"."
_TO_BREAK = bytes.maketrans(PIECE_ENDS, _BREAK * len(PIECE_ENDS))


def count_phrases(texts: list[bytes], shortest: int, longest: int, frequent: np.ndarray | None = None) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Phrases of ``shortest`` to ``longest`` words and their counts, in parts; an empty phrase has the number of words.

    With a map of ``frequent`` phrases, only phrases are counted whose two parts of one word less are in it.
    """
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[_BREAK]
    words = _BREAK.join(texts).lower().translate(_TO_BREAK).replace(_BREAK, b" . ").split()
    single = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    numbers.default_factory = None  # it refers to the table itself, which would keep all words in memory
    where = np.flatnonzero(single)
    if shortest == 1:
        yield [b""], np.array([len(where)])
    keys = single[where]
    for length in range(1, longest + 1):
        _, first, names, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        first = where[first]
        phrases = lambda i: [b" ".join(words[w:w + length]) for w in first[i:i + BATCH_ROWS].tolist()]
        starts = range(0, len(first), BATCH_ROWS)
        if length >= shortest:
            yield from ((phrases(i), times[i:i + BATCH_ROWS]) for i in starts)
        if frequent is not None and length == longest - 1:
            bits = np.array([xxh64_intdigest(p, HASH_SEED) % MAP_BITS for i in starts for p in phrases(i)], np.int64)
            known = np.zeros(len(single) + 1, bool)
            known[where] = (frequent[bits >> 3] >> (bits & 7) & 1).astype(bool)[names]
            both = known[where] & known[where + 1]
            where, names = where[both], names[both]
        following = np.append(single, 0)[where + length]  # 0: a break, or the end of the block
        where, names, following = where[following > 0], names[following > 0], following[following > 0]
        keys = names * len(numbers) + following


def phrase_counts(docs: DataFrame, shortest: int, longest: int, frequent: np.ndarray | None = None,
                  text: str = "text", group: str = "lang") -> DataFrame:
    """``(lang, phrase, f)``: how often each phrase counted by :func:`count_phrases` occurs in a group's texts (null: ``und``)."""
    chosen = docs.select(F.coalesce(docs[group].cast("string"), F.lit("und")).alias("lang"), docs[text].alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: defaultdict[str, list[bytes]] = defaultdict(list)

        def counted() -> Iterator[pa.RecordBatch]:
            while waiting:
                lang, texts = waiting.popitem()
                for phrases, counts in count_phrases(texts, shortest, longest, frequent):
                    column = pa.array(phrases, pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(column)), column, pa.array(counts, pa.int64())], names=["lang", "phrase", "f"])

        size = 0
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                for lang, content in zip(part.column(0).to_pylist(), texts):
                    waiting[lang].append(content.encode())
                    size += len(content)
                if size > BLOCK_CHARS:
                    yield from counted()
                    size = 0
        yield from counted()

    return chosen.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def phrase_map(phrases: DataFrame) -> np.ndarray:
    """A bit map of MAP_BITS bits with the hash of every ``phrase`` set; Spark makes it in rows of 4 KB."""
    bit = F.xxhash64("phrase").bitwiseAND(MAP_BITS - 1)
    rows = phrases.select(F.floor(bit / ROW_BITS).alias("row"), (bit % ROW_BITS).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros((MAP_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, content in rows.collect():
        bits[row] = np.frombuffer(content, np.uint8)
    return bits.ravel()


def find_collocations(spark: SparkSession, docs: DataFrame, longest: int = 3, least: int = 10, share_percent: int = 50, top: int = 2000,
                      text: str = "text", group: str = "lang") -> DataFrame:
    """Each group's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z is lower-cased; texts are cut at ``.,;:!?`` and line ends, and words at blanks and tabs. Candidates are
    phrases of 2 to ``longest`` words with ``a >= least`` occurrences. Cut after its first words, a phrase has parts
    that occur ``l`` and ``r`` times; its ``score`` is the whole part of 1,000,000 * a * a / (l * r) at the cut where
    that is lowest (ties: the earliest). A phrase is left out if a longer candidate holds it in at least
    ``share_percent`` of 100 of its own occurrences. ``n`` is the number of words of the group. Ties in score go to
    the more frequent phrase, then to the first in byte order. Null texts are empty, a null group is ``und``; repeated
    rows count as often as they occur, and other columns are ignored. Counts may reach 10**15.
    """
    # Parts of a frequent phrase are as frequent, so the stored streams hold all counts that are needed.
    kept = lambda counts: materialize(counts.where((F.col("f") >= least) | (F.col("phrase") == "")), spark, "phrase-counts")
    counts = newest = kept(phrase_counts(docs, 1, min(longest, 2), text=text, group=group))
    for length in range(3, longest + 1):
        shorter = newest.where(F.size(F.split("phrase", " ", -1)) == length - 1)
        newest = kept(phrase_counts(docs, length, length, phrase_map(shorter), text, group))
        counts = counts.union(newest)
    words = F.split("phrase", " ", -1)
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", words.alias("words"), F.col("f").alias("a"))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("head"), part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("tail"))
    by_prefix = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")).hint("merge"), ["lang", "head"])
    by_suffix = by_prefix.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")).hint("merge"), ["lang", "tail"])
    score = F.expr("(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * 1000000) div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))")
    lowest = by_suffix.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    # The most frequent longer candidate that holds a phrase adds one word before or behind it.
    longer = phrases.where(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))).alias("phrase"))
    extended = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = lowest.join(extended.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < share_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("best.l").alias("l"), F.col("best.r").alias("r"), "n",
                                              F.col("best.score").alias("score"))
