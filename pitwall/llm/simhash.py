"""Near-duplicate documents by SimHash fingerprints, compared 64 at a time as vertical bit planes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from pitwall.llm.components import connected_components, merge_labels
from pitwall.llm.texts import text_slices
from pitwall.session import materialize

HASH_SEED = 42
#: Fingerprints compared in one group: a bucket is cut so finely that it has about this many.
BUCKET_ROWS = 1024
#: The most fingerprints of one side of a group; larger buckets are compared block by block.
BLOCK_ROWS = 4096
ALL = np.uint64(2**64 - 1)


def fingerprint(text: str, shingle_words: int) -> int:
    """Bit i is set if it is set in more than half of the 64-bit hashes of the text's word shingles.

    A-Z is lower-cased and words are parted by ASCII white space. A text of fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[shingle_words:] or starts[-1:]
    digests = b"".join([xxh64_digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends)])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes())


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of every document and its ``fingerprint`` as a signed 64-bit integer (null text: empty)."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != "fingerprint"]
    chosen = docs.select(*keep, docs[text].alias("_text"))
    schema = chosen.drop("_text").schema.add("fingerprint", "long")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "_text"):
                prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(prints)], names=schema.names)

    return chosen.mapInArrow(run, schema)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Bit b of every fingerprint, packed 64 fingerprints to a word: an array of 64 rows."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view("<u8")


def _add(counter: list[np.ndarray], carry: np.ndarray, level: int) -> None:
    """Add one bit of weight 2**level in every lane; the last entry of the counter keeps what runs over."""
    for k in range(level, len(counter) - 1):
        counter[k], carry = counter[k] ^ carry, counter[k] & carry
    counter[-1] = counter[-1] | carry


def _beyond(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """The lanes whose count is more than the radius."""
    more, same = counter[-1], ALL
    for k in reversed(range(len(counter) - 1)):
        if radius >> k & 1:
            same = same & counter[k]
        else:
            more, same = more | (same & counter[k]), same & ~counter[k]
    return more


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int, strip: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index arrays (i, j) of all left[i], right[j] that differ in at most ``radius`` bits.

    Three planes at a time go through a carry-save adder into bitwise counters. A word of 64 fingerprints is
    dropped as soon as all of them are beyond the radius.
    """
    planes = bit_planes(right)
    unused = np.zeros(planes.shape[1], np.uint64)
    if len(right) % 64:
        unused[-1] = ALL << np.uint64(len(right) % 64)
    for start in range(0, len(left), strip):
        part = left[start:start + strip]
        masks = np.uint64(0) - ((part[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1))
        query, word = (x.ravel() for x in np.indices((len(part), planes.shape[1])))
        counter = [np.zeros(len(query), np.uint64) for _ in range(max(2, radius.bit_length()))] + [unused[word]]
        for plane in range(0, 64, 3):
            x, y, z = (planes[b, word] ^ masks[b, query] if b < 64 else np.uint64(0) for b in range(plane, plane + 3))
            _add(counter, x ^ y ^ z, 0)
            _add(counter, (x & y) | (z & (x ^ y)), 1)
            if plane % 9 == 6:
                near = _beyond(counter, radius) != ALL
                query, word, counter = query[near], word[near], [c[near] for c in counter]
        near = ~_beyond(counter, radius)
        hit, lane = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield start + query[hit], word[hit] * 64 + lane


def _links_in_group(radius: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        first, second = key[-2].as_py(), key[-1].as_py()
        block = rows.column("block").to_numpy()
        prints = rows.column("fingerprint").to_numpy().view(np.uint64)
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        labels = np.arange(len(prints))
        for i, j in close_pairs(prints[left], prints[right], radius):
            merge_labels(labels, left[i], right[j])
        linked = labels != np.arange(len(prints))
        prints = prints.view(np.int64)
        return pa.table({"a": prints[linked], "b": prints[labels[linked]]})
    return run


def fingerprint_links(spark: SparkSession, prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``radius`` bits of each other.

    Fingerprints that differ in at most r bits agree on one of r + 1 runs of bits, so each run makes buckets by
    its leading bits. The more fingerprints there are, the more bits are used. A bucket above BLOCK_ROWS is cut
    into blocks and every two blocks meet in a group of their own. Each group returns only links that hold its
    close fingerprints together, never all pairs.
    """
    bits = max(0, (prints.count() // BUCKET_ROWS).bit_length())
    edges = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    runs = [
        F.struct(F.lit(k).alias("run"),
                 F.shiftrightunsigned("fingerprint", end - min(bits, end - start))
                 .bitwiseAND((1 << min(bits, end - start)) - 1).alias("bits"))
        for k, (start, end) in enumerate(zip(edges, edges[1:]))
    ]
    rows = prints.select("fingerprint", F.explode(F.array(*runs)).alias("bucket")).select("fingerprint", "bucket.*")
    blocks = rows.groupBy("run", "bits").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                           lambda k: F.struct(F.least(k, "block").alias("first"), F.greatest(k, "block").alias("second")))
    return (
        rows.join(blocks, ["run", "bits"]).withColumn("block", block)
        .select("run", "bits", "fingerprint", "block", F.explode(meetings).alias("meeting"))
        .select("run", "bits", "fingerprint", "block", "meeting.*")
        .groupBy("run", "bits", "first", "second").applyInArrow(_links_in_group(radius), "a long, b long")
    )


def with_roots(spark: SparkSession, prints: DataFrame, radius: int) -> DataFrame:
    """Add ``root`` to a table of distinct fingerprints: the same one for all that links join."""
    roots = connected_components(spark, fingerprint_links(spark, prints.select("fingerprint"), radius))
    return prints.join(roots.toDF("fingerprint", "root"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def simhash_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each document, repeated rows included.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the smallest
    id that links reach. Null and empty texts have fingerprint zero and are linked like any other. Rows with a null
    id keep it and never name a group that has another id. Other columns are ignored.
    """
    own = with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words, keep=["doc_id"])
    own = materialize(own, spark, "fingerprints")
    distinct = materialize(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), spark, "distinct-fingerprints")
    grouped = with_roots(spark, distinct, radius)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return own.join(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
