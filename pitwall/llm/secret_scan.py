"""Secrets in texts, told apart from published examples by how many owners use the same value."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pitwall.llm.texts import text_slices
from pitwall.session import materialize

#: Kind, pattern, the group that holds the secret, and the fewest characters it has. In the order used for equal starts.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("hosted", re.compile(r"gh[opsru]_[A-Za-z0-9]{36,}"), 0, 40),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"), 0, 30),
)
BASE_KINDS = ("assign", "access", "hex")
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: A value used by at least so many owners is a published example.
EXAMPLE_OWNERS = 3
#: Bits of entropy a character that a real credential has at least.
RANDOM_BITS = 2.5

SPANS = ArrayType(StructType().add("start", "integer").add("kind_order", "integer").add("kind", "string").add("end", "integer")
                  .add("digest", "string").add("random_looking", "boolean"))


def entropy(value: str) -> float:
    """Bits a character, by the value's own character frequencies."""
    return sum(n / len(value) * math.log2(len(value) / n) for n in Counter(value).values())


def find_spans(text: str) -> list[dict]:
    """All candidates by start, then kind; positions are code points, the end exclusive."""
    found = []
    lowered = text.lower()
    for order, (kind, pattern, group, least) in enumerate(KINDS):
        if kind == "assign" and not any(word in lowered for word in ASSIGNED_WORDS):
            continue
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) >= least:
                found.append({"start": match.start(), "kind_order": order, "kind": kind, "end": match.end(),
                              "digest": hashlib.sha256(value.encode()).hexdigest(), "random_looking": entropy(value) >= RANDOM_BITS})
    return sorted(found, key=lambda s: (s["start"], s["kind_order"]))


def find_secrets(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 repository: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``(doc_id, text_key, secrets)`` for every row of ``docs``; ``text_key`` is the text's xxhash64.

    ``secrets`` is an array by position of start, kind_order, kind, end, digest (SHA-256 of the value),
    random_looking, repositories, owners and ``live``. A repository's owner is its name up to the first slash.
    Over the whole corpus, a value is counted by distinct repositories and owners. It is ``live`` if fewer than
    ``example_owners`` owners use it and its characters look random; a null repository counts as one more owner
    of its own. Null and empty texts have an empty array. Repeated rows each get a row.
    """
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"),
                         F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), F.col(text).alias("text"))
    schema = chosen.drop("text").schema.add("spans", SPANS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind_order", pa.int32()), ("kind", pa.string()), ("end", pa.int32()),
                                   ("digest", pa.string()), ("random_looking", pa.bool_())]))
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(map(find_spans, texts), kind)], names=schema.names)

    scanned = materialize(chosen.mapInArrow(run, schema), spark, "secret-candidates")
    uses = scanned.select("doc_id", "text_key", "repository", F.explode("spans").alias("span"))
    spread = (
        uses.groupBy(F.col("span.digest").alias("digest"), "repository").agg(F.lit(1).alias("one"))
        .groupBy("digest").agg(F.count("one").alias("repositories"),
                               F.countDistinct(F.substring_index("repository", "/", 1)).alias("owners"))
    )
    judged = (
        uses.withColumn("digest", F.col("span.digest")).join(spread, "digest")
        .select("doc_id", "text_key", F.struct("span.*", "repositories", "owners", (
            F.col("span.random_looking") & (F.col("owners") < example_owners)).alias("live")).alias("secret"))
        .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("secret")).alias("secrets"))
    )
    rows, found = scanned.select("doc_id", "text_key").alias("rows"), judged.alias("found")
    return rows.join(found, F.expr("rows.doc_id <=> found.doc_id and rows.text_key = found.text_key"), "left").select(
        "rows.doc_id", "rows.text_key", F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)).alias("secrets"))


def span_list(secrets: Column | str) -> Column:
    """The spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redacted(text: Column, secrets: Column) -> Column:
    """The text with every live secret replaced by ``[KIND]``; overlapping secrets become one mark.

    Works on the text piece by piece from its start, so positions need no shift.
    """
    live = F.filter(secrets, lambda s: s.live)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("upto"))
    walked = F.aggregate(live, start, lambda a, s: F.when(s.start < a.upto, F.struct(
        a.done.alias("done"), F.greatest(a.upto, s.end).alias("upto"))).otherwise(F.struct(
            F.concat(a.done, F.substring(text, a.upto + 1, s.start - a.upto), F.lit("["), F.upper(s.kind), F.lit("]")).alias("done"),
            s.end.alias("upto"))))
    return F.when(F.size(live) == 0, text).otherwise(F.concat(walked.done, F.substring(text, walked.upto + 1, F.length(text))))
