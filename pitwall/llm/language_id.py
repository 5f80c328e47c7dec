"""Language identification with unigram pieces, summed over all ways to cut a word into pieces."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.hash_table import IntTable
from pitwall.llm.texts import text_slices

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are scored in stretches of so many letters.
STRETCH = 24
LONGEST_PIECE = 12
BASE = np.uint64(0x100000001B3)
#: Probability of a letter that the vocabulary lacks, and the weight of even use of all pieces.
UNKNOWN = 1e-9
SMOOTHING = 0.05
KNOWN_WORDS = 400_000


def letter_pieces(pieces: Iterable[str], boundary: str = "▁") -> list[str]:
    """The vocabulary's pieces of letters only, in lower case, with its mark of a word's start kept."""
    kept = {p.lower() for p in pieces if p.strip(boundary).isalpha() and boundary not in p[1:] and len(p) <= LONGEST_PIECE}
    return sorted(kept | {boundary})


def words_of(text: str, boundary: str = "▁") -> list[str]:
    """Runs of letters in lower case, each marked at its start and cut into stretches."""
    words = LETTERS.findall(text.lower())
    if not all(map(str.isalpha, words)):  # the pattern also takes number signs such as ² and Ⅷ
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if max(map(len, words), default=0) > STRETCH:
        words = [w[i:i + STRETCH] for w in words for i in range(0, len(w), STRETCH)]
    return words


class PieceLattice:
    """All segmentations of words over a fixed vocabulary, for whole arrays of words of one length."""

    def __init__(self, pieces: list[str], boundary: str = "▁"):
        self._boundary = boundary
        hashes = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            for code in piece:
                hashes[i] = hashes[i] * BASE + np.uint64(ord(code))
        self._table = IntTable(hashes, np.arange(len(pieces), dtype=np.int32))

    def spans(self, words: list[str]) -> Iterator[tuple[np.ndarray, int, dict[tuple[int, int], np.ndarray]]]:
        """For each word length: the words' positions, their length, and the piece ids by (start, end)."""
        sizes = np.array([len(w) + 1 for w in words])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            codes = np.frombuffer("".join(self._boundary + words[i] for i in rows).encode("utf-32-le"), "<u4").reshape(len(rows), size).astype(np.uint64)
            ids = {}
            for start in range(size):
                value = np.zeros(len(rows), np.uint64)
                for end in range(start + 1, min(size, start + LONGEST_PIECE) + 1):
                    value = value * BASE + codes[:, end - 1]
                    found = self._table.get(value)
                    if end == start + 1 or (found >= 0).any():
                        ids[start, end] = found
            yield rows, int(size), ids

    @staticmethod
    def forward(size: int, ids: dict, chances: np.ndarray) -> list[np.ndarray]:
        """Summed probability of all segmentations of each prefix; ``chances`` has a last row for unknown letters."""
        total: list = [1.0] + [0.0] * size
        for (start, end), piece in sorted(ids.items()):
            # a piece of several letters that is not in the vocabulary adds nothing
            chance = chances[piece] if end == start + 1 else np.where((piece >= 0)[:, None], chances[piece], 0.0)
            total[end] = total[end] + total[start] * chance
        return total

    def log_chance(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability, one column for each language."""
        out = np.zeros((len(words), chances.shape[1]))
        for rows, size, ids in self.spans(words):
            out[rows] = np.log(self.forward(size, ids, chances)[size])
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` copies of the words, over all segmentations by their probability."""
        used = np.zeros(len(chances))
        for rows, size, ids in self.spans(words):
            before = self.forward(size, ids, chances)
            after: list = [0.0] * size + [1.0]
            for (start, end), piece in sorted(ids.items(), reverse=True):
                chance = chances[piece] if end == start + 1 else np.where((piece >= 0)[:, None], chances[piece], 0.0)
                after[start] = after[start] + after[end] * chance
            for (start, end), piece in ids.items():
                known = piece >= 0
                share = (before[start] * chances[piece] * after[end] / before[size])[:, 0] * counts[rows]
                np.add.at(used, piece[known], share[known])
        return used


def training_sample(docs: DataFrame, per_language: int, doc_id: str, text: str, lang: str) -> DataFrame:
    """At most ``per_language`` documents of each language, those first by a hash of their id."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang")).where("lang is not null and doc_id is not null")
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language).select("doc_id", "lang")
    )
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.col(text).isNotNull())
    # At most per_language ids for each language.
    return texts.join(F.broadcast(ids), "doc_id")


def learn_languages(docs: DataFrame, pieces: list[str], per_language: int = 500, passes: int = 3,
                    doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Piece probabilities of each language in ``docs``, by expectation maximisation on a bounded sample.

    The sample holds at most ``per_language`` whole documents a language, so one task can fit one language.
    Documents with a null language, id or text are not used. The last entry is for letters without a piece.
    """
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pd.DataFrame({"lang": batch.column("lang").to_pylist(), "word": [words_of(t) for t in batch.column("text").to_pylist()]})
            grouped = words.explode("word").dropna().groupby(["lang", "word"]).size().reset_index(name="n")
            yield pa.RecordBatch.from_pandas(grouped.astype({"lang": str, "word": str, "n": "int64"}), preserve_index=False)

    def fit(words: pd.DataFrame) -> pd.DataFrame:
        lattice, names, counts = PieceLattice(pieces), words["word"].tolist(), words["n"].to_numpy(np.float64)
        chances = np.full((len(pieces) + 1, 1), 1 / len(pieces))
        for _ in range(passes):
            chances[-1] = UNKNOWN
            used = lattice.expected_counts(names, counts, chances)[:-1]
            chances[:-1, 0] = (1 - SMOOTHING) * used / max(used.sum(), 1e-300) + SMOOTHING / len(pieces)
        chances[-1] = UNKNOWN
        return pd.DataFrame({"lang": words["lang"].iloc[0], "chances": [chances[:, 0].tolist()]})

    sample = training_sample(docs, per_language, doc_id, text, lang)
    words = sample.select("lang", "text").mapInArrow(count_words, "lang string, word string, n long")
    fitted = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).groupBy("lang").applyInPandas(fit, "lang string, chances array<double>")
    return {row["lang"]: np.array(row["chances"]) for row in fitted.collect()}


def with_language(docs: DataFrame, model: dict[str, np.ndarray], pieces: list[str], text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the ``keep`` columns (all by default), from the whole text alone.

    The score is the language's share of the geometric mean probability of a word, from 0 to 1. A text that is null
    or has no letter is ``und`` with score 0. Ties go to the language whose name sorts first.
    """
    languages = sorted(model)
    chances = np.column_stack([model[name] for name in languages]) if languages else np.zeros((len(pieces) + 1, 0))
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    chosen = docs.select(*keep, docs[text].alias("_text"))
    schema = chosen.drop("_text").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(pieces)
        known: dict[str, int] = {}
        table = np.zeros((0, len(languages)))
        for batch in batches:
            for part, texts in text_slices(batch, "_text"):
                if len(known) > KNOWN_WORDS:  # common words were met first
                    known = dict(islice(known.items(), KNOWN_WORDS // 2))
                    table = table[: len(known)]
                words = [words_of(t) for t in texts]
                new = list(set().union(*words).difference(known))
                known.update(zip(new, range(len(known), len(known) + len(new))))
                table = np.concatenate([table, lattice.log_chance(new, chances)])
                guesses, scores = [], []
                for own in words:
                    if not own or not languages:
                        guesses.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    mean = table[list(map(known.__getitem__, own))].mean(axis=0)
                    best = int(mean.argmax())
                    guesses.append(languages[best])
                    scores.append(float(1 / np.exp(mean - mean[best]).sum()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(guesses, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return chosen.mapInArrow(run, schema)


def held_out(doc_id: Column | str, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that training must not see."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(folds)) == fold
