"""Byte-level byte-pair encoding and decoding of whole texts with a public rank file."""

from __future__ import annotations

import base64
import heapq
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pitwall.llm.hash_table import IntTable
from pitwall.llm.texts import text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Code points with the Unicode property White_Space, as inside a character class.
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
COARSE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
SPACE_RUN = re.compile(f"[{SPACE}][{SPACE}]|\0")

NO_MERGE = np.int32(2**31 - 1)
#: Longer pieces are merged one by one with a heap, as a matrix row would take time square in its length.
LONGEST_ROW = 256
KNOWN_UNITS = 600_000
#: Longer units rarely recur; they are forgotten after each call, so the known ones take bounded memory.
LONGEST_KNOWN = 32


class ByteBpe:
    """Encoder and decoder for ranks given as lines ``base64(token) rank``; every single byte must have a rank."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._pieces = regex.compile(pattern).findall
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        joined = [
            (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items() for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        left, right, rank = np.array(joined or [(0, 0, 0)][:0], np.int64).reshape(-1, 3).T
        self._joined = IntTable(self._key(left, right), rank.astype(np.int32))
        self._known: dict[str, bytes] = {}
        self._passing: list[str] = []
        self._ranks_of_pairs: dict[int, int] = {}

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's joined bytes, NO_MERGE where they are no token or a side is padding."""
        found = self._joined.get(self._key(np.maximum(left, 0), np.maximum(right, 0)))
        return np.where((found < 0) | (left < 0) | (right < 0), NO_MERGE, found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian unsigned 32-bit integers."""
        if len(self._known) > KNOWN_UNITS:  # common words were met first
            self._known = dict(islice(self._known.items(), KNOWN_UNITS // 2))
        units = [self._units(text) for text in texts]
        self._learn(set().union(*units).difference(self._known))
        encoded = [b"".join(map(self._known.__getitem__, u)) for u in units]
        for unit in self._passing:
            self._known.pop(unit, None)
        self._passing.clear()
        return encoded

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    @staticmethod
    def _units(text: str) -> list[str]:
        """Cut a text before single spaces: no piece of the pattern crosses such a cut, and most units recur."""
        if not text:
            return []
        return COARSE.findall(text) if SPACE_RUN.search(text) else [u for u in text.replace(" ", "\0 ").split("\0") if u]

    def _learn(self, units: set[str]) -> None:
        """Encode new units. Words, alone or before a comma or full stop, need no search for the pattern's pieces."""
        fresh, parts = set(), {}
        for unit in units:
            word = unit[1:] if unit[0] == " " else unit
            if word.isalpha():
                fresh.add(unit)
            elif word.endswith((",", ".")) and word[:-1].isalpha():
                parts[unit] = (unit[:-1], unit[-1])
            else:
                parts[unit] = self._pieces(unit)
        fresh = fresh.union(*parts.values()).difference(self._known)
        self._passing += [unit for unit in fresh.union(parts) if len(unit) > LONGEST_KNOWN]
        rest = []
        for piece in fresh:
            data = piece.encode()
            if data in self.ranks:
                self._known[piece] = self.ranks[data].to_bytes(4, "little")
            else:
                rest.append((len(data), piece, data))
        rest.sort()
        for rows in _buckets([size for size, _, _ in rest]):
            merged = self._merge_rows([data for _, _, data in rest[rows]])
            self._known.update(zip([piece for _, piece, _ in rest[rows]], merged, strict=True))
        for unit, pieces in parts.items():
            self._known[unit] = b"".join(map(self._known.__getitem__, pieces))

    def _merge_rows(self, rows: list[bytes]) -> list[bytes]:
        """Merge padded rows together: each round joins every row's leftmost pair of least rank."""
        if len(rows[0]) > LONGEST_ROW:
            return [self._merge_long(row) for row in rows]
        lengths = np.array([len(row) for row in rows])
        tokens = np.full((len(rows), lengths.max()), -1, np.int32)
        tokens[np.arange(tokens.shape[1]) < lengths[:, None]] = self._bytes[np.frombuffer(b"".join(rows), np.uint8)]
        ranks = self._rank_of(tokens[:, :-1], tokens[:, 1:])
        out: list[bytes] = [b""] * len(rows)
        row = np.arange(len(rows))
        while row.size:
            line = np.arange(len(row))
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            least = ranks[line, at] if ranks.shape[1] else np.full(len(row), NO_MERGE)
            merging = least < NO_MERGE
            if not merging.all():
                ended = tokens[~merging]
                packed = ended[ended >= 0].astype("<u4").tobytes()
                ends = np.cumsum((ended >= 0).sum(axis=1) * 4).tolist()
                for i, start, end in zip(row[~merging].tolist(), [0, *ends], ends):
                    out[i] = packed[start:end]
                row, tokens, ranks, at, least = row[merging], tokens[merging], ranks[merging], at[merging], least[merging]
                line = np.arange(len(row))
                if not row.size:
                    break
            tokens[line, at] = least
            columns = np.arange(tokens.shape[1] - 1)
            tokens = np.take_along_axis(tokens, columns + (columns > at[:, None]), axis=1)
            if tokens.shape[1] == 1:
                ranks = ranks[:, :0]
                continue
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for pair, there in ((at - 1, at > 0), (at, at < tokens.shape[1] - 1)):
                i, j = line[there], pair[there]
                ranks[i, j] = self._rank_of(tokens[i, j], tokens[i, j + 1])
        return out

    def _merge_long(self, row: bytes) -> bytes:
        """The same merges for one long piece, in n log n steps."""
        tokens = self._bytes[np.frombuffer(row, np.uint8)]
        if not self._ranks_of_pairs:  # a plain table, as single pairs are looked up here
            self._ranks_of_pairs = self._joined.to_dict()
        joined = self._ranks_of_pairs
        heap = [(r, i) for i, r in enumerate(self._rank_of(tokens[:-1], tokens[1:]).tolist()) if r < NO_MERGE]
        heapq.heapify(heap)
        tokens, end = tokens.tolist(), len(tokens)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank = {i: r for r, i in heap}
        while heap:
            r, i = heapq.heappop(heap)
            if rank.get(i) != r:
                continue
            gone = after[i]
            tokens[i], tokens[gone] = r, -1
            rank.pop(gone, None)
            after[i] = after[gone]
            if after[i] < end:
                before[after[i]] = i
            for j in (before[i], i):
                rank.pop(j, None)
                if j >= 0 and after[j] < end:
                    new = joined.get(tokens[j] << 32 | tokens[after[j]])
                    if new is not None:
                        rank[j] = new
                        heapq.heappush(heap, (new, j))
        return np.array([t for t in tokens if t >= 0], "<u4").tobytes()


def _buckets(sizes: list[int], most: int = 20_000, cells: int = 2_500_000) -> Iterator[slice]:
    """Runs of rising sizes that are within a quarter of each other; none holds both long and other pieces."""
    start = 0
    while start < len(sizes):
        least = sizes[start]
        widest = max(least * 5 // 4, least + 1)
        end = min(bisect_right(sizes, widest if least > LONGEST_ROW else min(widest, LONGEST_ROW)), start + min(most, cells // least + 1))
        yield slice(start, end)
        start = end


_coders: dict[int, ByteBpe] = {}


def _coder(rank_file: bytes, pattern: str) -> ByteBpe:
    """One coder for each Python worker, as its tables take a while to build."""
    key = hash((rank_file, pattern))
    if key not in _coders:
        _coders.clear()
        _coders[key] = ByteBpe(rank_file, pattern)
    return _coders[key]


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text", keep: list[str] | None = None,
                 decoded: bool = False, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text; return the ``keep`` columns (all others by default), ``token_ids`` and ``n_tokens``.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers. With ``decoded`` the ids are also
    decoded again into the binary column ``decoded_text``. Special tokens are ordinary text. A null or empty text
    has no tokens. Columns of these names in the input are replaced. ``rank_file`` is the content of the file.
    """
    made = {"token_ids", "n_tokens", "decoded_text"}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in made and (keep is not None or c != text)]
    chosen = docs.select(*keep, docs[text].alias("_text"))
    schema = chosen.drop("_text").schema.add("token_ids", "binary").add("n_tokens", "long")
    if decoded:
        schema = schema.add("decoded_text", "binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(rank_file, pattern)
        for batch in batches:
            for part, texts in text_slices(batch, "_text"):
                ids = coder.encode(texts)
                new = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
                if decoded:
                    new.append(pa.array(map(coder.decode, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=schema.names)

    return chosen.mapInArrow(run, schema)
