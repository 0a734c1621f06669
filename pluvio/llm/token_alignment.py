"""Links between the tokens of two tokenizers that stand on the same bytes of a text.

The bytes that each token covers form an incidence matrix A (tokens by bytes) for
one tokenizer and B for the other, both in compressed sparse rows.  The product
A·Bᵀ, computed row by row after Gustavson, holds the number of shared bytes of every
overlapping pair.  Where tokens of both end at the same byte, a group ends; the
product of the tokens' incidence with groups links all pairs within a group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import stored_table

TEXTS_TOGETHER = 500
ROWS_TOGETHER = 1_000_000
# Pairs that stand for more than a millionth of all links are a million at most; tasks get them in one piece.
MOST_BUSY_PAIRS = 1_000_000


# --- sparse matrices ---------------------------------------------------------


@dataclass
class Rows:
    """A sparse matrix of whole numbers in compressed sparse rows."""

    ends: np.ndarray  # row i holds the entries ends[i] to ends[i + 1]
    columns: np.ndarray
    values: np.ndarray | None = None  # all one if missing

    def row_of_entry(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))


def runs(sizes: np.ndarray) -> Rows:
    """Incidence of rows that cover ``sizes`` columns each, one after the other."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return Rows(ends, np.arange(ends[-1]))


def transposed(m: Rows, n_columns: int) -> Rows:
    """``m`` of ones with rows and columns exchanged."""
    order = np.argsort(m.columns, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(m.columns, minlength=n_columns))])
    return Rows(ends, m.row_of_entry()[order])


def product(a: Rows, b: Rows) -> Rows:
    """``a`` times ``b``, both of ones: each row is the sum of the rows of ``b`` that a row of ``a`` names."""
    row, picked = a.row_of_entry(), np.diff(b.ends)[a.columns]
    if (picked == 1).all():
        column = b.columns[b.ends[a.columns]]
    else:
        first = np.cumsum(picked) - picked
        at = np.repeat(b.ends[a.columns] - first, picked) + np.arange(picked.sum())
        row, column = np.repeat(row, picked), b.columns[at]
    width = int(column.max(initial=0)) + 1
    cell = row * width + column
    if (cell[1:] < cell[:-1]).any():
        cell.sort()
    start = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.zeros(0, np.int64)
    row, column = np.divmod(cell[start], width)
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(a.ends) - 1))])
    return Rows(ends, column, np.diff(np.append(start, len(cell))))


def overlaps(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(token of A, token of B, shared bytes) for all overlapping tokens, some rows of A at a time.

    ``a`` and ``b`` are the tokens' sizes in bytes; both cover the same bytes.
    """
    b_ends, at = np.cumsum(b), 0
    for i in range(0, len(a), ROWS_TOGETHER):
        part = runs(a[i : i + ROWS_TOGETHER])
        size = int(part.ends[-1])
        first, last = np.searchsorted(b_ends, [at, at + size - 1], side="right")
        # The tokens of B on these bytes; the outer ones may reach beyond them.
        own = np.diff(np.clip(np.concatenate([[at], b_ends[first : last + 1]]), at, at + size))
        links = product(part, transposed(runs(own), size))
        yield i + links.row_of_entry(), first + links.columns, links.values
        at += size


def groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B, from 0, given their sizes."""
    a_ends, b_ends = np.cumsum(a), np.cumsum(b)
    shared = np.isin(a_ends, b_ends, assume_unique=True)
    return np.cumsum(shared) - shared, np.searchsorted(a_ends[shared], b_ends)


def group_links(a: np.ndarray, b: np.ndarray) -> Rows:
    """Links between all tokens of A (rows) and B (columns) that share a group."""
    of_a, of_b = groups(a, b)
    in_group = Rows(np.arange(len(of_a) + 1), of_a)
    return product(in_group, transposed(Rows(np.arange(len(of_b) + 1), of_b), int(of_a.max(initial=-1)) + 1))


# --- tokenizers ----------------------------------------------------------------


# How byte-level tokenizers of this kind cut a text before they merge bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level(path: str) -> list[bytes]:
    """Bytes of every id of a byte-level tokenizer file; none for its special tokens.

    Such a file writes printable bytes as themselves and the others, in order, as
    the characters from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    sign = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    entries, special = content["model"]["vocab"], {t["id"] for t in content["added_tokens"]}
    found = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        found[i] = b"" if i in special else bytes(map(sign.__getitem__, entry))
    return found


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), with the bytes of their ids."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.a_bytes = _byte_level(byte_path)
        # Ids rise in the order of the merges, so they are the ranks of their bytes.
        ranks = {x: i for i, x in enumerate(self.a_bytes) if x}
        self._a = Encoding("byte_level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_file=piece_path)
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both for a space and each text; none if the tokens don't spell exactly that."""
        nothing = np.zeros(0, "<u4")
        for text in texts:
            a, b = self._a.encode_ordinary(f" {text or ''}"), self._b.encode(text or "")
            spelled = b" " + text.encode() if text else None
            same = all(b"".join(map(table.__getitem__, ids)) == spelled for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            yield (np.array(a, "<u4"), np.array(b, "<u4")) if same else (nothing, nothing)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    return TokenizerPair(byte_path, piece_path)


# --- documents -----------------------------------------------------------------


def encoded_pairs(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(row, doc_id, a, b) for each row of ``docs`` (doc_id, text), stored: ids of both tokenizers.

    ``row`` is a number of its own for each row.  Ids are little-endian unsigned
    16-bit integers, or 32-bit ones for larger vocabularies.  Null and empty texts,
    and those that a tokenizer doesn't spell exactly, have no ids.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_path, piece_path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(at, TEXTS_TOGETHER)
                ids = [(a.astype(_width(pair.a_sizes)).tobytes(), b.astype(_width(pair.b_sizes)).tobytes()) for a, b in pair.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x, pa.binary()) for x in zip(*ids))], ["doc_id", "a", "b"])

    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, a binary, b binary")
    return stored_table(encoded.withColumn("row", F.monotonically_increasing_id()), "token_pairs")


def _width(sizes: np.ndarray) -> str:
    return "<u2" if len(sizes) <= 1 << 16 else "<u4"


@dataclass
class _Batch:
    """The tokens of some rows, joined: ids, sizes and tokens per row."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


def _batches(batches: Iterator[pa.RecordBatch], pair: TokenizerPair) -> Iterator[tuple[pa.RecordBatch, _Batch]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_TOGETHER):
            part = batch.slice(at, TEXTS_TOGETHER)
            joined = []
            for column, sizes in (("a", pair.a_sizes), ("b", pair.b_sizes)):
                own = [np.frombuffer(x, _width(sizes)) for x in part.column(column).to_pylist()]
                ids = np.concatenate(own).astype(np.int64)
                joined.append((ids, sizes[ids], np.array([len(x) for x in own])))
            yield part, _Batch(*(x for both in zip(*joined) for x in both))


def pair_counts(encoded: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(a, b, links, best): how many links hold each pair of ids, and if no other pair of this ``b`` has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_path, piece_path)
        for _, t in _batches(batches, pair):
            for i, j, _ in overlaps(t.a_sizes, t.b_sizes):
                code, links = np.unique(t.a[i] << 32 | t.b[j], return_counts=True)
                yield pa.RecordBatch.from_pydict({"code": code, "links": links})

    counts = encoded.select("a", "b").mapInArrow(count, "code long, links long").groupBy("code").agg(F.sum("links").alias("links"))
    b = F.col("code").bitwiseAND(F.lit(2**32 - 1))
    counts = stored_table(counts.select("code", b.cast("int").alias("b"), "links"), "token_pair_counts")
    # One row for each id of B, so no more than its vocabulary.
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(F.broadcast(most), "b").select(F.shiftright("code", 32).cast("int").alias("a"), "b", "links", (F.col("links") == F.col("most")).alias("best"))


def link_counts(encoded: DataFrame, counts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(row, n_links, n_best, count_sum) for each row of ``encoded``, given the stored ``pair_counts``.

    ``n_best`` links hold the commonest pair of their B id; ``count_sum`` adds up the
    pair counts of all links.
    """
    code = (F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("code")
    table = counts.select(code, "links", "best")
    limit = (counts.agg(F.sum("links")).first()[0] or 0) / MOST_BUSY_PAIRS
    busy = table.where(F.col("links") > limit).orderBy("code").toArrow()
    known = encoded.sparkSession.sparkContext.broadcast([busy.column(c).to_numpy() for c in table.columns])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_path, piece_path)
        codes, links, best = known.value
        for part, t in _batches(batches, pair):
            n_rows = part.num_rows
            row_of_token = np.repeat(np.arange(n_rows), t.n_a)
            sums, rare = np.zeros((3, n_rows), np.int64), [[] for _ in range(n_rows)]
            for i, j, _ in overlaps(t.a_sizes, t.b_sizes):
                code, row = t.a[i] << 32 | t.b[j], row_of_token[i]
                place = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
                found = codes[place] == code if len(codes) else np.zeros(len(code), bool)
                sums[0] += np.bincount(row, minlength=n_rows)
                ends = np.searchsorted(row, np.arange(n_rows + 1))
                for total, values in ((1, best), (2, links)):
                    so_far = np.concatenate([[0], np.cumsum(np.where(found, values[place], 0) if len(codes) else np.zeros(len(code), np.int64))])
                    sums[total] += so_far[ends[1:]] - so_far[ends[:-1]]
                for r, c in zip(row[~found].tolist(), code[~found].tolist()):
                    rare[r].append(c)
            columns = [part.column(part.schema.get_field_index("row")), *map(pa.array, sums), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_links", "n_best", "count_sum", "rare"])

    schema = "row long, n_links long, n_best long, count_sum long, rare array<long>"
    first = stored_table(encoded.select("row", "a", "b").mapInArrow(each, schema), "token_links")
    # Links of rare pairs look up their counts by a shuffle.
    rest = first.select("row", F.explode("rare").alias("code")).groupBy("row", "code").agg(F.count("*").alias("times"))
    rest = rest.join(table.where(F.col("links") <= limit), "code")
    rest = rest.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("links")).alias("more_count"))
    zero = F.lit(0)
    return first.join(rest, "row", "left").select(
        "row", "n_links", (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"), (F.col("count_sum") + F.coalesce("more_count", zero)).alias("count_sum")
    )


def token_groups(encoded: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, groups) for each row of ``encoded``.

    ``groups`` lists the ids of each group, those of A first: ``a1,a2|b1;a3|b2,b3``.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_path, piece_path)
        signs = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(pair.a_sizes), len(pair.b_sizes)))]
        for part, t in _batches(batches, pair):
            of_a, of_b = groups(t.a_sizes, t.b_sizes)
            last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (of_a, of_b))
            sign = np.concatenate([t.a + last_a * (len(signs) // 3), t.b + last_b * (len(signs) // 3 * 2)])
            order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
            sign = sign[order].tolist()
            ends = np.concatenate([[0], np.cumsum(t.n_a + t.n_b)]).tolist()
            texts = ["".join(map(signs.__getitem__, sign[i:j]))[:-1] for i, j in zip(ends, ends[1:])]
            so_far = np.concatenate([[0], np.cumsum(last_a)])
            a_ends = np.cumsum(t.n_a)
            n_groups = so_far[a_ends] - so_far[a_ends - t.n_a]
            own = [part.column(part.schema.get_field_index(c)) for c in ("row", "doc_id")]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, (t.n_a, t.n_b, n_groups, texts))], ["row", "doc_id", "n_a", "n_b", "n_groups", "groups"])

    return encoded.mapInArrow(each, "row long, doc_id long, n_a long, n_b long, n_groups long, groups string")
