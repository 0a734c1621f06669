"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row are
bound into one vector: the letters' vectors, rotated by their place, multiplied.
The sum (bundle) of all such vectors is the profile of a text or a language, and
a text gets the language whose profile has the highest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = 512
UNKNOWN = "und"
# Characters handled at a time; a longer text is bundled piece by piece.
CHUNK_CHARS = 500_000
TRIGRAMS_AT_ONCE = 16_384
_LETTER_BITS = 21
_MASK = (1 << _LETTER_BITS) - 1


def _letter_table() -> np.ndarray:
    """For each code point, the lower-case letter it stands for, or 0."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(len(table)):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


_TABLE: list[np.ndarray] = []


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and code of each letter trigram; words have a blank at both ends."""
    if not _TABLE:
        _TABLE.append(_letter_table())
    points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _TABLE[0][points].astype(np.int64)
    text = np.repeat(np.arange(-1, len(texts)), [1, *(len(t) + 1 for t in texts)])
    keep = (letters > 0) | np.append(letters[1:] > 0, False) | np.append(False, letters[:-1] > 0)
    letters, text = letters[keep], text[keep]
    codes = letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    middle = (letters[1:-1] > 0) & (codes > 0)
    return text[1:-1][middle], codes[middle]


def _vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vector of each trigram code."""
    points = np.stack([codes >> 2 * _LETTER_BITS, codes >> _LETTER_BITS & _MASK, codes & _MASK])
    letters, at = np.unique(points, return_inverse=True)
    of_letter = np.stack([np.random.default_rng(int(c)).integers(0, 2, DIMENSIONS) * 2.0 - 1 for c in letters]).astype(np.float32)
    first, middle, last = at.reshape(3, -1)
    return np.roll(of_letter, 2, axis=1)[first] * np.roll(of_letter, 1, axis=1)[middle] * of_letter[last]


def profiles(texts: list[str]) -> np.ndarray:
    """The profile of each text, one row each; all zero for a text without letters."""
    text, codes = _trigrams(texts)
    if not len(codes):
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    distinct = np.unique(codes)
    at = np.searchsorted(distinct, codes)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for low in range(0, len(distinct), TRIGRAMS_AT_ONCE):
        part = distinct[low : low + TRIGRAMS_AT_ONCE]
        inside = slice(None) if len(part) == len(distinct) else (at >= low) & (at < low + len(part))
        counts = np.bincount(text[inside] * len(part) + at[inside] - low, minlength=len(texts) * len(part))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ _vectors(part)
    return out


def _chunks(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts with their numbers in groups of bounded length; very long ones in pieces."""
    numbers, pieces, held = [], [], 0
    for i, t in enumerate(texts):
        for at in range(0, len(t or ""), CHUNK_CHARS):
            piece = t[at : at + CHUNK_CHARS]
            if held and held + len(piece) > CHUNK_CHARS or len(pieces) >= 256:
                yield numbers, pieces
                numbers, pieces, held = [], [], 0
            numbers.append(i)
            pieces.append(piece)
            held += len(piece)
    if pieces:
        yield numbers, pieces


def _batch_profiles(texts: list[str | None]) -> np.ndarray:
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for numbers, pieces in _chunks(texts):
        np.add.at(out, numbers, profiles(pieces))
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def learn_profiles(labelled: DataFrame, documents_per_language: int = 5_000) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled`` (text, lang), as a unit vector.

    Each different text counts alike, whatever its length and number of copies.
    Rows without lang or letters teach nothing.  About ``documents_per_language``
    texts of each language are read, drawn by a hash of the text; languages with
    fewer are read whole.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return {}
    million = 1_000_000
    part = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(million, -(-million * documents_per_language // n))))), F.col("lang"))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(million)) < part)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            unit = _unit(_batch_profiles(batch.column(0).to_pylist()))
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + unit[langs == lang].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": [list(v) for v in sums.values()]})

    parts = drawn.select("text", "lang").distinct().mapInArrow(bundle, "lang string, profile array<double>")
    total = parts.groupBy("lang").agg(F.array(*(F.sum(F.col("profile")[i]) for i in range(DIMENSIONS))).alias("profile"))
    found = {r["lang"]: np.array(r["profile"]) for r in total.collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if v.any()}


def identify(docs: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``has_letters`` to the rows of ``docs``, which has a ``text``.

    The score is the cosine with the chosen language's profile, 0 at least.  Null
    texts and texts without letters are ``und`` with score 0, as are all texts if
    no language is known.  Of equal cosines the first language by name wins.
    """
    names = np.array([*languages, UNKNOWN], object)
    matrix = np.stack([*languages.values(), np.zeros(DIMENSIONS)]).astype(np.float32)
    keep = [c for c in docs.columns if c not in ("lang_pred", "score", "has_letters")]
    at = keep.index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _batch_profiles(batch.column(at).to_pylist())
            cosine = _unit(rows) @ matrix.T
            best = cosine[:, :-1].argmax(axis=1) if len(names) > 1 else np.zeros(len(rows), int)
            lettered = rows.any(axis=1)
            best = np.where(lettered, best, len(names) - 1)
            score = np.clip(cosine[np.arange(len(rows)), best], 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(lettered)], [*keep, "lang_pred", "score", "has_letters"])

    rows = docs.select(*keep)
    added = T.StructType().add("lang_pred", "string").add("score", "double").add("has_letters", "boolean")
    return rows.mapInArrow(each, T.StructType([*rows.schema.fields, *added.fields]))
