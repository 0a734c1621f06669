"""Token ids of whole texts from a tokenizer file, with a cache of encoded words.

Prose repeats its words, and both supported tokenizer kinds (byte-level BPE and
BPE with word ends) never merge across a single space or line feed between two
words.  A text is therefore cut there, each distinct word is encoded once by the
``tokenizers`` library, and the text's ids are the joined ids of its words.
Texts with other white space next to such a cut, and texts that hold the string of
a special token, are encoded whole.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np

# Words that a cache takes before it is renewed. Two generations of two caches are
# kept, about 200 bytes a word: 200 MB for a Python worker at most.
CACHED_WORDS = 250_000
# Texts to encode in one call; few of them stay in the processor's cache.
TEXTS_TOGETHER = 60
# Words encoded in one call; the library is slower on very long and very short texts.
ENCODED_TOGETHER = 50
# Signs that are a piece of their own behind a word.
END_MARKS = frozenset(".,;:!?")


class _Words:
    """Ids of words, dropping those not met again since the last renewal."""

    def __init__(self):
        self.ids: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def missing(self, words: set[str]) -> list[str]:
        """Words without ids; those of the generation before are taken over."""
        found = []
        for w in words.difference(self.ids):
            ids = self._before.get(w)
            if ids is None:
                found.append(w)
            else:
                self.ids[w] = ids
        return found

    def renew(self) -> None:
        if len(self.ids) > CACHED_WORDS:
            self._before, self.ids = self.ids, {}


class WordCachedTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, as the library does with
    ``add_special_tokens=False``.  A null text gives no ids."""

    def __init__(self, path: str):
        # Imported here so that the module loads where only plans are built.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._line_feed = self._ids("\n").tobytes()
        # Stands between words that are encoded together. A tokenizer that drops line feeds needs a sign.
        self._mark = "\n" if self._line_feed else " | "
        self._mark_id = int(self._ids(self._mark)[0])
        self._space = " " if self._line_feed else ""
        # A word of Latin letters is one piece for the merges, so it needs no splitting: what
        # stands before it there, and how its letters are written.
        self._model = self._tokenizer.model
        self._lead = {before: self._piece(before + "a")[:-1] for before in {"", self._space}}
        self._spelled = {i: self._piece(chr(i)) for i in range(256) if chr(i).isalpha()}
        self._end_marks = {m: self._ids("a" + m)[1:].tobytes() for m in END_MARKS}
        self._first, self._next = _Words(), _Words()  # words that start a line, words after a space

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes, in the order of ``texts``."""
        lines = [[x.split(" ") for x in t.split("\n")] if t and not any(s in t for s in self._special) else [] for t in texts]
        self._learn(self._first, {x[0] for t in lines for x in t}, "")
        self._learn(self._next, set().union(*(x[1:] for t in lines for x in t)), self._space)
        first, after = self._first.ids, self._next.ids.__getitem__
        out = []
        for text, parts in zip(texts, lines):
            try:
                ids = self._line_feed.join([first[x[0]] + b"".join(map(after, x[1:])) for x in parts]) if parts else None
            except KeyError:  # a cut beside other white space: it has no ids of its own
                ids = None
            out.append(self._ids(text or "").tobytes() if ids is None else ids)
        self._first.renew()
        self._next.renew()
        return out

    def _learn(self, known: _Words, words: set[str], before: str) -> None:
        """Encode the words that ``known`` lacks, apart from those that can't stand alone."""
        sign = self._mark.strip()
        new = []
        for w in known.missing(words):
            body = w[:-1] if w[-1:] in END_MARKS else w
            if body.isalpha() and (body.isascii() or max(body) <= "\xff"):
                ids = known.ids.get(body) or self._letters(body, before)
                known.ids[w] = ids if body is w else ids + self._end_marks[w[-1]]
            elif w and not (w[0].isspace() or w[-1].isspace() or (sign and sign in w)):
                new.append(w)
        for i in range(0, len(new), ENCODED_TOGETHER):
            part = new[i : i + ENCODED_TOGETHER]
            ids = self._ids(before + (self._mark + before).join(part))
            data, start = ids.tobytes(), 0
            for w, end in zip(part, [*(4 * np.flatnonzero(ids == self._mark_id)).tolist(), len(data)], strict=True):
                known.ids[w] = data[start:end]
                start = end + 4

    def _piece(self, text: str) -> str:
        """The one piece that ``text`` is for the merges."""
        normal = self._tokenizer.normalizer.normalize_str(text) if self._tokenizer.normalizer else text
        [(piece, _)] = self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return piece

    def _letters(self, word: str, before: str) -> bytes:
        """Ids of a word of Latin letters up to U+00FF."""
        ids = [t.id for t in self._model.tokenize(self._lead[before] + word.translate(self._spelled))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordCachedTokenizer:
    """The process's tokenizer for a file; Python workers are reused, so its cache lives on."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCachedTokenizer(path)
