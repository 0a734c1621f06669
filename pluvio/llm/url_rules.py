"""URL filter rules found through their rarest literal token.

A rule names a host and the start of a path (``example.com/en/``).  It is
compiled to a regular expression, but filed under one token only: the one of its
tokens that the URLs hold least often.  A URL's tokens fetch the rules filed
under them, and only those run their expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The whole rule list goes to every task; longer lists are refused.
MOST_RULES = 200_000
_TOKEN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def pattern(self) -> re.Pattern:
        """Matches a URL's host and path, which a slash parts, as no host holds one."""
        return re.compile(rf"(?:[^/]*\.)?{re.escape(self.host)}(?=/|\Z){re.escape(self.path)}")

    def tokens(self) -> list[str]:
        """Whole tokens of every URL that the rule fits.

        The path's last token may go on in the URL, unless a separator ends it.
        """
        path = _TOKEN.findall(self.path)
        if path and _TOKEN.match(self.path[-1]):
            path.pop()
        return _TOKEN.findall(self.host) + path


class RuleIndex:
    """Rules by rarest token; of those that fit a URL, the longest decides."""

    def __init__(self, rules: Iterable[Rule], frequency: dict[str, int]):
        self._by_token: dict[str | None, list[tuple[Rule, re.Pattern]]] = defaultdict(list)
        for r in rules:
            token = min(r.tokens(), key=lambda t: (frequency.get(t, 0), t), default=None)
            self._by_token[token].append((r, r.pattern()))

    def find(self, host: str, path: str) -> Rule | None:
        subject = host + path
        tokens = {None, *_TOKEN.findall(host), *_TOKEN.findall(path)}
        fitting = [r for t in tokens for r, pattern in self._by_token.get(t, ()) if pattern.match(subject)]
        return max(fitting, key=lambda r: (len(r.text), len(r.host), r.text, r.verdict), default=None)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.when(F.locate("://", url) > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to the rows of ``pages`` (key, url), in this order.

    ``rule`` is the deciding rule's text; without a fitting rule it is null and the
    verdict is ``default``.  A null URL has an empty host and path.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} fit in every task")
    key, url = pages.columns
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))

    # How often the rules' own tokens occur in the URLs.
    literal = sorted({t for r in rules for t in r.tokens()})
    tokens = parts.select(F.explode(F.regexp_extract_all(F.concat_ws("/", "host", "path"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))).alias("token"))
    frequency = dict(map(tuple, tokens.where(F.col("token").isin(literal)).groupBy("token").count().collect())) if literal else {}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules, frequency)
        for batch in batches:
            found = [index.find(h, p) for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            rule = pa.array([r and r.text for r in found], pa.string())
            verdict = pa.array([r.verdict if r else default for r in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], [key, "host", "path", "rule", "verdict"])

    kind = pages.schema[key].dataType.simpleString()
    return parts.mapInArrow(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")
