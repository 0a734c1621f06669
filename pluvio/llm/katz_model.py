"""A Katz backoff language model, counted and applied by joins.

Counts are discounted by Good-Turing up to ``LAST_DISCOUNTED``; the mass this
frees goes to words never seen in a context, in proportion to the next shorter
context, with a weight for each that makes its probabilities sum to one exactly.  Words
never seen in training are one unknown word.  A text is its words and one end
token, which is also what stands before its first word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.session import stored_table

LAST_DISCOUNTED = 5
END = 0  # stands for the end token among word hashes


def words(text: Column) -> Column:
    """Runs without ASCII white space, A-Z lower-cased; none for null."""
    low = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(low, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _contexts(order: int) -> list[str]:
    """Names of a token's contexts, longest first: context_3 holds the three words before it."""
    return [f"context_{n}" for n in range(order - 1, 0, -1)]


def tokens(docs: DataFrame, order: int, *keep: str) -> DataFrame:
    """One row (kept columns, contexts, word) for each token of each row of ``docs``.

    A word or context is a hash; a context of one word is that word's.  Before the
    first word stand as many end tokens as the longest context needs.
    """
    hashes = docs.select(*keep, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    end = F.lit(END).cast("long")
    padded = hashes.select(*keep, F.concat(F.array_repeat(end, order - 1), "hashes", F.array(end)).alias("line"))
    last = F.size("line") - order + 1  # tokens of the text

    def shifted(by: int) -> Column:
        return F.slice("line", F.lit(by + 1), last)

    before = [shifted(i).alias(f"before_{order - 1 - i}") for i in range(order - 1)]
    rows = padded.select(*keep, F.inline(F.arrays_zip(*before, shifted(order - 1).alias("word"))))
    hashed = [F.xxhash64(*(f"before_{i}" for i in range(n, 0, -1))).alias(f"context_{n}") for n in range(order - 1, 1, -1)]
    single = [F.col("before_1").alias("context_1")] if order > 1 else []
    return rows.select(*keep, *hashed, *single, "word")


def discounts(count_of_counts: dict[int, int]) -> list[float]:
    """Factors for the counts 1, 2, ... ``LAST_DISCOUNTED``; higher counts keep theirs.

    Good-Turing estimates need falling counts of counts; a table too small or too
    even for them takes half a count from each entry instead.
    """
    n = [0, *(count_of_counts.get(r, 0) for r in range(1, LAST_DISCOUNTED + 2))]
    if all(n[1:]):
        kept = (LAST_DISCOUNTED + 1) * n[-1] / n[1]
        found = [((r + 1) * n[r + 1] / (r * n[r]) - kept) / (1 - kept) if kept < 1 else 0 for r in range(1, LAST_DISCOUNTED + 1)]
        if all(0 < d < 1 for d in found):
            return found
    return [(r - 0.5) / r for r in range(1, LAST_DISCOUNTED + 1)]


def _discounted(table: DataFrame, count: str) -> Column:
    """``count`` times its factor, from the table's own counts of counts."""
    few = table.where(F.col(count) <= LAST_DISCOUNTED + 1).groupBy(count).agg(F.count("*").alias("entries")).collect()
    factors = F.array(*map(F.lit, discounts({r[count]: r["entries"] for r in few})))
    n = F.col(count)
    return F.when(n <= LAST_DISCOUNTED, n * F.get(factors, (n - 1).cast("int"))).otherwise(n).cast("double")


@dataclass
class KatzModel:
    """Stored tables of a trained model.

    ``words``: word, n_word, log_p (of the word alone).  For each length of context from
    1 to the model's order less one, ``seen`` has (context, word, n_word, log_p) for what
    followed it in training, and ``backoff`` has (context, log_backoff).
    """

    words: DataFrame
    seen: list[DataFrame]
    backoff: list[DataFrame]
    train_tokens: int
    unknown_log_p: float

    @property
    def order(self) -> int:
        return len(self.seen) + 1


def train(docs: DataFrame, order: int = 2) -> KatzModel:
    """Count every token of ``docs`` (text) in its contexts of up to ``order`` - 1 words, and store the model's tables.

    Tokens are counted once, in their longest context; shorter ones add up its counts.
    Without any text every probability is one.
    """
    names = _contexts(order)
    counts = [stored_table(tokens(docs, order).groupBy(*names, "word").agg(F.count("*").alias("n")), "katz_counts")]
    for i in range(1, order):
        counts.append(stored_table(counts[-1].groupBy(*names[i:], "word").agg(F.sum("n").alias("n")), "katz_counts"))
    single = counts.pop().withColumnRenamed("n", "n_word")
    total, entries = single.agg(F.coalesce(F.sum("n_word"), F.lit(0)), F.count("*")).first()
    if not total:
        nothing = single.withColumn("log_p", F.lit(0.0))
        seen = [nothing.select(F.col("word").alias("context"), "word", "n_word", "log_p")] * (order - 1)
        return KatzModel(nothing, seen, [s.select("context", F.col("log_p").alias("log_backoff")) for s in seen], 0, 0.0)

    kept = _discounted(single, "n_word")
    known = single.select(kept.alias("kept")).agg(F.sum("kept")).first()[0]
    # Without any low count nothing would be left for the unknown word.
    whole = total if known < total * (1 - 1e-12) else total + 1
    unknown = 1 - known / whole
    alone = stored_table(single.select("word", "n_word", F.log10(kept / whole).alias("log_p")), "katz_words")

    seen, backoff = [], []
    for table in reversed(counts):  # contexts of one word first
        context, *shorter = table.columns[:-2]
        rows = table.withColumn("kept", _discounted(table, "n"))
        if shorter:
            lower = seen[-1].withColumnRenamed("context", shorter[0])
            rows = rows.join(lower, [shorter[0], "word"])
        else:
            rows = rows.join(alone, "word")
        # Backoff weight of a context: what its seen words leave, over what the lower
        # order gives to all words but these.
        sums = rows.groupBy(F.col(context).alias("context")).agg(F.sum("n").alias("n_all"), F.sum("kept").alias("kept_all"), F.sum(F.pow(F.lit(10.0), "log_p")).alias("p_seen"))
        full = F.col("kept_all") >= F.col("n_all") * (1 - 1e-12)
        divisor = F.col("n_all") + full.cast("int")
        rest = F.greatest(1 - F.col("p_seen"), F.lit(unknown if not shorter else 1e-15))
        sums = stored_table(sums.select("context", divisor.alias("divisor"), (F.log10(1 - F.col("kept_all") / divisor) - F.log10(rest)).alias("log_backoff")), "katz_backoff")
        rows = rows.select(F.col(context).alias("context"), "word", "n_word", "kept").join(sums.select("context", "divisor"), "context")
        seen.append(stored_table(rows.select("context", "word", "n_word", F.log10(F.col("kept") / F.col("divisor")).alias("log_p")), "katz_seen"))
        backoff.append(sums.drop("divisor"))
    return KatzModel(alone, seen, backoff, total, math.log10(unknown))


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_tokens, n_known, base_score and score.

    ``score`` is the log10 probability of the whole text.  A token takes its probability
    from the longest context in which training saw it; every longer context on the way
    there adds its backoff weight.  ``base_score`` takes every token alone, with half a
    count added.  Rows with equal doc_id are added up.
    """
    n, v = model.train_tokens, model.words.count()
    base = F.log10((F.coalesce(F.col("n_word"), F.lit(0)) + 0.5) / (n + 0.5 * (v + 1)))
    names, times = _contexts(model.order), F.col("times")
    pending, parts = tokens(docs, model.order, "doc_id").withColumn("times", F.lit(1)), []

    def sums(known: Column, log_p: Column) -> list[Column]:
        return [
            F.sum(times).cast("long").alias("n_tokens"), F.sum(F.when(known, times).otherwise(0)).cast("long").alias("n_known"),
            F.sum(times * base).alias("base_score"), F.sum(times * log_p).alias("score"),
        ]

    for i, (seen, backoff) in enumerate(zip(reversed(model.seen), reversed(model.backoff))):
        longest, shorter = names[i], names[i + 1 :]
        looked_up = pending.join(seen.withColumnRenamed("context", longest), [longest, "word"], "left")
        # Few tokens are new in their context, so they are counted per text before the next lookup.
        is_new = F.col("log_p").isNull()
        left = [F.when(is_new, F.col(c)).alias(c) for c in (longest, *shorter, "word")]
        found = looked_up.groupBy("doc_id", *left).agg(F.sum(times).alias("times"), *sums(F.col("n_word").isNotNull(), F.col("log_p")))
        found = stored_table(found, "katz_scores")
        parts.append(found.where("word IS NULL").select("doc_id", "n_tokens", "n_known", "base_score", "score"))
        new = found.where("word IS NOT NULL").select("doc_id", longest, *shorter, "word", "times")
        new = new.join(backoff.withColumnRenamed("context", longest), longest, "left")
        zero = F.lit(0).cast("long")
        weights = new.groupBy("doc_id").agg(F.sum(times * F.coalesce("log_backoff", F.lit(0.0))).alias("score"))
        parts.append(weights.select("doc_id", zero.alias("n_tokens"), zero.alias("n_known"), F.lit(0.0).alias("base_score"), "score"))
        pending = new.select("doc_id", *shorter, "word", "times")
    last = pending.join(model.words, "word", "left")
    log_p = F.coalesce("log_p", F.lit(model.unknown_log_p))
    parts.append(last.groupBy("doc_id").agg(*sums(F.col("n_word").isNotNull(), log_p)))
    total = reduce(DataFrame.unionByName, parts)
    return total.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in total.columns[1:]))
