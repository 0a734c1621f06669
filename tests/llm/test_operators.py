"""The operators against brute-force versions, exact round trips and held-out accuracy."""

import math
import os
import random
import re
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pluvio.llm import token_ids, katz_model, language_profiles, source_mix, term_simhash, vector_search, web_archives
from pluvio.llm.components import components
from pluvio.llm.covering_simhash import covering_masks, fingerprint, fingerprint_links, near_duplicate_groups
from pluvio.llm.packing_plan import packing_plan
from pluvio.llm.sequence_packing import pack, token_pieces
from pluvio.llm.simple8b import BLOCK, decode, encode
from pluvio.llm.token_ids import WordCachedTokenizer
from pluvio.llm.token_shards import read_token_shards, write_token_shards
from pluvio.llm.url_rules import Rule, RuleIndex, judge_urls

WORDS = "the of and rain wind sun cold warm north south east west hill sea cloud frost".split()
# Made-up texts with nulls, blanks, odd white space, marks and letters of several scripts.
ODD_TEXTS = [None, "", "   ", "\n\n", "a", "A b", "a  b\n c\n\nd\te", "it's  'll 12.5, x.\nNo! é é", "日本 語　雨", "\x1cx y \u0085z", "<|endoftext|> x"]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents with copies, near copies, odd texts, a long text and a hot source."""
    rng = random.Random(5)
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 400)) for _ in range(60)] + [prose(rng, 9000)]
    texts += texts[20:30] + [t + " end" for t in texts[-12:-2]]
    rows = [(i * 3, t, rng.choice(["en", None]), rng.choice(["a", "a", "b", None, "é"]), None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


# --- language model ---------------------------------------------------------


def split_words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_backoff_probabilities_sum_to_one_and_scores_match(spark, documents, order):
    train = documents.where("doc_id % 2 = 0")
    model = katz_model.train(train, order)
    alone = {r.word: r.log_p for r in model.words.collect()}
    seen = [{(r.context, r.word): r.log_p for r in t.collect()} for t in model.seen]
    backoff = [{r.context: r.log_backoff for r in t.collect()} for t in model.backoff]
    assert math.isclose(sum(10**p for p in alone.values()) + 10**model.unknown_log_p, 1, rel_tol=1e-9)
    hashed = lambda words: words[0] if len(words) == 1 else xxhash_of(words)

    texts = texts_of(documents)
    hashes = {r.w: r.h for r in spark.createDataFrame([(w,) for t in texts.values() for w in split_words(t)], "w string").select("w", F.xxhash64("w").alias("h")).distinct().collect()}
    lines = {d: [katz_model.END] * (order - 1) + [hashes[w] for w in split_words(t)] + [katz_model.END] for d, t in texts.items()}
    runs = {tuple(line[i - n : i]) for line in lines.values() for i in range(order - 1, len(line)) for n in range(2, order)}
    columns = [f"w{i}" for i in range(order)]
    named = {}
    for n in range(2, order):
        own = [r for r in runs if len(r) == n]
        named |= {tuple(r)[:-1]: r.h for r in spark.createDataFrame(own, ", ".join(f"{c} long" for c in columns[:n])).select("*", F.xxhash64(*columns[:n]).alias("h")).collect()}
    xxhash_of = named.__getitem__

    def log_p(context, word):
        """By recursion over ever shorter contexts."""
        if not context:
            return alone.get(word, model.unknown_log_p)
        key, n = hashed(context), len(context) - 1
        if (key, word) in seen[n]:
            return seen[n][key, word]
        return backoff[n].get(key, 0.0) + log_p(context[1:], word)

    for context in [tuple(line[i : i + order - 1]) for line in list(lines.values())[11:25] for i in (0, len(line) // 2)]:
        if order > 1 and len(context) == order - 1 and katz_model.END not in context[1:]:
            assert math.isclose(sum(10 ** log_p(context, w) for w in [*alone, None]), 1, rel_tol=1e-6)

    counts = Counter(w for t in texts_of(train).values() for w in [*split_words(t), None])
    n, v = sum(counts.values()), len(counts)
    rows = katz_model.score(documents, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, line = split_words(texts[r.doc_id]), lines[r.doc_id]
        assert r.n_tokens == len(words) + 1
        assert r.n_known == sum(counts[w] > 0 for w in [*words, None])
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in [*words, None]), rel_tol=1e-9)
        assert math.isclose(r.score, sum(log_p(tuple(line[i - order + 1 : i]), line[i]) for i in range(order - 1, len(line))), rel_tol=1e-9)


def test_model_of_no_text_gives_every_text_probability_one(documents, empty):
    model = katz_model.train(empty)
    assert all(r.score == 0 and r.n_known == 0 for r in katz_model.score(documents, model).collect())
    assert katz_model.score(empty, model).count() == 0


# --- near duplicates --------------------------------------------------------


def test_fingerprint_counts_every_shingle():
    for text in [*ODD_TEXTS, "x y", prose(random.Random(1), 500)]:
        words = split_words(text)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
        assert fingerprint(text, 3) % 2**64 == bits


def test_any_three_bits_lie_outside_one_mask():
    masks = covering_masks(2**64 - 1, 3)
    rng = random.Random(2)
    assert len(masks) == 15
    for _ in range(5000):
        changed = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not changed & m for m in masks)


@pytest.mark.parametrize("limit", [16_384, 8])
def test_links_join_the_same_groups_as_all_pairs(spark, limit):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values)[:12]:
        for _ in range(25):  # chains of near fingerprints
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            values.add(v)
    values = sorted(values)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 3:
                root[find(b)] = find(a)
    expected = defaultdict(set)
    for v in values:
        expected[find(v)].add(v)
    signed = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    found = defaultdict(set)
    named = {r.node % 2**64: r.root for r in components(fingerprint_links(signed, 3, limit)).collect()}
    for v in values:
        found[named.get(v, v - 2**64 if v >> 63 else v)].add(v)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_groups_name_their_smallest_document(documents, empty):
    rows = {r.doc_id: r for r in near_duplicate_groups(documents).collect()}
    texts = texts_of(documents)
    assert len(rows) == len(texts)
    assert {rows[d].component_id for d, t in texts.items() if not split_words(t)} == {0}
    first = {}
    for d in sorted(texts):
        assert rows[d].component_id <= first.setdefault(texts[d], d)
    assert near_duplicate_groups(empty).count() == 0


# --- mixing -----------------------------------------------------------------


def test_apportion_gives_seats_by_highest_quotients(spark):
    rng = random.Random(4)
    for n, seats in ((1, 7), (5, 3), (40, 1000), (60, 17)):
        votes = {f"p{i:02}": float(rng.choice([1, 5, 90, rng.random() * 1000])) for i in range(n)}
        parties = spark.createDataFrame([(k, v, seats) for k, v in votes.items()], "party string, votes double, seats long")
        got = {r.party: r.quota for r in source_mix.apportion(parties, [], "votes", "seats", "party").collect()}
        quotients = sorted((-v / (2 * k - 1), p, k) for p, v in votes.items() for k in range(1, seats + 1))[:seats]
        assert got == {p: sum(q[1] == p for q in quotients) for p in votes}


def test_mix_meets_targets_and_repeats_nothing_beyond_the_limit(documents, empty):
    size = source_mix.word_count(F.col("text"))
    rows = source_mix.mix_sources(documents, size, shard_words=5000).collect()
    assert len(rows) == documents.count()
    total = sum(r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        assert r["size"] == len(split_words(r.doc.text)) and 0 <= r.taken <= 2 * r["size"]
        by_source[r.doc.source].append(r)
    assert math.isclose(sum(v[0].target for v in by_source.values()), 1.5 * total)
    for own in by_source.values():
        assert own[0].source_size == sum(r["size"] for r in own)
        assert own[0].target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= 32 * 6
    again = source_mix.mix_sources(documents.repartition(3), size, shard_words=5000).collect()
    assert {r.doc.doc_id: r.taken for r in rows} == {r.doc.doc_id: r.taken for r in again}
    taken = Counter(tuple(r) for r in source_mix.mixed_documents(documents, shard_words=5000).collect())
    whole = {tuple(r) for r in documents.collect()}
    assert taken.keys() <= whole and max(taken.values()) <= 2
    for source, own in by_source.items():
        words = sum(len(split_words(r[1])) * n for r, n in taken.items() if r[3] == source)
        longest = max(r["size"] for r in own)
        assert abs(words - own[0].target) <= 32 * 6 + longest
    assert source_mix.mixed_documents(empty).count() == 0


def test_full_shards_pass_blocks_on(spark):
    # All is to be taken twice, so every shard is full; each ends with a block that isn't.
    docs = spark.createDataFrame([(i, "a b c", s) for i in range(400) for s in ("x", "y")], "doc_id long, text string, source string")
    rows = source_mix.mix_sources(docs, source_mix.word_count(F.col("text")), weights=(1,), share=2.0, shard_words=300).collect()
    assert 2 * 2400 - 8 * 32 <= sum(r.taken for r in rows) <= 2 * 2400


# --- tokens -----------------------------------------------------------------


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file(name))
    return [e.ids for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_library_s_ids(name, monkeypatch):
    monkeypatch.setattr(token_ids, "CACHED_WORDS", 100)
    rng = random.Random(6)
    pieces = ["a", "Rain", " ", "  ", "\n", "\n\n", ".", ",", "..", "'s", "'", "7", "½", "é", "́", "\t", "日", "_", "​", "|", "||", "<|endoftext|>", "\r", "\x85"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=30)) for _ in range(400)]
    cached = WordCachedTokenizer(tokenizer_file(name))
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in cached.encode(texts)] == library_ids(name, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_latin_letters_need_no_splitting(name, monkeypatch):
    letters = "".join(c for c in map(chr, range(256)) if c.isalpha())
    texts = [f"Straße, ÉTÉ! wetter {letters} Rain\nRain. rain; Été? it:", *letters, *(f"a {c}." for c in letters)]
    cached = WordCachedTokenizer(tokenizer_file(name))
    monkeypatch.setattr(cached, "_ids", None)
    assert [np.frombuffer(x, "<u4").tolist() for x in cached.encode(texts)] == library_ids(name, texts)


@pytest.mark.parametrize("n", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 5000])
@pytest.mark.parametrize("high", [1, 2, 50_000, 2**20, 2**63])
def test_word_aligned_coding_round_trip(n, high):
    ids = np.random.default_rng(n).integers(0, high, n).astype(np.uint64)
    assert (decode(encode(ids)) == ids).all()


def test_token_shards_hold_all_documents_in_order(documents, empty):
    shards = write_token_shards(documents, tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(read_token_shards(shards).collect())
    texts = sorted(texts_of(documents).items())
    start = 0
    for row, (doc_id, _), ids in zip(rows, texts, library_ids("byte_bpe_50k.json", [t for _, t in texts]), strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 0]
        start += row.n_tokens
    assert read_token_shards(write_token_shards(empty, tokenizer_file("byte_bpe_50k.json"))).count() == 0


def test_plan_holds_the_histogram_and_wastes_little():
    rng = random.Random(7)
    histogram = Counter(min(2048, 1 + int(rng.expovariate(1 / 600))) for _ in range(20_000))
    plan = packing_plan(histogram, 2048)
    held = Counter()
    for items, times in plan.items():
        assert sum(n * a for n, a in items) <= 2048
        for n, a in items:
            held[n] += a * times
    assert held == histogram
    assert sum(plan.values()) <= 1.002 * sum(n * k for n, k in histogram.items()) / 2048 + 1
    assert packing_plan({}, 2048) == {}


@pytest.mark.parametrize("shape", ["uniform", "long", "falling", "thirds"])
def test_plan_is_never_worse_than_best_fit(shape):
    rng = random.Random(8)
    draw = {"uniform": lambda: rng.randint(1, 512), "long": lambda: rng.randint(200, 512), "falling": lambda: 1 + int(511 * rng.random() ** 2), "thirds": lambda: rng.randint(125, 225)}
    histogram = Counter(draw[shape]() for _ in range(3000))
    room = []  # best fit, one item after the other
    for n in sorted(histogram.elements(), reverse=True):
        fitting = [r for r in room if r >= n]
        if fitting:
            room.remove(min(fitting))
        room.append(min(fitting, default=512) - n)
    plan = packing_plan(histogram, 512)
    held = Counter()
    for items, times in plan.items():
        for n, a in items:
            held[n] += a * times
    assert held == histogram and sum(plan.values()) <= len(room)


def test_packed_sequences_have_no_gaps_and_give_back_the_ids(documents, empty):
    pieces = token_pieces(documents, tokenizer_file("word_bpe_49k.json"), 512).cache()
    rows = pack(pieces, 512).collect()
    texts = texts_of(documents)
    by_document, by_sequence = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.start == 512 * r.piece and len(r.ids) == 4 * r.length
        by_document[r.doc_id][r.piece] = r.ids
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, ids in zip(texts, library_ids("word_bpe_49k.json", texts.values())):
        own = b"".join(v for _, v in sorted(by_document[doc_id].items()))
        assert np.frombuffer(own, "<u4").tolist() == [*ids, 0]
    for items in by_sequence.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= 512
    assert pack(token_pieces(empty, tokenizer_file("word_bpe_49k.json"), 512), 512).count() == 0


# --- web archives -----------------------------------------------------------


def test_archives_round_trip_and_are_plain_zip_files(spark):
    long, short = "<p>" + "wind " * 50, "<p>x"
    pages = [(5, "http://a.example/1", long), (2, None, long), (9, "http://a.example/é x", long), (1, "u", short), (3, "u", short), (4, "u", None), (6, "u", ""), (7, "u", "\r\n\r\né" * 99)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    packages = web_archives.write_archives(frame)
    rows = {int(r.record_id.rsplit(":", 1)[1]): r for r in web_archives.read_records(web_archives.locate_records(packages)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        k: ("revisit", "urn:page:2") if k in (5, 9) else ("response", None) for k, _, _ in pages
    }
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert rows[page_id].payload_bytes == len(raw)
        assert rows[page_id].payload == (None if page_id in (5, 9) else raw)
    for r in packages.collect():
        with zipfile.ZipFile(r.path.removeprefix("file:")) as z:
            assert z.testzip() is None
    assert web_archives.read_records(web_archives.locate_records(web_archives.write_archives(frame.limit(0)))).count() == 0


def test_members_of_other_zip_writers_are_found(tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("packed", "x" * 999, zipfile.ZIP_DEFLATED)
        z.writestr("stored", "plain text")
        z.comment = b"a comment"
    with open(tmp_path / "a.zip", "rb") as f:
        members = web_archives.stored_members(f)
        assert list(members) == ["stored"]
        f.seek(members["stored"][0])
        assert f.read(members["stored"][1]) == b"plain text"


# --- weighted fingerprints --------------------------------------------------


def test_edited_texts_are_nearer_than_the_next(documents, empty):
    texts = {k: v or "" for k, v in sorted(texts_of(documents).items())}
    following = dict(zip(texts, [*list(texts)[1:], *list(texts)[:1]]))
    rows = {r.doc_id: r for r in term_simhash.edited_likeness(documents).collect()}
    assert rows.keys() == texts.keys()
    import hashlib

    for k, text in texts.items():
        cut = len(text) // 4
        edited = text[: len(text) - cut] + texts[following[k]][:cut]
        assert rows[k].n_chars == len(text)
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[k].near_next <= 1
        if edited == text:
            assert rows[k].near_edited == 1
    by_text = defaultdict(set)
    for k, text in texts.items():
        by_text[text].add(rows[k].fingerprint)
    assert all(len(v) == 1 for v in by_text.values())
    for k, row in rows.items():
        near = [d for d, r in rows.items() if ((r.fingerprint ^ row.fingerprint) % 2**64).bit_count() <= 3]
        assert (row.n_near, row.first_near) == (len(near) - 1, min(near))
    assert term_simhash.edited_likeness(empty).count() == 0


def test_votes_match_a_plain_count(spark):
    text = prose(random.Random(8), 300)
    words = text.split()
    pairs = spark.createDataFrame(list(zip(words, [*words[1:], None])), "a string, b string")
    ones, total = [0] * 64, sum(map(len, words))
    for r in pairs.select("a", F.xxhash64("a", "b").alias("h")).collect():
        for b in range(64):
            ones[b] += len(r.a) * (r.h >> b & 1)
    expected = sum(1 << b for b in range(64) if 2 * ones[b] > total)
    found = term_simhash.fingerprints(spark.createDataFrame([(1, text), (2, None)], "id long, text string"), "text").collect()
    assert {r.id: r.fingerprint % 2**64 for r in found} == {1: expected, 2: 0}


def test_block_tables_find_every_near_fingerprint(spark):
    rng = random.Random(9)
    base = [rng.getrandbits(63) for _ in range(30)]
    near = base + [v ^ sum(1 << b for b in rng.sample(range(63), k)) for v in base for k in (1, 2, 3, 4)]
    frame = lambda v: spark.createDataFrame([(x,) for x in v], "fingerprint long")
    found = {(r.query, r.fingerprint) for r in term_simhash.near_fingerprints(frame(base), frame(near)).collect()}
    assert found == {(a, b) for a in base for b in near if (a ^ b).bit_count() <= 3}


@pytest.mark.parametrize("limit", [2048, 5])
def test_near_documents_count_once_whatever_tables_they_share(spark, limit):
    rng = random.Random(12)
    values = [rng.getrandbits(64) for _ in range(20)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for v in values for _ in range(15)]
    rows = [(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)]
    found = term_simhash.near_documents(spark.createDataFrame(rows, "doc_id long, fingerprint long"), bucket_limit=limit).collect()
    assert len(found) == len(set(values))
    for r in found:
        near = [i for i, v in enumerate(values) if (v ^ r.fingerprint % 2**64).bit_count() <= 3]
        assert (r.n_within, r.first_within) == (len(near), near[0])


# --- language, URLs, vectors ------------------------------------------------


def test_languages_of_held_out_texts(spark):
    rng = random.Random(10)
    # Made-up languages, each with syllables of its own.
    syllables = {"xa": ["ba", "ko", "ri", "mu"], "xb": ["ste", "gli", "dor", "ba"], "xc": ["жи", "ка", "ло"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))
    learned = language_profiles.learn_profiles(spark.createDataFrame([(text(k), k) for k in syllables for _ in range(30)] + [(None, "xa"), ("ba", None), ("12", "xa")], "text string, lang string"))
    assert list(learned) == ["xa", "xb", "xc"]
    tests = [(text(k), k, 1.0) for k in syllables for _ in range(20)] + [(t, "und", 1.0) for t in (None, "", "12 .")] + [(text("xb") * 3000, "xb", 1.0)]
    found = language_profiles.identify(spark.createDataFrame(tests, "text string, lang string, score double"), learned).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    nothing = language_profiles.learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert language_profiles.identify(spark.createDataFrame([("ba",)], "text string"), nothing).first().lang_pred == "und"


def test_rare_han_characters_are_letters():
    assert language_profiles.profiles(["\U00030000", "\U000323af", "12"]).any(axis=1).tolist() == [True, True, False]


def test_copies_of_a_text_neither_swamp_nor_hide_a_language(spark):
    texts = ["wind and rain", "sun over the hill", "a cold north"]
    learn = lambda rows: language_profiles.learn_profiles(spark.createDataFrame([(t, "xa") for t in rows], "text string, lang string"), 20)
    assert np.allclose(learn(texts + texts[:1] * 900 + texts[1:] * 50)["xa"], learn(texts)["xa"])


def test_longest_rule_decides(spark):
    rules = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"), Rule("net", "/es/", "block")]
    cases = {
        "http://Example.COM/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.net/es/a/http://b.com/": ("x.net", "/es/a/http://b.com/", "net/es/", "block"),
        "http://x.net/ES/": ("x.net", "/ES/", None, "allow"),
        "x.com/en/": ("", "", None, "allow"),
        "://?a": ("", "", None, "allow"),
        "http://a\nb.com/x": ("a\nb.com", "/x", "com/", "allow"),
        "http://x.community/es/": ("x.community", "/es/", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    assert [tuple(r)[1:] for r in sorted(judge_urls(pages, rules).collect())] == list(cases.values())
    assert judge_urls(pages, []).where("rule IS NULL").count() == len(cases)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_rules_found_by_token_equal_a_scan_of_all_rules():
    rng = random.Random(13)
    label = lambda: rng.choice(["a", "b", "com", "net", "x-y", "é"])
    hosts = [".".join(label() for _ in range(rng.randint(1, 3))) for _ in range(60)]
    paths = ["/" + "/".join(label() for _ in range(rng.randint(0, 3))) for _ in range(60)]
    rules = [Rule(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(80)]
    index = RuleIndex(rules, {"com": 9, "a": 5, "b": 1})
    for host in hosts:
        for path in ["", *paths]:
            fitting = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
            found = index.find(host, path)
            assert (found and found.text) == max((r.text for r in fitting), key=len, default=None) or len(found.text) == max(len(r.text) for r in fitting)


@pytest.mark.parametrize("n", [1, 5, 900])
def test_tree_search_equals_all_products(n):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(6, 8)) * 300
    vectors = np.floor(centres[rng.integers(0, 6, n)] + rng.normal(size=(n, 8)) * 20).astype(np.int64)
    vectors[n // 2 :] = vectors[n // 2]  # repeated vectors tie
    ids = rng.permutation(n) * 7
    own = slice(None, None, 3)
    scores, found = vector_search.search(vectors[own], ids[own], vectors, ids, 10)
    for q, s, f in zip(range(0, n, 3), scores, found):
        expected = sorted((-int(v @ vectors[q]), int(i)) for i, v in zip(ids, vectors) if i != ids[q])[:10]
        assert [(-a, b) for a, b in zip(s.tolist(), f.tolist()) if b >= 0] == expected


def test_top_k_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = random.Random(11)
    rows = [(i, [rng.randint(-9, 9) for _ in range(4)]) for i in range(150)]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    got = defaultdict(list)
    for r in sorted(vector_search.top_k(frame, frame.where("id % 10 = 0"), 5).collect()):
        got[r.query_id].append((r.id, r.score))
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, v in rows[::10]:
        best = sorted((-dot(v, w), j) for j, w in rows if j != i)[:5]
        assert got[i] == [(j, -s) for s, j in best]
    assert vector_search.top_k(frame.limit(0), frame.limit(0), 5).count() == 0
