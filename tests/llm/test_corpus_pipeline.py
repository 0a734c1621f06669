"""Every stage of the corpus pipeline on made-up documents."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and rain wind sun cold warm north south east west hill sea cloud frost river stone leaf moss".split()


@pytest.fixture(scope="module")
def documents(spark):
    """Prose with copies, nulls in every column, and rows that share a doc_id; columns beyond the usual ones."""
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(30, 200))) for _ in range(40)]
    rows = [(i, t, "en", rng.choice(["a", "a", "b", None]), len(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i], "en", "a", None) for i in range(10)] + [(None, texts[3], None, None, None), (None, "a text\\nwithout  an id", "en", "b", 1)]
    rows += [(7, "another text that shares its number with the seventh", "en", "b", 9), (200, None, None, None, None), (201, "", "en", "a", 0)]
    return spark.createDataFrame(rows, DOCUMENT).withColumns({c: F.lit(c) for c in ("row", "copies", "size", "piece")}).repartition(3)


def test_near_duplicates_keep_one_whole_row_of_each_group(spark, documents):
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    rows, found = Counter(map(tuple, documents.collect())), Counter(map(tuple, kept.collect()))
    assert not found - rows
    # Texts without words form one group.
    assert Counter(r[1] or "" for r in found.elements()) == Counter({t or "" for t in (r[1] for r in rows)})


def test_mixing_takes_whole_rows(spark, documents):
    mixed = corpus_pipeline.mix_by_weight(spark, documents, "")
    assert mixed.columns == documents.columns
    rows, found = Counter(map(tuple, documents.collect())), Counter(map(tuple, mixed.collect()))
    assert found and all(n <= 2 * rows[r] for r, n in found.items())


def test_packing_holds_every_token_once(spark, documents):
    by_sequence = defaultdict(list)
    packed = corpus_pipeline.pack_sequences(spark, documents, "").collect()
    for r in packed:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert len({r.doc_id for r in packed}) == len({r.doc_id for r in documents.select("doc_id").collect()})
    for items in by_sequence.values():
        ends = [o + n for o, n in sorted(items)]
        assert [o for o, _ in sorted(items)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_all_stages_run_on_a_folder_and_on_no_documents(spark, documents, tmp_path):
    for name, docs in (("some", documents), ("none", documents.limit(0))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert (packed.count() > 0) == (name == "some")


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_with_letters_stay_whatever_their_label(spark, label):
    docs = spark.createDataFrame([(i, t, label, "a", None) for i, t in enumerate(["wind and rain", "日本", "12 .", "", None])], DOCUMENT)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, "und"), (1, "und")]
