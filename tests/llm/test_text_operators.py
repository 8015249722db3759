"""Text operators against plain Python versions, on small made-up rows with odd cases.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidepool.llm import block_dedup, bpe, fingerprints, languages, licenses, mixing, near_dedup, suffix_dedup, toxicity
from tidepool.llm import text_arrays as ta

SCHEMA = "doc_id long, text string, source string, spans int, mix int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=70))
    base = rng.choices(words, k=120)
    texts = [None, "", "  ", "one", "one", "a b c d e", "ab " * 90, "\x01" * 150, passage, passage]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 90))) + " " + passage for _ in range(12)]
    for _ in range(25):
        copy = list(base)
        copy[rng.randrange(120)] = "edited"
        texts.append(" ".join(copy))
    texts.append(" ".join(rng.choices(words, k=6000)))
    return [(i * 3, t, rng.choice(["a", "b", None]), 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + [(None, "no id", "a", 1, 2), rows[20]], SCHEMA).repartition(3)


def test_suffix_order_and_common_prefixes():
    text = pa.array(["banana bandana"])
    data = ta.flat_bytes(text)[0]
    data = ta.np.append(data, 0).astype("uint8")
    order = suffix_dedup.suffix_order(data, 20)
    raw = data.tobytes()
    assert [raw[i:] for i in order] == sorted(raw[i:] for i in range(len(raw)))
    common = suffix_dedup.common_prefixes(data, order, 20)
    assert common.tolist()[1:] == [len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(order, order[1:])]


def removed_bytes(rows, window=100):
    seen, found = {}, {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - window + 1):
            if seen.setdefault(data[i:i + window], (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + window))
        found[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone)
    return found


@pytest.mark.parametrize("most_variants", [20_000, 3])
def test_repeated_bytes_match_plain_search(docs, rows, most_variants):
    rule = suffix_dedup.WindowRule("bytes", 100, 40, False, max_variants=most_variants)
    spans = suffix_dedup.repeated_spans(docs, rule, suffix_dedup.repeated_by_suffix_array)
    got = {r.doc_id: r.spans for r in spans.collect()}
    for doc_id, kept in removed_bytes(rows).items():
        data = (dict((r[0], r[1]) for r in rows)[doc_id] or "").encode()
        assert suffix_dedup._kept(data, suffix_dedup.covered(got.get(doc_id), len(data))) == kept


def test_cut_documents_keep_rows_and_columns(docs):
    cut = suffix_dedup.remove_repeated_passages(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()


def test_texts_that_share_an_id_keep_what_only_they_have(spark):
    rng = random.Random(9)
    own = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(4)]
    rows = [(1, own[0], 7), (2, own[1] + own[0], 7), (2, own[2], 7), (2, own[2], 7), (None, own[0], 7), (3, own[3] + own[2][:150], 7)]
    cut = suffix_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, text_key int"))
    want = [(1, own[0], 7), (2, own[1], 7), (2, own[2], 7), (2, own[2], 7), (3, own[3], 7), (None, own[0], 7)]
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(want, key=str)


def test_repeated_words_match_plain_search(docs, rows):
    got = {r.doc_id: r for r in block_dedup.keep_new_words(docs).collect()}
    seen = {}
    for doc_id, text, *_ in rows:
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i:i + 50]), doc_id) < doc_id:
                gone.update(range(i, i + 50))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(words), len(gone))
        assert got[doc_id].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    sets, component = {}, {}
    for doc_id, text, *_ in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        component[doc_id] = doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs).collect() if r.doc_id is not None}
    assert got == component


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (1, a), (2, a + " more"), (3, b), (3, a + " end"), (4, c), (None, c), (5, None)]
    kept = near_dedup.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, a), (3, b), (4, c), (5, None)]


def test_tokens_match_tiktoken_and_decode(docs, rows):
    tokens = bpe.read_ranks(bpe.default_ranks())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = bpe.encode_texts(docs, bpe.default_ranks())
    got = {r.doc_id: bpe.np.frombuffer(r.token_ids, "<u4").tolist() for r in encoded.collect()}
    texts = {r.doc_id: r.text for r in bpe.decode_tokens(encoded, bpe.default_ranks()).collect()}
    for doc_id, text, *_ in rows:
        assert got[doc_id] == plain.encode_ordinary(text or "") and texts[doc_id] == (text or "")


def test_mix_reaches_targets(docs):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("mix_size"))
    got = mixing.mix_sources(sized).select("source", "mix.*").collect()
    assert len(got) == docs.count() and all(r.taken <= 3 * r["size"] for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)


def test_fitted_lengths_add_up():
    lengths, counts = mixing.np.array([3, 7, 500]), mixing.np.array([40, 5, 3])
    take = mixing.fit_lengths(lengths, counts, 1061)
    assert (take <= counts).all() and (lengths * take).sum() == 1061


def test_license_notice_and_phrase(spark):
    texts = spark.createDataFrame([(1, "Under the MIT License. mit-license"), (2, "x\nLicensed under CC BY-NC 4.0\ny"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_licenses(texts).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 2, 4, "mit")
    assert (got[2].base_labels, got[2].labels) == ("", "cc-by-nc")
    assert (got[3].n_words, got[3].n_base, got[3].score) == (0, 0, 0.0)


def test_license_notices_across_lines_and_by_name(spark):
    texts = {
        "/* Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that */": "bsd",
        "Code released\nunder the\nMIT licence": "mit",
        "Released under the Apache License": "apache",
        "Licensed under CC BY 4.0": "",
        "Released under the BSD License": "",
        "This work is licensed under the Mozilla Public License": "",
        "released " + "on and on " * 9 + "under the clock of the MIT " + "on and on " * 9 + "license": "",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.find_licenses(rows).collect()} == dict(enumerate(texts.values()))


def test_fingerprints_of_small_texts_are_exact(spark):
    a, b = "a b c d e f g h", "a b c d e f g x"
    row = spark.createDataFrame([(a, b)], "a string, b string").select(fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b")) \
        .select(fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
                fingerprints.distinct_shingles(F.col("a"))).first()
    assert row[0] == pytest.approx(3 / 5) and row[1] == pytest.approx(3 / 4) and row[2] == 4


def test_language_spans_of_mixed_text(spark):
    texts = [(i, *x) for i, x in enumerate([("the cat and the dog went home", "en"), ("der hund und die katze gehen heim", "de")] * 20)]
    model = languages.learn_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the dog and the cat went the dog home und die katze"), (2, "12 !"), (3, None), (4, "— " * 100)], "doc_id long, text string")
    got = {r.doc_id: r for r in languages.label_languages(asked, model).collect()}
    assert got[1].lang_pred == "en" and {got[i].lang_pred for i in (2, 3, 4)} == {"und"}
    assert [s.lang for s in got[1].spans] == ["en", "de"]


def test_toxicity_on_held_out_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    got = toxicity.toxicity_report(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    clean = [r.score for r in got if r.toxic == 0]
    toxic = [r.score for r in got if r.toxic == 1]
    assert sum(t > c for t in toxic for c in clean) > 0.8 * len(toxic) * len(clean)
    none = toxicity.learn_toxicity(docs, labels.where("false"))
    assert toxicity.score_toxicity(docs, none).where("score <> 0").isEmpty()


def test_toxicity_features_come_from_the_text_alone():
    names = toxicity.np.sort(toxicity._word_table(pa.array(["fool awful"]))[0])
    run = toxicity._features((names, toxicity.np.array([2.0, 3.0])))

    def features(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["doc_id", "text"])
        return [row for block in run([batch]) for row in block.column(1).to_pylist()]

    texts = ["you awful fool", "fool", "you", None, "fool a b c you", "awful a b you x1", "y", ""]
    alone = [features([t])[0] for t in texts]
    assert [row[4] for row in alone] == pytest.approx([2 / 3, 0, 0, 0, 0, 1 / 5, 0, 0])
    assert features(texts) == [pytest.approx(row) for row in alone]


def test_texts_travel_once_when_toxic_ones_are_dropped(spark, monkeypatch):
    rows = [(i, ("you awful fool " if i % 2 else "what a fine day ") * 2000, "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    features = toxicity._features

    def checked(*args, **settings):
        run = features(*args, **settings)

        def once(batches):
            for batch in batches:
                assert batch.nbytes < 1.5 * batch.column("text").nbytes
                yield from run([batch])
        return once

    monkeypatch.setattr(toxicity, "_features", checked)
    kept = toxicity.drop_toxic(docs, model)
    assert kept.schema == docs.schema and sorted(map(tuple, kept.collect())) == rows[::2]


def test_operators_on_empty_tables(docs):
    empty = docs.limit(0)
    assert suffix_dedup.remove_repeated_passages(empty).isEmpty() and block_dedup.keep_new_words(empty).isEmpty()
    assert near_dedup.near_duplicate_groups(empty).isEmpty() and mixing.repeat_to_weights(empty).isEmpty()
    assert licenses.find_licenses(empty).isEmpty() and bpe.encode_texts(empty, bpe.default_ranks()).isEmpty()
    model = languages.learn_languages(empty.withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in languages.label_languages(docs, model).collect()} == {"und"}
