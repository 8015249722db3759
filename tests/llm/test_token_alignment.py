"""Aligned tokens against a plain search over all token pairs, on made-up texts with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidepool.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY, MODEL = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

TEXTS = [None, "", " ", "  ", "a", "The quick brown fox doesn't jump.", "naïve Übermaß 中文字 🙂🙂", "tabs\tand\n\nlines \n x",
         "a <|endoftext|> b </s> <s>", "mark ▁ inside", "ﬁne ½   non breaking", "\u0000 null", "x" * 3000,
         "1234567890 " * 40, " leading and trailing  ", "one trailing ", "a\n  b \u2003 c\x1c  d!\x1c  e", "\u0085next line\x1c\x1f", "The quick brown fox doesn't jump."]


def plain_tokens(text, first, second):
    """Ids and bytes by the two libraries themselves."""
    byte_of = ta.byte_characters()
    a = first.encode(f" {text or ''}", add_special_tokens=False)
    ids = second.encode(text or "")
    b_bytes = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, second.id_to_piece(i)) for i in ids)]
    a_bytes = [bytes(byte_of[c] for c in token) for token in a.tokens]
    whole = f" {text}".encode()
    if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return [], []
    return list(zip(a.ids, a_bytes)), list(zip(ids, b_bytes))


def spans(tokens):
    at, found = 0, []
    for i, data in tokens:
        found.append((i, at, at + len(data)))
        at += len(data)
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = "the of information straße señor naïve données 42 x1y2 ... !? ünter über".split() + ["\n", "  "]
    return TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(30)]


def test_alignment_matches_all_token_pairs(spark, texts):
    first = Tokenizer.from_file(VOCABULARY)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want, links = {}, {}
    for n, text in enumerate(texts):
        a, b = (spans(tokens) for tokens in plain_tokens(text, first, second))
        links[n] = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [(",".join(str(i) for i, s, e in a if start < e <= stop), ",".join(str(i) for i, s, e in b if start < e <= stop))
                  for start, stop in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join(f"{x}|{y}" for x, y in groups).encode()).hexdigest() if a else ""
        want[n] = (len(a), len(b), len(groups), len(links[n]), digest)
    count = Counter(pair for found in links.values() for pair in found)
    highest = Counter()
    for (_, y), c in count.items():
        highest[y] = max(highest[y], c)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    aligned = ta.align_texts(docs, VOCABULARY, MODEL).checkpoint()
    got = {r.doc_id: r for r in ta.score_links(aligned, second.get_piece_size()).collect()}
    assert len(got) == len(texts)
    for n, expected in want.items():
        r = got[n]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == expected, texts[n]
        assert r.count_sum == sum(count[p] for p in links[n])
        assert r.n_best == sum(count[p] == highest[p[1]] for p in links[n])
    assert [texts[n] for n in sorted(got) if not got[n].n_a] == [None, "", "mark ▁ inside"]


def test_long_stretches_and_irregular_groups():
    ends = list(range(1, 1000))
    assert ta.irregular_groups(ends, ends) == []
    assert ta.irregular_groups([*ends, 1002], [*ends, 1001, 1002]) == [(999, 1000, 999, 1001)]
    first, second = [1, 3, 6, 7], [1, 4, 5, 6, 7]
    assert ta.irregular_groups(first, second) == [(1, 3, 1, 4)]
    assert list(zip(*ta.links(ta.np.array(first), ta.np.array(second)))) == [(0, 0), (1, 1), (2, 1), (2, 2), (2, 3), (3, 4)]


def test_empty_table_and_repeated_rows(spark):
    rows = [(1, "same text", 5), (1, "same text", 5), (None, "same text", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    got = ta.score_links(ta.align_texts(docs, VOCABULARY, MODEL).checkpoint(), 32_000).collect()
    assert [r.count_sum for r in got] == [3 * r.n_links for r in got] and len(got) == 3
    assert ta.score_links(ta.align_texts(docs.limit(0), VOCABULARY, MODEL), 32_000).isEmpty()
