"""Token counts, token alignment and whitening against plain recomputation.

The texts and vectors are invented for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardlens.llm import alignment, token_counts, tokens, whitening

PARTS = [*"strevmldaZ'  \n\t\r)09!?.,-<|>", "\xa0", "é", "ß", "中", "　", "\x85", "\x1c", "😀", "́", "İ", "½"]
PARTS += ["<|endoftext|>", "<s>", "ll", "'re", "'ve", " the", "\x00", "▁", "ﬁ", "<0x0A>", "क़"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(7)
    drawn = ["".join(r.choices(PARTS, k=r.randint(0, 12))) for _ in range(3000)]
    return drawn + [None, "", " ", "\n", "x" * 30000, " " * 30000, "a'" * 3000, "one two, three. " * 2000] + drawn[:50]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i if i % 9 else None, t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row int, n_tokens string").repartition(3)


def test_token_counts_equal_the_tokenizers(documents, texts):
    plain = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    counted = token_counts.count_tokens(documents, tokens.read_tokenizer(_file("byte_bpe_50k.json")), 9, block_characters=5000)
    want = Counter()
    for i, t in enumerate(texts):
        n = len(plain.encode(t or "", add_special_tokens=False).ids)
        want[i if i % 9 else None, len((t or "").encode()), n, n > 9] += 1
    assert Counter(map(tuple, counted.collect())) == want


def test_chunks_do_not_change_where_words_start(texts):
    kinds = token_counts.character_kinds(Tokenizer.from_file(_file("byte_bpe_50k.json")))
    joined = token_counts.TEXT_END.join(t or "" for t in texts)
    whole = token_counts.Splitter(kinds).word_starts(joined)
    assert np.array_equal(whole, token_counts.Splitter(kinds, chunk=7, window=100).word_starts(joined))


def test_a_machine_that_starts_anew_counts_the_same(texts):
    spec = tokens.read_tokenizer(_file("byte_bpe_50k.json"))
    large, small = (token_counts.WordCounter(Tokenizer.from_str(spec), size) for size in (10**6, 50))
    words = [t for t in texts[:500] if t]
    assert [large.count(w) for w in words] == [small.count(w) for w in words]


def test_other_tokenizers_are_refused(documents):
    with pytest.raises(ValueError):
        token_counts.count_tokens(documents, tokens.read_tokenizer(_file("word_bpe_49k.json")), 10)


def _aligned(a, b, spell_a, spell_b, text):
    """Tokens, groups and linked id pairs of one text, comparing every pair of tokens."""
    full = (" " + text).encode()
    if not text or b"".join(map(spell_a, a)) != full or b"".join(map(spell_b, b)) != full:
        return None
    ends_a, ends_b = (np.cumsum([len(spell(i)) for i in ids]).tolist() for ids, spell in ((a, spell_a), (b, spell_b)))
    starts_a, starts_b = [0, *ends_a[:-1]], [0, *ends_b[:-1]]
    links = [(x, y) for x, s, e in zip(a, starts_a, ends_a) for y, t, f in zip(b, starts_b, ends_b) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({*ends_a} & {*ends_b}):
        parts = ([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b)))
        groups.append(tuple(parts))
        start = end
    return a, b, groups, links


def test_alignment_equals_comparing_all_tokens(documents, texts):
    spec = tokens.read_tokenizer(_file("byte_bpe_50k.json"))
    with open(_file("piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    plain, model = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=pieces)
    plain.encode_special_tokens = True
    vocabulary = alignment.byte_level_tokens(spec)

    def piece(i):
        name = model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()

    short = documents.filter("length(text) < 1000 or text is null")
    known = [(i, t) for i, t in enumerate(texts) if t is None or len(t) < 1000]
    found = {}
    for i, t in known:
        a = plain.encode(" " + (t or ""), add_special_tokens=False).ids
        found[i] = _aligned(a, model.encode(t or ""), vocabulary.__getitem__, piece, t or "")
    counts = Counter(link for f in found.values() if f for link in f[3])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = Counter()
    for i, f in found.items():
        row = (0, 0, 0, 0, 0, "", 0, 0)
        if f:
            a, b, groups, links = f
            names = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
            n_best = sum(counts[link] == highest[link[1]] for link in links)
            in_groups = sum(len(x) * len(y) for x, y in groups)
            sums = n_best, sum(counts[link] for link in links)
            row = (len(a), len(b), len(groups), len(links), in_groups, hashlib.sha256(names.encode()).hexdigest(), *sums)
        want[(i if i % 9 else None, *row)] += 1
    got = alignment.align_tokens(short, spec, pieces, block_characters=3000).collect()
    assert Counter(map(tuple, got)) == want


def test_sparse_product_equals_the_dense_one():
    r = np.random.default_rng(1)
    dense_a, dense_b = r.random((7, 9)) < 0.3, r.random((5, 9)) < 0.3

    def rows(dense):
        return alignment.SparseRows(np.concatenate([[0], np.cumsum(dense.sum(axis=1))]), np.nonzero(dense)[1])

    product = np.zeros((7, 5), int)
    i, j, values = rows(dense_a).product(rows(dense_b).transposed(9))
    product[i, j] = values
    want = dense_a.astype(int) @ dense_b.T.astype(int)
    assert (product == want).all()
    assert (rows(dense_a).product_terms(rows(dense_b).transposed(9)) == want.sum(axis=1)).all()


@pytest.mark.parametrize("values", [[3.0, 2.0, 1.0, 1.0, 0.0], [1.0] * 4, [2.0], [*np.logspace(0, -9, 30)], [*range(40)]])
def test_principal_axes_are_eigenvectors(values):
    r = np.random.default_rng(2)
    q, _ = np.linalg.qr(r.standard_normal((len(values), len(values))))
    a = q * np.array(values, float) @ q.T
    found, axes = whitening.principal_axes((a + a.T) / 2, 8)
    assert np.allclose(found, sorted(values, reverse=True)[:8], atol=1e-12 * max(values))
    assert np.allclose(a @ axes, axes * found, atol=1e-12 * max(values))
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-13)


def test_whitening_equals_a_dense_fit(spark):
    r = np.random.default_rng(3)
    good = (r.standard_normal((400, 12)) * np.arange(1, 13)).tolist()
    rows = [(i if i % 7 else None, v, "x") for i, v in enumerate(good + good[:20])]
    odd = [None, [], [1.0, 2.0], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11]
    table = spark.createDataFrame(rows + [(1000 + i, v, "y") for i, v in enumerate(odd)], "vec_id bigint, embedding array<double>, n string")
    x = np.floor(1024 * np.array([v for _, v, _ in rows])).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    whitened = np.abs(centred @ axes[:, :8] / np.sqrt(values[:8]))
    got = whitening.whiten(table.repartition(3)).collect()
    assert len(got) == 8 * n and {g.n for g in got} == {n} and max(g.identity_error for g in got) < 1e-10
    by_place = {(int(g.deviation), g.component): g for g in got}
    for i, row in enumerate(x.tolist()):
        deviation = sum((n * v - int(s)) ** 2 for v, s in zip(row, total))
        for c in range(8):
            g = by_place[deviation, c + 1]
            assert abs(abs(g.whitened) - whitened[i, c]) < 1e-9
            assert g.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], schema)).collect()
    assert [(r.component, r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in same] == [
        (c, 2, 0, None, None, None) for c in (1, 2, 1, 2)
    ]
    flat = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.0, 0.25])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.whitened is None) for r in flat) == [(i, c, c == 2) for i in (1, 2) for c in (1, 2)]
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).collect() == []


def test_empty_tables(spark):
    spec = tokens.read_tokenizer(_file("byte_bpe_50k.json"))
    with open(_file("piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    empty = spark.createDataFrame([], "doc_id bigint, text string").withColumn("row", F.lit(1))
    assert token_counts.count_tokens(empty, spec, 5).collect() == []
    assert alignment.align_tokens(empty, spec, pieces).collect() == []
