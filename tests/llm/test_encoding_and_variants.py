"""Piece encoding, spelling variants and whitening against the library, brute force and numpy.

All texts and vectors here are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from flightmart.llm import encoders, pieces, spellings, token_counts, whitening

ODD_TEXTS = [None, "", " ", "  a   b ", "tabs\t\tand\nlines\n", "▁already ▁marked", "é é ﬁ", "中文 かな 😀🏽", "<s> </s> <0x41>", "a\x00b",
             "x" * 3000, "=" * 777, " " * 500, "　wide", "antidisestablishmentarianism " * 30]


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=encoders.vocabulary_path(pieces.PIECES))


def test_pieces_are_those_of_the_library(spark, model):
    rng = random.Random(8)
    names = [model.id_to_piece(i).replace("▁", " ") for i in range(300, 32_000)]
    texts = ODD_TEXTS + ["".join(rng.choice(names) for _ in range(rng.randint(1, 15))) for _ in range(1500)]
    texts += ["".join(rng.choice("aeinrst  lé.,01中") for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id"), (0, "again")], "doc_id int, text string")
    found = {(r["doc_id"], r["text"]): np.frombuffer(r["ids"], dtype="<u4").tolist() for r in pieces.decode_pieces(pieces.encode_pieces(df)).collect()}
    for i, text in [*enumerate(texts), (None, "no id"), (0, "again")]:
        ids = [model.bos_id(), *model.encode(text or ""), model.eos_id()]
        assert found[i, model.decode(ids)] == ids
    assert pieces.encode_pieces(df.limit(0)).isEmpty()


def test_decoding_any_ids_equals_the_library(model):
    rng = random.Random(9)
    codec = pieces.load_codec(encoders.vocabulary_path(pieces.PIECES))
    for _ in range(2000):
        ids = [rng.choice([rng.randint(1, 260), rng.randint(3, 31_999)]) for _ in range(rng.randint(0, 8))]
        assert codec.decode(np.array(ids, dtype=np.int64)) == model.decode(ids)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = []
    for _ in range(25):
        word = "".join(rng.choice("abcdeéïst") for _ in range(rng.randint(7, 11)))
        words += [word] * rng.choice([3, 40, 500])
        for _ in range(12):
            at, letter = rng.randrange(len(word)), rng.choice(["", "a", "é", "zz"])
            words += [word[:at] + letter + word[at + 1:]] * rng.choice([1, 2, 5, 45])
    words += ["short"] * 5 + [None] * 3 + ["aaaaaaaa", "aaaaaaa"] * 2 + ["слово-один"] * 2
    found = {r["word"]: tuple(r)[1:] for r in spellings.group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    assert found.keys() == counts.keys() and len(form) > 20
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        assert found[word] == (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))
    assert spellings.group_spellings(spark.createDataFrame([], "word string")).isEmpty()


def test_words_are_runs_of_latin_letters(spark):
    df = spark.createDataFrame([(1, "Don't STOP, Élan 42naïve"), (2, None), (3, "")], "doc_id int, text string")
    assert [r["word"] for r in spellings.words_of(df).collect()] == ["don", "t", "stop", "Élan", "naïve"]


@pytest.mark.parametrize("repeated", [False, True])
def test_rank_one_updates_keep_the_decomposition(repeated):
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 12):
        matrix, values, vectors = np.zeros((size, size)), np.zeros(size), np.eye(size)
        for _ in range(40):
            change = rng.integers(-2, 3, size).astype(float) if repeated else rng.normal(size=size) * 10.0 ** rng.integers(-3, 4)
            matrix += np.outer(change, change)
            values, vectors = whitening.add_rank_one(values, vectors, change)
            assert np.allclose((vectors * values) @ vectors.T, matrix, atol=1e-9 * max(1, np.abs(matrix).max()))
            assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-9) and (np.diff(values) >= 0).all()


def test_whitening_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(300, data[0].tolist())] * 30
    odd = [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [1.0]), (404, [float("inf")] + [0.0] * 5), (405, [])]
    df = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>").repartition(7)
    found = whitening.whiten(df).collect()
    x = np.floor(256 * data).astype(np.int64)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * len(rows) and {r["vec_id"] for r in found} == set(range(301))
    for c in range(1, 5):
        want = (x - x.mean(axis=0)) @ axes[:, -c] / np.sqrt(variances[-c])
        got = {r["vec_id"]: r["whitened"] for r in found if r["component"] == c}
        sign = np.sign(got[0] * want[0])
        assert np.allclose([got[i] for i in range(300)], sign * want, atol=1e-9)
    first = next(r for r in found if r["vec_id"] == 0 and r["component"] == 1)
    assert first["n"] == 300 and first["deviation"] == int(((300 * x[0] - x.sum(axis=0)) ** 2).sum())
    assert first["explained"] == pytest.approx(variances[-1] / variances.sum()) and first["identity_error"] < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id int, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).isEmpty()
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)).isEmpty()
    line = whitening.whiten(spark.createDataFrame([(i, [i / 4, 1.0]) for i in range(5)], schema)).collect()
    assert len(line) == 5 and {r["component"] for r in line} == {1}


def test_long_texts_are_cut_by_kind_of_vocabulary_not_by_its_name(spark, tmp_path):
    copy = tmp_path / "plain.json"
    copy.write_bytes(open(encoders.vocabulary_path("byte_bpe_50k.json"), "rb").read())
    assert encoders.starts_words_at_spaces(str(copy))
    assert not encoders.starts_words_at_spaces(encoders.vocabulary_path("word_bpe_49k.json"))
    assert not encoders.starts_words_at_spaces(encoders.vocabulary_path(pieces.PIECES))
    text = "some words to cut, " * 5000
    df = spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")
    for path in (str(copy), encoders.vocabulary_path("word_bpe_49k.json"), encoders.vocabulary_path(pieces.PIECES)):
        counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(df, vocabulary=path).collect()}
        assert counts == {1: len(encoders.load_encoder(path)(text)), 2: 0}
