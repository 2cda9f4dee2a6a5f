"""The text-corpus operators against brute-force versions on small rows that hold nulls, blanks, ties and repeats.

All texts and conversations here are made up for the tests.
"""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.llm import (chat_windows, encoders, fingerprints, jaccard_join, languages, line_dedup, mixing, neighbours,
                            packing, quality_rules, shared, token_counts)
from flightmart.llm.shared import Workspace, ordered_scan

DOCS = "doc_id long, text string, source string, rank int, score double"


def docs_of(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s" if i % 3 else None, 1, 0.5) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["ab", "cd", "Ef", "gh", "ij", "kl", "mn", "op", "qr", "st"]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    near = [" ".join(w if k != 7 else "changed" for k, w in enumerate(made[0].split() * 3)) for _ in range(3)]
    shared = "This line stands in very many documents of the corpus."
    lined = [f"{i} own\n  {shared.upper() if i % 2 else shared}\t\n\nend" for i in range(7)]
    return [*made, *near, " ".join(made[0].split() * 3), *lined, None, "", " \n ", "é", "é " * 40, made[1], made[1], "x" * 70_000]


def test_ordered_scan_ranks_and_sums(spark):
    rows = [(g, v) for g in (None, "a", "b") for v in (3, 1, 2, 2)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(3)
    found = ordered_scan(Workspace(spark, "test"), df, ["g"], ["v"], {"before": "v"}).collect()
    for g in (None, "a", "b"):
        assert sorted((r["rank"], r["v"], r["before"]) for r in found if r["g"] == g) == [(0, 1, 0), (1, 2, 1), (2, 2, 3), (3, 3, 5)]


def test_token_counts_equal_the_tokenizers_library(spark, texts):
    odd = [*texts, "<|endoftext|> a", "tabs\t\tand  spaces \n\n", "中文 😀 ²"]
    encode = encoders.load_encoder(encoders.vocabulary_path("byte_bpe_50k.json"))
    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs_of(spark, odd)).collect()}
    for i, text in enumerate(odd):
        n = len(encode(text or ""))
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), n, n > 1024)
    long = "some words to cut, " * 8000
    assert "".join(token_counts.split_safely(long)) == long and len(list(token_counts.split_safely(long))) > 1


def test_line_dedup_keeps_the_copy_of_the_largest_id(spark, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {r["doc_id"]: r for r in line_dedup.dedup_lines(docs_of(spark, texts), carry=["rank"]).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["kept"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(r["n_dropped"] for r in found.values()) >= 6


def test_texts_without_shared_lines_stay_where_they_are(spark):
    """Only texts that lose lines are moved to meet the list of those lines; the texts are made up."""
    line = "This line stands in very many documents of the corpus."
    order = [(i * 37) % 100 for i in range(100)]
    docs = spark.createDataFrame([(i, f"own text {i}" + f"\n{line}" * (i % 10 == 0)) for i in order], "doc_id long, text string").coalesce(1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = line_dedup.dedup_lines(docs).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [r["doc_id"] for r in found if r["doc_id"] % 10] == [i for i in order if i % 10]
    assert {r["doc_id"]: r["n_dropped"] for r in found} == {i: int(i % 10 == 0 and i != 90) for i in order}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similarity_join_equals_brute_force(spark, texts, words, percent):
    rng = random.Random(9)
    base = [f"w{k}" for k in range(80)]
    near = [" ".join(w if rng.random() > 0.015 else f"new{rng.random()}" for w in base) for _ in range(60)]
    all_texts = [*texts, *near]
    sets = []
    for text in all_texts:
        w = (text or "").lower().replace("É", "é").split()
        sets.append({tuple(w)} if 0 < len(w) < words else {tuple(w[i:i + words]) for i in range(len(w) - words + 1)})
    root = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: r for r in jaccard_join.join_similar(docs_of(spark, all_texts), words, percent).collect()}
    assert [found[i]["component_id"] for i in range(len(sets))] == root
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]


def test_documents_without_an_id_are_returned_unlinked(spark):
    long = " ".join(f"w{k}" for k in range(300))
    df = spark.createDataFrame([(None, long), (None, "a b"), (None, None), (1, long), (2, long), (3, "a b")], "doc_id long, text string")
    found = {tuple(r) for r in jaccard_join.join_similar(df).collect()}
    assert found == {(None, 296, None), (None, 1, None), (None, 0, None), (1, 296, 1), (2, 296, 1), (3, 1, 3)}


def test_many_short_near_copies_are_compared_in_small_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MATRIX_ROWS", 50)

    def noted(compared):
        def call(sets, *others):
            (tmp_path / f"{compared.__name__}-{len(sets)}").touch()
            return compared(sets, *others)
        return call

    monkeypatch.setattr(jaccard_join, "similar_pairs", noted(jaccard_join.similar_pairs))
    monkeypatch.setattr(jaccard_join, "like_centre", noted(jaccard_join.like_centre))
    notice = " ".join(f"w{k}" for k in range(40))
    found = jaccard_join.join_similar(docs_of(spark, [f"{notice} {k}" for k in range(400)])).collect()
    assert {r["component_id"] for r in found} == {0} and len(found) == 400
    sizes = [int(f.name.split("-")[1]) for f in tmp_path.iterdir()]
    assert sizes and max(sizes) < 200  # blocks of about 50, or two of them


def test_chains_of_similar_texts_join_up_beyond_their_centre(spark):
    """Each text resembles the next only; the first is the centre of few of them."""
    words = [f"w{k}" for k in range(400)]
    chain = [" ".join(words[k * 10:k * 10 + 200]) for k in range(20)]
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.join_similar(docs_of(spark, [*chain, "alone in this table"])).collect()}
    assert found == {**dict.fromkeys(range(20), 0), 20: 20}


def test_keys_of_a_long_text_of_frequent_words_grow_with_its_length():
    for size in (20_000, 100_000):
        tokens = np.random.default_rng(2).integers(0, 2**63, size, dtype=np.uint64)
        owner, _ = jaccard_join.index_keys(tokens, np.array([size]), np.ones(jaccard_join.CELLS, dtype=bool), 80)
        assert len(owner) < 3 * size


def test_bit_patterns_never_rule_out_a_similar_pair():
    rng = np.random.default_rng(3)
    for size in (1, 3, 40, 700, 5000):
        for percent in (80, 90):
            a = rng.integers(0, 2**63, size, dtype=np.uint64)
            b = np.concatenate([a[int(size * (100 - percent) / 100):], a[:0]])
            c = rng.integers(0, 2**63, size, dtype=np.uint64)
            sizes = np.array([len(a), len(b), len(c)])
            possible = list(jaccard_join.possible_partners(
                jaccard_join.bit_patterns(np.concatenate([a, b, c]), sizes), sizes, np.arange(3), percent))
            assert possible[0][1] and possible[1][0]
            assert size < 40 or not possible[0][2]


def test_a_small_set_does_not_make_large_ones_look_alike():
    rng = np.random.default_rng(4)
    sizes = np.array([150, 1000, 1000, 990])
    small, large, other = (rng.integers(0, 2**63, size, dtype=np.uint64) for size in sizes[:3])
    patterns = jaccard_join.bit_patterns(np.concatenate([small, large, other, large[:990]]), sizes)
    possible = np.stack(list(jaccard_join.possible_partners(patterns, sizes, np.arange(4), 80)))
    assert np.argwhere(possible).tolist() == [[1, 3], [3, 1]]


def test_phrases_known_from_elsewhere_are_no_keys_while_there_are_rarer_ones():
    rng = np.random.default_rng(5)
    phrases, *own = (rng.integers(0, 2**63, size, dtype=np.uint64) for size in (100, 200, 200))
    above = np.full(jaccard_join.CELLS, -300, dtype=np.float32)  # all below the limit for frequent tokens
    above[(phrases % np.uint64(jaccard_join.CELLS)).astype(np.int64)] = -10
    owner, key = jaccard_join.index_keys(np.concatenate([own[0], phrases, own[1], phrases]), np.array([300, 300]), above, 80)
    assert set(owner) == {0, 1} and not set(key[owner == 0]) & set(key[owner == 1])


@pytest.mark.parametrize("percent", [80, 90])
def test_index_keys_never_miss_a_similar_pair(percent):
    rng = np.random.default_rng(1)
    frequent = rng.random(jaccard_join.CELLS) < 0.5
    for size in (5, 12, 19, 22, 27, 60, 300):
        for _ in range(30):
            a = rng.integers(0, 2**63, size, dtype=np.uint64)
            lost = int(rng.integers(0, size - jaccard_join.needed(np.array([size]), percent)[0] + 1))
            b = a[lost:]
            owner, key = jaccard_join.index_keys(np.concatenate([a, b]), np.array([len(a), len(b)]), frequent, percent)
            assert set(key[owner == 0]) & set(key[owner == 1])


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near(spark):
    rng = random.Random(3)
    rows = [" ".join(f"t{rng.randint(0, 3000)}" for _ in range(200)) for _ in range(80)]
    rows += [rows[0], " ".join(rows[1].split()[:180]), None, ""]
    df = docs_of(spark, rows)
    prints = fingerprints.fingerprint_texts(df, fingerprints.band_lexicon(df), ["doc_id"])
    a, b = (prints.select(*[F.col(c).alias(f"{c}_{side}") for c in prints.columns]) for side in "ab")
    near = {(r[0], r[1]): r[2] for r in a.join(b, F.lit(True)).where("doc_id_a in (0, 1, 82)").select(
        "doc_id_a", "doc_id_b", fingerprints.likeness(*[F.col(c) for c in ("level_a", "hashes_a", "level_b", "hashes_b")])).collect()}
    assert near[0, 80] == 1 and near[82, 83] == 1
    assert near[1, 81] > 0.5 > 0.3 > near[0, 1]


def test_every_term_of_the_band_enters_a_fingerprint(spark):
    words = [f"term{k}" for k in range(600)]
    rows = [" ".join(words), *(" ".join(w for w in words if w != f"term{k}") for k in range(0, 600, 20)), " ".join(words[:150])]
    df = docs_of(spark, rows)
    lexicon = fingerprints.band_lexicon(df, commonest=1.0)
    prints = fingerprints.fingerprint_texts(df, lexicon, ["doc_id"])
    a, b = (prints.select(*[F.col(c).alias(f"{c}_{side}") for c in prints.columns]) for side in "ab")
    near = {r[0]: r[1] for r in a.where("doc_id_a = 0").join(b, F.lit(True)).select("doc_id_b", fingerprints.likeness(
        *[F.col(c) for c in ("level_a", "hashes_a", "level_b", "hashes_b")])).collect()}
    assert near[0] == 1 and all(0.99 < near[i] < 1 for i in range(1, 31))
    assert 0 < near[31] < 0.25  # a quarter of the terms, two levels lower


def test_mix_stays_within_one_block_of_the_targets():
    blocks, shares = {"a": 90, "b": 37, "c": 4}, {"a": 5, "b": 3, "c": 2}
    slots = {}
    for first, turns, slot, width, source, k, place in mixing.timetable(blocks, shares):
        for turn in range(turns):
            slots[slot + turn * width + place] = (source, (first + turn) * shares[source] + k)
    assert sorted(slots) == list(range(sum(blocks.values())))
    served = Counter()
    for at in range(20):  # until the smallest source ends
        source, block = slots[at]
        assert block == served[source]
        served[source] += 1
        for s, share in shares.items():
            assert abs(served[s] - (at + 1) * share / 10) < 1
    assert Counter(s for s, _ in slots.values()) == Counter(blocks)


@pytest.mark.parametrize("weights", [
    {"a": 0.6004, "b": 0.3996}, {"a": 2 ** 0.5, "b": 1.0, "c": 0.01}, {"large": 0.3} | {f"s{i}": 0.7 / 5_000 for i in range(5_000)}])
def test_shares_stay_true_over_the_whole_mix(weights):
    shares = mixing.whole_shares(weights, 99_900)
    for source, weight in weights.items():
        assert abs(shares[source] / sum(shares.values()) - weight / sum(weights.values())) * 99_900 <= 0.5


def test_a_timetable_has_a_largest_size():
    shares = mixing.whole_shares({"a": 2 ** 0.5, "b": 1.0}, 10 ** 9)
    assert 5 * sum(shares.values()) <= 1.01 * mixing.TIMETABLE_ROWS
    with pytest.raises(ValueError, match="larger blocks"):
        mixing.whole_shares({str(i): 1.0 for i in range(2_000)}, 10 ** 9)


def test_mix_places_every_document_once(spark, texts):
    found = mixing.mix_sources(docs_of(spark, texts), block_chars=200).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    assert {r["source"] for r in found} == {"", "s"}


def test_conversations_read_back_exactly(spark):
    marks = "</s>[INST] \\<|end|>\n <\\|user|> [/INST] \\\\"
    turns = [(1, 0, "system", "Be kind."), *[(1, i, "user" if i % 2 else "assistant", f"{marks} {i} " * i * 9) for i in range(1, 30)],
             (2, None, None, None), (2, 0, "a|b%7C", "x"), (2, 0, "a|b%7C", "x"), (3, 0, "assistant", "y" * 9000)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_windows.conversation_digests(df).collect()}
    for conv in (1, 2, 3):
        own = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in turns if c == conv)
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert found[conv]["n_turns"] == len(own)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    windows = chat_windows.format_conversations(df).where("conv_id = 1").collect()
    assert len(windows) > 3 and all(w["text"].startswith("<|system|>\nBe kind.") for w in windows)


def test_packing_holds_every_token_once(spark, texts):
    encode = encoders.load_encoder(encoders.vocabulary_path())
    found = packing.pack_documents(docs_of(spark, texts)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r["doc_id"]].append((r["start"], r["length"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces, total in [*((by_doc[i], len(encode(t or "")) + 1) for i, t in enumerate(texts)), *((p, None) for p in by_sequence.values())]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at <= 1024 if total is None else at == total


def test_cutting_patterns_cover_the_demand_tightly():
    demand = np.random.default_rng(2).integers(0, 400, 64)
    plan = packing.cutting_patterns(demand, 64)
    assert (sum(p * n for p, n in plan) == demand).all()
    assert all((p * np.arange(1, 65)).sum() <= 64 for p, _ in plan)
    # pieces over half a bin cannot share one, which sets a higher bound than the total length does
    size, bounds = np.arange(1, 65), []
    for k in range(33):
        alone, big, small = size > 64 - k, (size <= 64 - k) & (size > 32), (size <= 32) & (size >= k)
        room = (demand * (64 - size))[big].sum()
        bounds.append(demand[alone | big].sum() + max(0, (demand * size)[small].sum() - room) / 64)
    assert sum(n for _, n in plan) <= 1.005 * max(bounds) + 1


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 8)).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 100 = 0 or vec_id = 60")).orderBy("rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert sorted(found) == [0, 60, 100, 200, 300, 400, 500, 600]
    for q, ids in found.items():
        away = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        away[q] = np.inf
        assert ids == np.lexsort((np.arange(700), away))[:10].tolist()


def test_long_vectors_are_searched_in_parts_and_no_tree_is_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shared, "run_folder", lambda spark, label: str(tmp_path / label))
    for name, numbers in (("SHARD_NUMBERS", 200_000), ("BLOCK_NUMBERS", 40_000)):
        monkeypatch.setattr(neighbours, name, numbers)
    vectors = np.random.default_rng(5).normal(size=(900, 600)) * 10.0 ** np.arange(900)[:, None] ** 0.2
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 3 = 0"), k=4).orderBy("rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert len(found) == 300
    for q, near in found.items():
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        assert near == [(i, pytest.approx(away[i], rel=1e-12)) for i in np.argsort(away)[:4].tolist()]
    assert not list(tmp_path.iterdir())


def test_quality_and_language_on_held_out_documents(spark, sf):
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.score_quality(docs, labels).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    pieces = languages.load_pieces(encoders.vocabulary_path(languages.PIECES))
    models = languages.learn_languages(docs.where(~quality_rules.held_out()), pieces)
    named = languages.identify_languages(docs.where(quality_rules.held_out()), models).join(docs, "doc_id")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    blank = languages.identify_languages(docs_of(spark, [None, "", "12 !"]), models).collect()
    assert {r["lang_pred"] for r in blank} == {"und"}


def test_all_documents_are_kept_without_labels_of_both_kinds(spark, texts):
    docs = docs_of(spark, texts)
    for labels in ([], [(10_000, 1), (10_001, 0)], [(i, 0) for i in range(20)]):
        known = spark.createDataFrame(labels, "doc_id long, quality int")
        assert quality_rules.keep_good(docs, known).count() == len(texts)


def test_lattice_sums_all_segmentations():
    pieces = {"a": 1, "b": 2, "ab": 3, "ba": 4}
    chances = np.array([1e-7, 0.4, 0.3, 0.2, 0.1])
    found = np.exp(languages.Lattice(["aba"], languages.Finder(pieces)).log_chances(np.log(chances)[:, None]))
    assert found[0, 0] == pytest.approx(0.4 * 0.3 * 0.4 + 0.2 * 0.4 + 0.4 * 0.1)


def cuts(word):
    """All ways to cut a word into pieces."""
    return [[word]] + [[word[:i], *rest] for i in range(1, len(word)) for rest in cuts(word[i:])] if word else [[]]


def test_expected_pieces_equal_a_sum_over_all_segmentations():
    pieces = {"a": 1, "b": 2, "ab": 3, "bab": 4, "ababababab": 5, "abababababab": 6}
    chances = np.array([1e-7, 0.3, 0.2, 0.2, 0.1, 0.1, 0.1])
    words, counts = ["abababababab", "b", "xab", "abab"], np.array([3.0, 1.0, 2.0, 5.0])
    wanted = np.zeros(7)
    for word, n in zip(words, counts):
        ways = [[pieces.get(p, 0) for p in way] for way in cuts(word) if all(p in pieces or len(p) == 1 for p in way)]
        weights = [np.prod(chances[way]) for way in ways]
        for way, weight in zip(ways, weights):
            np.add.at(wanted, way, n * weight / sum(weights))
    lattice = languages.Lattice(words, languages.Finder(pieces))
    found = np.bincount(lattice.ids, lattice.expected(np.log(chances)[lattice.ids], counts), 7)
    assert found == pytest.approx(wanted)


def test_a_word_of_any_length_is_scored_whole():
    logs = np.log(np.array([[1e-7, 1e-7], [0.9, 0.1], [0.1, 0.9]]))
    found = languages.Lattice(["a" * 30_000 + "b", "b"], languages.Finder({"a": 1, "b": 2})).log_chances(logs)
    assert found[0] == pytest.approx([30_000 * np.log(0.9) + np.log(0.1), 30_000 * np.log(0.1) + np.log(0.9)])


@pytest.mark.parametrize("run", [
    token_counts.count_tokens, line_dedup.dedup_lines, jaccard_join.join_similar, mixing.mix_sources, packing.pack_documents])
def test_empty_tables_give_empty_results(spark, run):
    assert run(docs_of(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_rules_score_a_text_as_they_score_its_stored_statistics(spark):
    rules = quality_rules.RuleEnsemble(0.3, {
        (("capitals", ">", 0.1), ("line_chars", "<=", 30.0)): -1.5,
        (("log_chars", ">", 2.0),): 2.0,
        (("doubled_words", ">", 0.0),): -0.7,
    })
    docs = spark.createDataFrame([(None,), ("",), ("A plain sentence.",), ("SHOUTING the the\nwords",), ("x" * 50_000,)], "text string")
    both = quality_rules.with_statistics(docs).select(rules.score().alias("stored"), rules.score_text(F.col("text")).alias("direct"))
    rows = both.collect()
    assert all(r.stored == r.direct for r in rows)
    assert len({r.stored for r in rows}) > 2
