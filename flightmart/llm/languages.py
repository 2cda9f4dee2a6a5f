"""Language identification by unigram models over a fixed vocabulary of word pieces, summed over all segmentations.

A language is a probability for every piece of a public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which the forward
algorithm gives in one pass over its letters. Piece probabilities are learned
by expectation maximisation from the word counts of labelled documents.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.encoders import vocabulary_path
from flightmart.llm.quality_rules import held_out
from flightmart.llm.shared import Workspace
from flightmart.sources.feeds import read_table

PIECES = "piece_bpe_32k.model"
TRAIN_DOCS = 20_000
UNKNOWN_LETTER = 1e-7
CACHED_WORDS = 400_000
UNDETERMINED = "und"


@functools.lru_cache(maxsize=2)
def load_pieces(path: str) -> dict[str, int]:
    """The vocabulary's pieces of letters, numbered from 1. Word-start marks are dropped: a piece counts anywhere in a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = sorted({p for p in (model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size()))
                     if p.isalpha()})
    return {p: i + 1 for i, p in enumerate(pieces)}


class Finder:
    """Finds all occurrences of the vocabulary's pieces in a text, in one pass over it."""

    def __init__(self, pieces: dict[str, int]):
        self.sizes = np.ones(len(pieces) + 1, dtype=np.int64)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, number in pieces.items():
            self.automaton.add_word(piece, number)
            self.sizes[number] = len(piece)
        self.automaton.make_automaton()

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The position after every piece found, and its number."""
        found = np.fromiter(itertools.chain.from_iterable(self.automaton.iter(text)), dtype=np.int64).reshape(-1, 2)
        return found[:, 0] + 1, found[:, 1]


class Lattice:
    """All pieces that occur in a list of words, ready for forward and backward passes.

    Every word has a position before each letter and one at its end. Pieces are
    kept by the position at which they end, so that one pass serves all words
    at once. Chances are kept as logarithms, so words may have any length.
    """

    def __init__(self, words: list[str], finder: Finder):
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        first = np.cumsum(sizes + 1) - sizes - 1
        self.last, self.n_positions = first + sizes, int((sizes + 1).sum())
        ends, ids = finder("".join(word + "\n" for word in words))  # a position's number is that of the letter after it
        alone = np.ones(self.n_positions + 1, dtype=bool)
        alone[first] = alone[-1] = False
        alone[ends[finder.sizes[ids] == 1]] = False
        unknown = np.flatnonzero(alone)  # a letter outside the vocabulary is piece 0
        ends, ids = np.concatenate([ends, unknown]), np.concatenate([ids, np.zeros_like(unknown)])
        rows = np.repeat(np.arange(len(words)), sizes + 1)[ends]
        into = ends - first[rows]
        order = np.lexsort((ends, into))
        self.rows, self.ids, self.ends = rows[order], ids[order], ends[order]
        self.begins = self.ends - finder.sizes[self.ids]
        steps = np.searchsorted(into[order], np.arange(1, sizes.max(initial=0) + 2))
        self.steps = [slice(a, b) for a, b in zip(steps, steps[1:])]

    def forward(self, logs: np.ndarray) -> np.ndarray:
        """Log-probability of every beginning of every word; ``logs`` has a row for each piece found, a column a model."""
        reached = np.zeros((self.n_positions, logs.shape[1]))
        for step in self.steps:
            ends = self.ends[step]
            groups = np.flatnonzero(np.diff(ends, prepend=-1))
            summed = np.add.reduceat(np.exp(reached[self.begins[step]] + logs[step] - reached[ends - 1]), groups, axis=0)
            reached[ends[groups]] = reached[ends[groups] - 1] + np.log(summed)
        return reached

    def log_chances(self, models: np.ndarray) -> np.ndarray:
        """Log-probability of every word under every model (a column of log-probabilities of pieces each)."""
        return self.forward(models[self.ids])[self.last]

    def expected(self, logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece found is expected to be used, when word i occurs ``counts[i]`` times."""
        reached = self.forward(logs[:, None])[:, 0]
        visits, used = np.zeros(self.n_positions), np.zeros(len(logs))
        visits[self.last] = counts
        for step in reversed(self.steps):
            begins, ends = self.begins[step], self.ends[step]
            used[step] = visits[ends] * np.exp(reached[begins] + logs[step] - reached[ends])
            visits[begins] += used[step]  # pieces that end at the same letter of a word begin at different ones
        return used


def learn_pieces(counted: DataFrame, langs: list[str], pieces: dict[str, int], passes: int = 4) -> np.ndarray:
    """Log-probabilities (piece, language) from word counts (lang, word, count); every piece keeps a small chance.

    Each pass shares the words out over the cluster and brings back one number
    for each language and piece.
    """
    number = {lang: i for i, lang in enumerate(langs)}
    logs = np.full((len(pieces) + 1, len(langs)), -np.log(len(pieces)))
    for _ in range(passes):
        def expect(batches: Iterator[pa.RecordBatch], logs: np.ndarray = logs) -> Iterator[pa.RecordBatch]:
            used, finder = np.zeros(logs.shape), Finder(pieces)
            for batch in batches:
                owner = np.array([number[lang] for lang in batch.column(0).to_pylist()], dtype=np.int64)
                lattice = Lattice(batch.column(1).to_pylist(), finder)
                cells = lattice.ids, owner[lattice.rows]
                np.add.at(used, cells, lattice.expected(logs[cells], np.asarray(batch.column(2), dtype=float)))
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(used[piece, lang])],
                                             names=["piece", "lang", "used"])

        sums = counted.select("lang", "word", "count").mapInArrow(expect, "piece long, lang long, used double")
        chances = np.full(logs.shape, 0.1)
        for row in sums.groupBy("piece", "lang").agg(F.sum("used").alias("used")).toLocalIterator():
            chances[row["piece"], row["lang"]] += row["used"]
        chances /= chances.sum(axis=0)
        chances[0] = UNKNOWN_LETTER
        logs = np.log(chances)
    return logs


def letter_words(text_col: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")


def learn_languages(labelled: DataFrame, pieces: dict[str, int], text_col: str = "text", lang_col: str = "lang",
                    max_docs: int = TRAIN_DOCS) -> dict[str, np.ndarray]:
    """A model for every language in ``lang_col``: the log-probability of every piece.

    Learns from all words of about ``max_docs`` documents a language, picked by
    a hash of their text. Rows without a language are left out; without any
    language there are no models.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, max_docs / n)).otherwise(share)
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    work = Workspace(labelled.sparkSession, "languages")
    counted = work.save(picked.select("lang", F.explode(letter_words("text")).alias("word")).groupBy("lang", "word").count()
                        .repartition(labelled.sparkSession.sparkContext.defaultParallelism, "word"), "words")
    langs = sorted(sizes)
    logs = learn_pieces(counted, langs, pieces)
    work.discard()
    return {lang: logs[:, i] for i, lang in enumerate(langs)}


def identify_languages(docs: DataFrame, models: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
                       vocabulary: str | None = None) -> DataFrame:
    """Per row: id, ``lang_pred`` (the likeliest language) and ``score`` (its probability among the languages).

    Texts that are null or have no letter are 'und' with score 0, and so is
    every text when there are no models. Repeated rows each get a row.
    """
    path = vocabulary or vocabulary_path(PIECES)
    langs = sorted(models)
    logs = np.stack([models[lang] for lang in langs], axis=1) if langs else None

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, known = Finder(load_pieces(path)), {}
        for batch in batches:
            words = batch.column(1)
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if len(known) > CACHED_WORDS:
                known.clear()
            fresh = [w for w in distinct if w not in known]
            for begin in range(0, len(fresh), 20_000):
                some = fresh[begin:begin + 20_000]
                known.update(zip(some, Lattice(some, finder).log_chances(logs)))
            n = len(words)
            totals = np.zeros((n, len(langs)))
            sizes = np.asarray(words.value_lengths(), dtype=np.int64)
            if distinct:
                table = np.stack([known[w] for w in distinct])
                rows, codes = np.repeat(np.arange(n), sizes), np.asarray(coded.indices)
                totals = np.stack([np.bincount(rows, table[codes, k], n) for k in range(len(langs))], axis=1)
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            best = odds.argmax(axis=1)
            score = np.where(sizes > 0, 1 / odds.sum(axis=1), 0.0)
            named = [langs[b] if size else UNDETERMINED for b, size in zip(best, sizes)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(named, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).alias("doc_id"), letter_words(text_col).alias("words"))
    if not langs:
        return source.select(F.col("doc_id").alias(id_col), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double").withColumnRenamed("doc_id", id_col)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that are not held out."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "lang"])
    models = learn_languages(docs.where(~held_out()), load_pieces(vocabulary_path(PIECES)))
    return identify_languages(docs, models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
