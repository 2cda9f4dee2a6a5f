"""Grouping of spelling variants: words one edit apart, the rare ones led back to the common one.

One inserted or deleted letter changes a word's multiset of letters in one
place, a replaced letter in two. The alphabet is dealt into seven parts. Leaving
out the letters of the one or two parts concerned makes the rest of both words
equal, and in equal order. So each word is filed under what is left of it
without each part, and without each two parts together with its length; words
that share such a signature are compared letter by letter.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.shared import Workspace, lower_ascii

PARTS = 7
# a to z and the letters of the Latin-1 range
ALPHABET = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = 1) -> DataFrame:
    """Every run of at least ``least_letters`` Latin letters in every text, A-Z in lower case: (id, ``word``), a row for each occurrence.

    Null texts have none.
    """
    run = F.lit(f"[a-z\u00C0-\u00FF]{{{least_letters},}}")
    return docs.select(id_col, F.explode(F.regexp_extract_all(lower_ascii(F.col(text_col)), run, 0)).alias("word"))


def signatures(words: DataFrame, alphabet: str = ALPHABET) -> DataFrame:
    """``words`` once for each signature of its column ``word``; words one edit apart share at least one.

    Characters outside the alphabet are never left out, so words that differ in them share none.
    """
    parts = [alphabet[i::PARTS] for i in range(PARTS)]
    word = F.col("word")
    one_out = [F.xxhash64(F.lit(i), F.translate(word, part, "")) for i, part in enumerate(parts)]
    two_out = [F.xxhash64(F.lit(PARTS + i), F.char_length(word), F.translate(word, one + other, ""))
               for i, (one, other) in enumerate(itertools.combinations(parts, 2))]
    return words.select(*words.columns, F.explode(F.array(*one_out, *two_out)).alias("signature"))


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of different words (``word``, ``near``) that one edit turns into each other, both ways round, with the count of ``near``."""
    filed = signatures(counted.select("word", "n"))
    a, b = (filed.select("signature", *[F.col(c).alias(f"{c}_{side}") for c in ("word", "n")]) for side in "ab")
    # filing multiplies the rows, which size estimates don't see: without the hint Spark could broadcast one side
    pairs = a.hint("merge").join(b, "signature").where((F.col("word_a") < F.col("word_b")) & (F.levenshtein("word_a", "word_b", 1) == 1))
    both = F.array(F.struct(F.col("word_a").alias("word"), F.col("word_b").alias("near"), F.col("n_b").alias("near_n")),
                   F.struct(F.col("word_b").alias("word"), F.col("word_a").alias("near"), F.col("n_a").alias("near_n")))
    return pairs.select("word_a", "word_b", "n_a", "n_b").distinct().select(F.inline(both))


def group_spellings(words: DataFrame, word_col: str = "word", least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word's usual form, from a table with a row for each occurrence of a word.

    Words of at least ``least_letters`` letters that occur ``least_count`` times
    or more get a row: ``word``, ``form``, ``root``, ``n`` (occurrences),
    ``n_near`` (other words one edit away) and ``form_n``. The form is the most
    frequent word one edit away (of equals, the first in code-point order) if it
    occurs at least ``ratio`` times as often; otherwise it and ``form_n`` are
    null. The root is where following forms ends, the word itself without one.
    Null words don't count; an empty table gives an empty result.
    """
    work = Workspace(words.sparkSession, "spellings")
    word = F.col(word_col)
    counted = work.save(words.where(F.char_length(word) >= least_letters).groupBy(word.alias("word")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "counted")
    best = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(
        (-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    formed = work.save(counted.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "formed")
    # Each step to a form multiplies the count, which bounds the steps; every round below doubles those taken.
    steps = math.log(max(formed.agg(F.max("form_n")).first()[0] or 1, 1), max(ratio, 2))
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = work.save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
