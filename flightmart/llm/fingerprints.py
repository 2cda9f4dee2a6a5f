"""Document fingerprints (I-Match): hashes of the distinct terms that fall in a band of document frequencies.

One hash over all kept terms breaks with the first changed word. Here the
lexicon is split at random into subsets and each subset's terms are hashed by
themselves, so a changed word breaks one hash only and two fingerprints can be
compared by the share of hashes that agree.

Subsets must hold about one term of a document to be telling. So the lexicon is
split into 2^level subsets, and the level follows the number of the document's
terms in the band. Every one of these terms is in some subset's hash. A subset's
hash is the sum of its terms' hashes and each split halves the subsets of the
one before, so a fingerprint can be folded to any lower level and documents of
any two lengths compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.shared import Workspace
from flightmart.sources.feeds import read_table

LEAST_LEVEL, HASH_BITS = 6, 32
RAREST, COMMONEST = 1e-4, 0.05
_TERM_BREAK = r"[^\p{L}\p{N}]+"


def term_hashes(text: Column) -> Column:
    """Distinct hashes of a text's words: letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), _TERM_BREAK)
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def band_lexicon(docs: DataFrame, text_col: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """Hashes of the terms found in at least ``rarest`` and at most ``commonest`` of all documents (``term``).

    A corpus whose documents have d distinct terms on average has at most
    d / ``rarest`` terms above the lower bound, whatever its size: with the
    default a few million 8-byte hashes at most, which fits every executor.
    """
    words = docs.select(F.explode(term_hashes(F.col(text_col))).alias("term"))
    counted = words.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    total = docs.count()
    return counted.where(F.col("n_docs").between(max(2, rarest * total), max(2, commonest * total))).select("term")


def _subset(entry: Column, level: Column) -> Column:
    return F.call_function("shiftrightunsigned", entry, F.lit(64) - level)


def _fold(entries: Column, level: Column) -> Column:
    """Join sorted entries of the same subset on a level.

    An entry holds its subset's number in the first bits and a hash in the last
    32. A term's own 64-bit hash is the entry of a subset with that term only.
    """
    low = F.lit((1 << HASH_BITS) - 1)

    def joined(own: Column, start: Column, end: Column) -> Column:
        total = F.aggregate(F.slice(own, start + 1, end - start), F.lit(0).cast("long"), lambda t, e: t + e.bitwiseAND(low))
        return F.call_function("shiftleft", _subset(F.get(own, start), level), F.lit(64) - level).bitwiseOR(total.bitwiseAND(low))

    starts = F.filter(F.sequence(F.lit(0), F.size(entries) - 1), lambda i: (i == 0) | (
        _subset(F.get(entries, i), level) != _subset(F.get(entries, i - 1), level)))
    # a lambda's argument is worked out once; written in place, the starts would be computed for every subset
    return F.transform(F.array(starts), lambda all_starts: F.transform(all_starts, lambda start, k: joined(
        entries, start, F.coalesce(F.get(all_starts, k + 1), F.size(entries)))))[0]


def fingerprint_texts(texts: DataFrame, lexicon: DataFrame, key_cols: list[str], text_col: str = "text") -> DataFrame:
    """Add fingerprints to texts: the key columns, ``level`` and ``hashes`` (one for each subset with a term of the text).

    ``lexicon`` is a band lexicon. A text without a term in the band is hashed
    as a whole (level -1, one hash), so that equal texts always have equal
    fingerprints; a null text counts as empty. The key columns identify a text;
    repeated rows are returned once. Texts that are already partitioned by some
    of the key columns stay where they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # hashed first, so that the text is not carried along with each of its terms
    hashed = texts.select(*key_cols, F.xxhash64(text).alias("whole"), term_hashes(text).alias("terms"))
    # one null keeps texts without any term of the band
    terms = hashed.select(*key_cols, "whole", F.explode(F.concat(F.array(F.lit(None).cast("long")), "terms")).alias("term"))
    known = F.broadcast(lexicon.withColumn("kept", F.col("term")))
    marked = terms.join(known, "term", "left").where(F.col("kept").isNotNull() | F.col("term").isNull())
    grouped = marked.groupBy(*key_cols, "whole").agg(F.sort_array(F.collect_set("kept")).alias("terms"))
    # half to one term a subset
    level = F.greatest(F.lit(LEAST_LEVEL), F.ceil(F.log2(F.size("terms").cast("double"))).cast("int"))
    leveled = grouped.withColumn("level", F.when(F.size("terms") == 0, -1).otherwise(level))
    return leveled.select(*key_cols, "level", F.when(F.col("level") < 0, F.array("whole")).otherwise(
        _fold(F.col("terms"), F.col("level"))).alias("hashes"))


def likeness(level_a: Column, hashes_a: Column, level_b: Column, hashes_b: Column) -> Column:
    """Share of equal hashes, of the subsets in which either document has terms, on the lower of their levels."""
    shared = F.least(level_a, level_b)

    def compared(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        subsets = [F.transform(hashes, lambda e: _subset(e, shared)) for hashes in (a, b)]
        return F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b) - F.size(F.array_intersect(*subsets)))

    folded = F.struct(*(F.when(own == shared, hashes).otherwise(_fold(hashes, shared)).alias(name)
                        for own, hashes, name in ((level_a, hashes_a, "a"), (level_b, hashes_b, "b"))))
    whole = (level_a == level_b) & (hashes_a == hashes_b)
    return F.when(shared < 0, F.coalesce(whole.cast("double"), F.lit(0.0))).otherwise(F.transform(F.array(folded), compared)[0])


def fingerprint_text(level: Column, hashes: Column) -> Column:
    """A fingerprint as text: the level, then the hashes in hexadecimal."""
    return F.concat_ws(":", level.cast("string"), F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ","))


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint as text."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    lexicon = Workspace(spark, "fingerprints").save(band_lexicon(docs), "lexicon")
    found = fingerprint_texts(docs, lexicon, ["doc_id"])
    return found.select("doc_id", fingerprint_text(F.col("level"), F.col("hashes")).alias("fingerprint"))
