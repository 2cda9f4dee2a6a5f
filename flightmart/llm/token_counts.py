"""Token counts: how many tokens each text has, without keeping the tokens."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.encoders import load_counter, starts_words_at_spaces, vocabulary_path
from flightmart.sources.feeds import read_table

LONG_TEXT_CHARS = 65_536
BATCH_BYTES = 4_000_000

# One space between two word characters always starts a new piece of the byte-level split, so both sides encode alone.
_SAFE_CUT = re.compile(r"(?<=\w) (?=\w)")


def split_safely(text: str, size: int = LONG_TEXT_CHARS) -> Iterator[str]:
    """Cut a long text where no token can span the cut; a text without such places stays whole."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def byte_slices(sizes: list[int], limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows 0..n into consecutive slices of about ``limit`` bytes, at least one row each."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Per row: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Texts reach Python as Arrow batches, are encoded together in slices of about
    equal bytes, and only three numbers per row go back. Texts over 65,536
    characters are encoded in parts cut at spaces between words, which bounds
    memory and changes no count for byte-level vocabularies; for others each
    text stays whole. A null text counts as empty (0 tokens). Repeated rows each
    get their row; an empty table gives an empty result.
    """
    path = vocabulary or vocabulary_path()

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, cuttable = load_counter(path), starts_words_at_spaces(path)
        for batch in batches:
            ids, texts, sizes = batch.column(0), batch.column(1), batch.column(2).to_pylist()
            tokens: list[int] = []
            for start, end in byte_slices(sizes):
                parts = [list(split_safely(text)) if cuttable else [text] for text in texts.slice(start, end - start).to_pylist()]
                counted = iter(count([part for text in parts for part in text]))
                tokens += [sum(itertools.islice(counted, len(text))) for text in parts]
            yield pa.RecordBatch.from_arrays([ids, batch.column(2), pa.array(tokens, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                         F.octet_length(text).cast("long").alias("n_bytes"))
    id_type = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(counts, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents exceed a context window of 1,024 tokens, and how long every document is."""
    return count_tokens(read_table(spark, tables, "documents"))
