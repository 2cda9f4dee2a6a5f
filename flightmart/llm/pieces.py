"""Encoding texts with a merge-type sentencepiece vocabulary, and decoding them again.

The encoder doesn't merge a text from its characters up. It takes the longest
piece at each position, checks that the piece can stand beside the one before
(merging both together must give the two again), and otherwise tries a shorter
piece or steps back. Positions that led nowhere are remembered, so the work
grows with the length of the text. The result is exactly that of merging.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.encoders import vocabulary_path
from flightmart.llm.token_counts import byte_slices
from flightmart.sources.feeds import read_table

PIECES = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
NO_PIECE = float("-inf")  # score of two parts that together are no piece
CACHED = 500_000  # stretches and pairs of pieces that a worker remembers

# Each byte that belongs to no character is shown as one replacement character.
codecs.register_error("replace_each_byte", lambda e: ("�", e.start + 1))


class Stretches(dict):
    """Token ids of stretches of text, encoded when first asked for; starts afresh when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        ids = tuple(self.encode(stretch))
        if len(stretch) <= 64:
            if len(self) >= CACHED:
                self.clear()
            self[stretch] = ids
        return ids


class PieceCodec:
    """Text to token ids and back, for one vocabulary file."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.begin, self.end = model.bos_id(), model.eos_id()
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = {i for i in range(len(names)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {name: i for i, name in enumerate(names) if i not in special}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self.spaced = {i for name, i in self.ids.items() if name.startswith(SPACE)}
        self.bytes = [0] * 256
        self.surfaces = [b"" if i in special else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for i in special:
            if model.is_byte(i):
                value = int(names[i][3:5], 16)
                self.bytes[value], self.surfaces[i] = i, bytes([value])
            elif model.is_unknown(i):
                self.surfaces[i] = " ⁇ ".encode()
        self.trie = ahocorasick.Automaton()
        for name in self.ids:
            self.trie.add_word(name, (len(name) - 1, name))
        self.trie.make_automaton()
        self.shorter = {name: next((name[:k] for k in range(len(name) - 1, 0, -1) if name[:k] in self.ids), "") for name in self.ids}
        known = "".join(map(re.escape, sorted(set("".join(self.ids)) - {SPACE})))
        # No piece goes on with a space after another character, and none holds an unknown character.
        self.cut = re.compile(f"{SPACE}*[{known}]+|{SPACE}+|[^{known}]").findall
        self.fit = functools.lru_cache(CACHED)(self._fit)
        self.stretches = Stretches(self._encode_stretch)

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging both pieces' characters anew gives the two again.

        Always the pair with the best score is merged, the leftmost of equals.
        """
        if not left:
            return True
        parts, border, score = [*left, *right], len(left) - 1, self.scores.get
        gains = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > NO_PIECE:
            i = gains.index(best)
            if i == border:
                return False
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            border -= i < border
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], NO_PIECE)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], NO_PIECE)
        return len(parts) == 2

    def _encode_stretch(self, stretch: str) -> list[int]:
        size = len(stretch)
        if size == 1:
            return [self.ids[stretch]] if stretch in self.ids else [self.bytes[b] for b in stretch.encode()]
        longest = [""] * (size + 1)
        for last, (before, piece) in self.trie.iter(stretch):
            longest[last - before] = piece  # longer ones end later
        fit, shorter = self.fit, self.shorter
        failed, pieces, at, left, piece = bytearray(size + 1), [], 0, "", longest[0]
        while at < size:
            while piece and (failed[at + len(piece)] or not fit(left, piece)):
                piece = shorter[piece]
            if piece:
                pieces.append(piece)
                at += len(piece)
                left, piece = piece, longest[at]
            else:
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
                left = pieces[-1] if pieces else ""
        return [self.ids[piece] for piece in pieces]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, between the begin and the end token. An empty text has these two only."""
        stretches = self.cut(SPACE + text.replace(" ", SPACE)) if text else ()
        ids = itertools.chain((self.begin,), *map(self.stretches.__getitem__, stretches), (self.end,))
        return np.fromiter(ids, dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; begin and end tokens have none, and the space put before the text goes."""
        surfaces = list(map(self.surfaces.__getitem__, ids.tolist()))
        first = next((i for i, surface in enumerate(surfaces) if surface), None)
        if first is not None and ids[first] in self.spaced:
            surfaces[first] = surfaces[first][1:]
        return b"".join(surfaces).decode("utf-8", errors="replace_each_byte")


@functools.lru_cache(maxsize=2)
def load_codec(path: str) -> PieceCodec:
    """The codec of a vocabulary file, built once in each Python worker."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Per row: id and ``ids``, its text's token ids from begin to end token, packed as little-endian unsigned 32-bit numbers.

    Texts are encoded whole. A null text counts as empty: begin and end token
    only. Repeated rows and null ids each keep their row; other columns are not
    read. An empty table gives an empty result.
    """
    path = vocabulary or vocabulary_path(PIECES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in batches:
            for start, stop in byte_slices(batch.column(2).to_pylist()):
                part = batch.slice(start, stop - start)
                packed = [codec.encode(text or "").tobytes() for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], names=["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.coalesce(F.octet_length(text_col), F.lit(0)).alias("size"))
    encoded = source.mapInArrow(encode, f"id {source.schema['id'].dataType.simpleString()}, ids binary")
    return encoded.select(F.col("id").alias(id_col), "ids")


def decode_pieces(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """Per row: id, its packed token ids (``ids``) and the ``text`` they stand for.

    The reverse of ``encode_pieces``. Null ids give a null text, no ids an empty one.
    """
    path = vocabulary or vocabulary_path(PIECES)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in batches:
            for start, stop in byte_slices(batch.column(2).to_pylist()):
                part = batch.slice(start, stop - start)
                texts = [None if ids is None else codec.decode(np.frombuffer(ids, dtype="<u4")) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["id", "ids", "text"])

    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"),
                            F.coalesce(F.octet_length(ids_col), F.lit(0)).alias("size"))
    decoded = source.mapInArrow(decode, f"id {source.schema['id'].dataType.simpleString()}, ids binary, text string")
    return decoded.select(F.col("id").alias(id_col), "ids", "text")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to verify a tokenised corpus without storing it."""
    decoded = decode_pieces(encode_pieces(read_table(spark, tables, "documents", ["doc_id", "text"])))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
