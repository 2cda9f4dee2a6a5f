"""Loading public tokenizers by file name, once per Python worker."""

from __future__ import annotations

import base64
import functools
import json
import os
from collections.abc import Callable

import numpy as np

# Split pattern and special token of the 50k byte-level vocabulary, as its publishers give them.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_BPE_SPECIAL = {"<|endoftext|>": 50256}

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"


def vocabulary_path(name: str = DEFAULT_VOCABULARY, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _rank_encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens=BYTE_BPE_SPECIAL)


@functools.lru_cache(maxsize=4)
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, without begin or end tokens.

    ``.tiktoken`` rank files, ``.json`` (tokenizers) and ``.model``
    (sentencepiece) files are read by their own library. A special token's
    string inside a text becomes that token for the first two, which give equal
    ids for the same vocabulary; the rank files are encoded several times faster.
    """
    if path.endswith(".tiktoken"):
        encoding = _rank_encoding(path)
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        return lambda text: np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.asarray(model.encode(text), dtype=np.uint32)
    raise ValueError(f"unknown kind of vocabulary file: {path}")


@functools.lru_cache(maxsize=4)
def load_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from a batch of texts to their numbers of tokens, by the library's own batch call on one thread."""
    if path.endswith(".tiktoken"):
        encoding = _rank_encoding(path)
        return lambda texts: [len(ids) for ids in encoding.encode_batch(texts, num_threads=1, allowed_special="all")]
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encode = load_encoder(path)
    return lambda texts: [len(encode(text)) for text in texts]


@functools.lru_cache(maxsize=4)
def starts_words_at_spaces(path: str) -> bool:
    """Whether a space between two word characters always starts a new token, as in byte-level vocabularies."""
    if path.endswith(".tiktoken"):
        return True
    if not path.endswith(".json"):
        return False
    with open(path, encoding="utf-8") as file:
        return (json.load(file).get("pre_tokenizer") or {}).get("type") == "ByteLevel"
