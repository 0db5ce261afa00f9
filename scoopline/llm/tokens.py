"""Byte-level BPE encoding with the public 50k vocabulary.

The rank file holds the same vocabulary as the tokenizer's JSON file. The
rank-based encoder gives the same ids several times faster; texts with runs of
white space too long for its pattern engine go to the JSON tokenizer.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def tokenizer_dir() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


@functools.lru_cache(maxsize=2)
def encoder(folder: str) -> tiktoken.Encoding:
    """The encoder of ``folder``, loaded once per Python process."""
    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


@functools.lru_cache(maxsize=2)
def tokenizer(folder: str) -> Tokenizer:
    """The JSON tokenizer of ``folder``, loaded once per Python process."""
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))


def encode(text: str, folder: str) -> np.ndarray:
    """Token ids of ``text`` as unsigned 32-bit integers; special tokens' strings become their ids."""
    try:
        return encoder(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(tokenizer(folder).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
