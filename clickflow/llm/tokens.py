"""Byte-level BPE token ids and offsets from a vocabulary file of the `tokenizers` library.

The file's vocabulary is run by tiktoken, which gives the same ids several times
faster: merges of such a vocabulary are ranked by id, and both split text by the
same pattern.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: The split pattern of byte-level BPE.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary's token strings."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteBpe:
    """Encodes whole texts; strings of special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} holds no plain byte-level BPE vocabulary")
        special = {token["content"] for token in spec["added_tokens"]}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._n_bytes[rank] = len(token)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), np.uint32)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each token in code points.

        Tokens that share a character's bytes all cover that character.
        """
        ends = np.cumsum(self._n_bytes[self.ids(text)])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
        raw = np.frombuffer(text.encode("utf-8"), np.uint8)
        if len(raw) == len(text):
            return starts, ends
        leads = np.cumsum((raw & 0xC0) != 0x80)  # characters begun up to each byte
        return leads[starts] - 1, leads[ends - 1]


@lru_cache(maxsize=4)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each Python process and file."""
    return ByteBpe(path)
