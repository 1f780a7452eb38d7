"""Byte-level BPE vocabularies: reading a tokenizer file and merging single words."""

from __future__ import annotations

import json
from array import array

import numpy as np
import tiktoken


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def read_vocabulary(tokenizer_file: str) -> dict[str, np.ndarray]:
    """The bytes of every id (joined, with their ends), and the ids of special tokens.

    Merges must be listed in the order of the ids they make, as in all files
    of this kind: an id is then also the rank of its merge.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    letters, vocab = byte_letters(), spec["model"]["vocab"]
    made = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
    if made != sorted(made):
        raise ValueError(f"{tokenizer_file}: merges are not in the order of their ids")
    pieces = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
    for token, i in vocab.items():
        pieces[i] = bytes(letters[c] for c in token)
    for token in spec["added_tokens"]:
        pieces[token["id"]] = token["content"].encode()
    return {
        "piece_bytes": np.frombuffer(b"".join(pieces), np.uint8), "piece_ends": np.cumsum([len(p) for p in pieces], dtype=np.int64),
        "special": np.array([t["id"] for t in spec["added_tokens"]], np.int32),
    }


class Vocabulary:
    """The pieces of a vocabulary, and its merges applied to one word at a time."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        raw, ends = arrays["piece_bytes"].tobytes(), arrays["piece_ends"].tolist()
        self.pieces = [raw[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        special = set(arrays["special"].tolist())
        ranks = {p: i for i, p in enumerate(self.pieces) if p and i not in special}
        self._merged = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece

    def merge(self, parts: list[str]) -> bytes:
        """Token ids of a word's parts as little-endian 32-bit integers."""
        ids = array("I")
        for part in parts:
            ids.extend(self._merged(part.encode()))
        return ids.tobytes()
