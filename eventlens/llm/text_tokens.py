"""Token ids of whole texts, without a pass over the corpus first.

The tokenizer's split pattern and merges run natively on pieces of bounded
length. The few texts with letters newer than the tokenizers library's Unicode
tables go through that library, so ids are the same for every text.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventlens.llm.encoding import HAS_RECENT, stretches
from eventlens.llm.storage import ship
from eventlens.llm.vocabulary import read_vocabulary

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class TextTokenizer:
    """Encodes texts as the tokenizers library does with special tokens neither added nor ignored."""

    def __init__(self, path: str):
        self.path, arrays = path, read_vocabulary(path)
        raw, ends = arrays["piece_bytes"].tobytes(), arrays["piece_ends"].tolist()
        pieces = [raw[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        special = set(arrays["special"].tolist())
        ranks = {p: i for i, p in enumerate(pieces) if p and i not in special}
        self.merges = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = {pieces[i].decode(): np.array([i], np.uint32) for i in special}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if special else None

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _plain(self, text: str) -> np.ndarray:
        if not text.isascii() and HAS_RECENT.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.merges.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        parts = self.cut.split(text) if self.cut else [text]
        ids = [x for part in parts for x in ([self.special[part]] if part in self.special else map(self._plain, stretches(part)))]
        return ids[0] if len(ids) == 1 else np.concatenate(ids)


def ship_tokenizer(spark: SparkSession, tokenizer_file: str) -> str:
    """Put a tokenizer file where every executor finds it; returns the name for ``text_tokenizer``."""
    with open(tokenizer_file, "rb") as f:
        return ship(spark, "tokenizer", f.read())


@lru_cache(maxsize=1)
def text_tokenizer(name: str) -> TextTokenizer:
    """The tokenizer of a shipped file, loaded once per Python worker."""
    return TextTokenizer(SparkFiles.get(name))
