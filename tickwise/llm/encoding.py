"""Token ids of whole texts with the byte-pair tokenizers of ``tokenizers`` JSON files.

The file's vocabulary lists tokens in merge order, which is all that the faster
``tiktoken`` encoder needs to give the same ids.  A vocabulary with word ends
(lower-cased, white space dropped) is encoded the same way, with a space after
every word in place of the word-end mark.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text before they merge.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: How the lower-casing tokenizer with word ends splits it.
_WORDS = regex.compile(r"'(?:[sdmt]|ll|ve|re)|\p{L}++|\p{N}|[^\s\p{L}\p{N}]++")
#: Beyond Latin letters, libraries may differ in their edition of Unicode.
_NOT_LATIN = regex.compile(r"[^\x00-ɏ‐-‧€]")
_WORD_END = "</w>"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """Encodes texts as 32-bit ids; names of special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {x["content"] for x in model["added_tokens"]}
        vocabulary = {x: i for x, i in model["model"]["vocab"].items() if x not in special}
        self._word_ends = model["model"]["end_of_word_suffix"] == _WORD_END
        self._exact = Tokenizer.from_file(path)
        self._exact.encode_special_tokens = True
        byte_of = _byte_of()
        ranks = {}
        for token, i in vocabulary.items():
            tail = b""
            if self._word_ends and token.endswith(_WORD_END):
                token, tail = token.removesuffix(_WORD_END), b" "
            ranks[bytes(byte_of[c] for c in token) + tail] = i
        self._fast = tiktoken.Encoding("own", pat_str=r"[^ ]++ " if self._word_ends else _SPLIT, mergeable_ranks=ranks, special_tokens={})
        #: By id: does the token end a sentence, or start with white space?
        self.closes = np.zeros(max(model["model"]["vocab"].values()) + 1, dtype=bool)
        self.opens = self.closes.copy()
        self.closes[[i for x, i in ranks.items() if x.rstrip()[-1:] in (b".", b"!", b"?", b":", b";")]] = True
        self.opens[[i for x, i in ranks.items() if x[:1].isspace()]] = True

    def ids(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.uint32)
        if _NOT_LATIN.search(text):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        if self._word_ends:
            text = " ".join([*_WORDS.findall(normalize("NFC", text).lower()), ""])
        return self._fast.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, kept while Spark reuses the worker."""
    return TextEncoder(path)
