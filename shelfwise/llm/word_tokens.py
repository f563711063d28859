"""Token ids of whole texts, computed once for each distinct word."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm.common import WordMemory

# ASCII and Latin-1 letters, digits and marks split into words the same way everywhere.
# White-space-delimited chunks with other characters go to the tokenizer as they are.
PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\s0-9a-zß-öø-ÿ]+")
SPACE = re.compile(r"[\t\n\r ]+")
SPECIAL = "<|"  # opens the names of special tokens
WORDS_PER_CALL = 500


def is_plain(text: str) -> bool:
    return SPECIAL not in text and PLAIN.fullmatch(text) is not None


def split_words(text: str) -> list[str]:
    """The lower-case words of a text; chunks that are not plain stay whole."""
    if is_plain(text):
        return PLAIN_WORD.findall(text.lower())
    words = []
    for chunk in SPACE.split(text):
        if is_plain(chunk):
            words += PLAIN_WORD.findall(chunk.lower())
        else:
            words.append(chunk)
    return words


class TokenIds:
    """Encodes texts with a word-level BPE tokenizer whose words end in `</w>`.

    The tokenizer drops white space and never joins two words, so the ids of a text are
    the ids of its words in a row. Each distinct word is tokenized once and remembered as
    packed little-endian unsigned 32-bit ids.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.memory = WordMemory(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word: plain ones are encoded many in a call, then cut apart."""
        plain = [word for word in words if is_plain(word)]
        joined = [" ".join(plain[i:i + WORDS_PER_CALL])
                  for i in range(0, len(plain), WORDS_PER_CALL)]
        found: list[bytes] = []
        for encoding in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(encoding.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            packed = ids.tobytes()
            found += [packed[a:b] for a, b in zip([0, *ends], ends)]
        if len(plain) == len(words):
            return found
        known = dict(zip(plain, found, strict=True))
        return [known[word] if word in known else self._encode_whole(word) for word in words]

    def _encode_whole(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [split_words(text) for text in texts]
        known = self.memory.lookup(split)
        return [b"".join([known[word] for word in words]) for words in split]
