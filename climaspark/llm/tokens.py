"""Token ids of texts, with the ids of words that came up before kept at hand."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words remembered in each Python worker, and the longest that is worth it.
KNOWN_WORDS, LONGEST = 700_000, 48
#: ASCII punctuation but the apostrophe, which can belong to the letters behind it.
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


class WordTokenizer(dict):
    """Maps a piece of text without spaces to its ids as unsigned 32-bit bytes.

    For tokenizers that drop white space, so that the ids of a text are those of its pieces in
    order. A corpus repeats most of its words, and looking one up takes far less than
    tokenizing it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        letters = [chr(c) for c in range(256) if chr(c).isalpha()]
        mapped = (self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters)
        # Latin letters as the tokenizer's model spells them.
        self.spelling = str.maketrans(dict(zip(letters, mapped)))

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(MARKS)
        if not (word.isalpha() and ord(max(word)) < 256):
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        elif word != piece:  # letters and marks are tokenized apart
            ids = self[word] + self[piece[len(word) :]]
        elif not word.islower():
            ids = self[word.lower()]
        else:
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))]).tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null or empty text."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)
