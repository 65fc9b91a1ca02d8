"""Token ids of whole texts by a byte-level BPE of the ``tokenizers`` library.

Such a tokenizer cuts a text before every space that stands between two other
characters, and encodes the parts on their own.  Natural text repeats its words,
so each distinct word, with its space, is encoded once per worker and looked up
from then on.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

from .workers import kept

TOKENIZER_FILE = "byte_bpe_50k.json"
# Words a worker remembers; about 200 bytes each.  The table starts anew when full.
MAX_WORDS = 500_000
# Closing marks are encoded apart from the letter or digit before them.
_CLOSING = ".,;:!?#$%&*()[]{}<>=+-/\\|~^_\""
_LAST_LETTER = 0x17F  # the Latin letters up to here are put into the model's alphabet here
# One space or line end between two other characters.
_SPACE = re.compile(r" (?<=\S )(?=\S)")
_LINE_END = re.compile(r"\n(?<=\S\n)(?=\S)")
_PROBES = (
    "two words", "Ends here. Next", "a,b c### d&&& 12% e9", "line\nbreak.\nAnd\ttab", "été 漢字 1999 it's we'll '",
    " before and  after \n  all ", "x .y\n\nz", "Łódź,",
)


class ByteLevelEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, content: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it may use
        self.tokenizer = Tokenizer.from_str(content)
        self.words, self.max_words = {}, max_words
        # Strings that the library turns into one special id wherever they stand.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        shown = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda c: [(c,)]
        self.letters = {c: shown(c)[0][0] for c in map(chr, range(_LAST_LETTER + 1)) if c.isalpha() or c == " "}
        self.by_word = all(self._joined(p) == self.from_library(p) for p in _PROBES)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text without special tokens added; empty for null or empty text."""
        if not text:
            return b""
        if self.by_word and not any(s in text for s in self.special):
            return self._joined(text)
        return self.from_library(text)

    def from_library(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found[0].ids).tobytes()

    def _joined(self, text: str) -> bytes:
        first, *others = _SPACE.split(text)
        known, found = self.words.get, [self._ids(first)]
        for word in others:
            word = " " + word
            found.append(known(word) or self._ids(word))
        return b"".join(found)

    def _ids(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            lines, stem = _LINE_END.split(word), word.rstrip(_CLOSING)
            letters = word.removeprefix(" ")
            if len(lines) > 1:
                return self._ids("\n").join(map(self._ids, lines))
            if stem != word and stem[-1:].isalnum():
                ids = self._ids(stem) + self._ids(word[len(stem) :])
            elif letters.isalpha() and all(map(self.letters.__contains__, letters)):
                shown = "".join(map(self.letters.__getitem__, word))
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()
            else:
                ids = self.from_library(word)
            if len(self.words) >= self.max_words:
                self.words.clear()
            self.words[word] = ids
        return ids


def byte_level_encoder(content: str) -> ByteLevelEncoder:
    """This worker's encoder for a tokenizer, kept between tasks."""
    return kept(("byte-level words", hash(content)), lambda: ByteLevelEncoder(content))
