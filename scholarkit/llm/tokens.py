"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Tokenizers that drop white space encode every word on its own, so the ids of a
text are the ids of its words in a row.  Natural text repeats its words, and
each distinct word is sent to the library once per worker and then looked up.
"""

from __future__ import annotations

import os
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from .workers import kept

TOKENIZER_FILE = "word_bpe_49k.json"
# Words a worker remembers; about 200 bytes each.  The table starts anew when full.
MAX_WORDS = 300_000
# Closing marks split off a word before it is looked up, so "end." shares the entry of "end".
_CLOSING = ".,;:!?#$%&*()[]{}<>=+-/\\|~^_\""
# Letters up to this one (Latin) are put into the model's alphabet here.
_LAST_LETTER = 0x17F
_WORD_PROBES = ("words", "thingamabobs", "Größe", "ÉTÉ", "niñoÿ", "Łódź", "NAÏVETÉ")
_PROBES = ("two words", "Ends here. Next", "a,b c### d&&& 12% e", "line\nbreak  and\ttab", "été 漢字 1999 it's")


def tokenizer_json(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's content for all workers; ``path`` defaults to the word BPE in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class Words(dict):
    """Ids of words, as bytes; a word is encoded when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer, max_words: int):
        self.tokenizer, self.model, self.max_words = tokenizer, tokenizer.model, max_words
        # How the model is shown each letter; words of other characters go through the whole library.
        self.letters: dict[str, str] = {}
        if tokenizer.normalizer and tokenizer.pre_tokenizer:
            for letter in filter(str.isalpha, map(chr, range(_LAST_LETTER + 1))):
                shown = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(letter))
                if len(shown) == 1:
                    self.letters[letter] = shown[0][0]
            if any(self.from_model(w) != self.from_library(w) for w in _WORD_PROBES):
                self.letters = {}

    def from_library(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found[0].ids).tobytes()

    def from_model(self, word: str) -> bytes:
        shown = "".join(map(self.letters.__getitem__, word))
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_CLOSING)
        # Marks that follow another mark belong to one piece with it.
        if stem != word and stem[-1:].lower().isalnum():
            ids = self[stem] + self[word[len(stem) :]]
        else:
            try:
                ids = self.from_model(word)
            except KeyError:
                ids = self.from_library(word)
        if len(self) >= self.max_words:
            self.clear()
        self[word] = ids
        return ids


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, content: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it may use
        tokenizer = Tokenizer.from_str(content)
        self.words = Words(tokenizer, max_words)
        # Strings that the library turns into one special id wherever they stand, even inside a word.
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        # Whether words are independent of each other.
        self.by_word = all(self._joined(p) == self.words.from_library(p) for p in _PROBES)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text without special tokens added; empty for null or empty text."""
        if not text:
            return b""
        if self.by_word and not any(s in text for s in self.special):
            return self._joined(text)
        return self.words.from_library(text)

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def encoder(content: str) -> Encoder:
    """This worker's encoder for a tokenizer, kept between tasks."""
    return kept(("words", hash(content)), lambda: Encoder(content))
