"""Token ids of texts by a public tokenizer's file, computed inside Spark tasks."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np

CACHED_WORDS = 1_500_000


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names.

    It is read where the job starts and travels with the tasks (about 2 MB), so
    executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    """The tokenizer of a definition, built once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


class WordEncoder:
    """Encodes texts word by word, for tokenizers that drop white space between words and the case of letters.

    Words repeat, so each is encoded once and looked up afterwards; at most
    CACHED_WORDS are remembered at a time. Letters A-Z count as small, and a full stop or
    comma after a word of letters is encoded apart, as the tokenizer itself does, so one
    entry serves a word wherever it stands in a sentence.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.known: dict[bytes, bytes] = {}
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit numbers in the machine's order (little-endian on x86 and ARM)."""
        words = text.encode("utf-8").lower().split()
        coded = list(map(self.known.get, words))
        if None in coded:
            new = {word for word, ids in zip(words, coded) if ids is None}
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known, new = {}, set(words)
                coded = [None] * len(words)
            self._learn(new)
            coded = [self.known[word] if ids is None else ids for word, ids in zip(words, coded)]
        return b"".join(coded)

    def _learn(self, new: set[bytes]) -> None:
        letters, others, stopped = {}, [], []
        for word in new:
            text = word.decode("utf-8")
            if text.isalpha():
                letters[word] = text
            elif text[-1] in ".," and text[:-1].isalpha():
                stopped.append(word)
                if word[:-1] not in self.known:
                    letters[word[:-1]] = text[:-1]
            else:
                others.append(word)
        if stopped:
            others += [mark for mark in (b".", b",") if mark not in self.known]
        self.known.update(zip(letters, self._encode_letters(list(letters.values()))))
        self.known.update(zip(others, self._encode_each([word.decode("utf-8") for word in others])))
        self.known.update([(word, self.known[word[:-1]] + self.known[word[-1:]]) for word in stopped])

    def _encode_each(self, words: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Encode words of letters in one go, and tell them apart by the tokens that end a word."""
        (found,) = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
        if len(ends) != len(words):
            return self._encode_each(words)
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=4)
def word_encoder(definition: str) -> WordEncoder:
    """The process's encoder for a definition; tasks that follow each other share its known words."""
    return WordEncoder(definition)
