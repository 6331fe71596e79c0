"""Small synthetic test corpora. All text is generated from random syllables."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"]


def vocabulary(size: int = 3000, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


class ZipfTextGenerator:
    """Generates text whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int = 0, words: list[str] | None = None):
        self.random = random.Random(seed)
        self._words = words or vocabulary()
        self._weights = [1 / rank for rank in range(1, len(self._words) + 1)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with ``n_edits`` words replaced at random."""
        words = text.split()
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.random.choice(self._words)
        return " ".join(words)


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_token_bytes(tokenizer: Tokenizer, text: str | None, *eos_ids: int) -> bytes:
    """Tokenize the whole text in one call and return its token ids plus ``eos_ids`` as little-endian uint32 bytes."""
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *eos_ids], "<u4"
    ).tobytes()
