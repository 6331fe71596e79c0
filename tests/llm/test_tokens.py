import random

import pyarrow as pa
import pytest

from tabflow.llm.tokens import WordEncoder
from tests.llm.corpora import load_tokenizer

# Synthetic fragments: the word separator, letters and symbols before punctuation, unusual whitespace, a special token.
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "~",
    " ~",
    "é",
    "ÿ",
    "×",
    "÷",
    "Σ",
    "́",
    ".",
    ",",
    "'",
    "'s",
    "a",
    "Be",
    "7",
    "!",
    "\t",
]
TEXT_FRAGMENTS += [" ", " ", "\x00", "\x1f", "语", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batched_word_encoding_matches_full_text_tokenization(name):
    rng = random.Random(0)
    tokenizer = load_tokenizer(name)
    encoder = WordEncoder(load_tokenizer(name))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(5000)
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.cuts_words
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
