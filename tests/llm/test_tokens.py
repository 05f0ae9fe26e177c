"""Token ids put together from words equal the tokenizer's own, in many scripts."""

import os
import random

import numpy as np

from licentia.llm import packing

# First and last code point of some blocks: Latin, combining marks, Greek, Cyrillic, Hebrew, Arabic, Devanagari, Thai, Hangul, Han, emoji.
SCRIPTS = [(0x20, 0x7E), (0xC0, 0x24F), (0x300, 0x36F), (0x370, 0x3FF), (0x400, 0x4FF), (0x590, 0x5FF), (0x600, 0x6FF),
           (0x900, 0x97F), (0xE00, 0xE7F), (0x1E00, 0x1FFF), (0xAC00, 0xACFF), (0x4E00, 0x4FFF), (0xFB00, 0xFB4F), (0x1F600, 0x1F64F)]


def test_ids_are_the_tokenizers_own(monkeypatch):
    rng = random.Random(1)

    def word():
        low, high = rng.choice(SCRIPTS)
        return "".join(chr(rng.randint(low, high)) for _ in range(rng.randint(1, 6))) + rng.choice(["", ",", ".", "!:", "'s", "́,"])

    texts = ["ALİ, TARİHİ:", "पढ़, जड़,", "שלושׁ,"] + [rng.choice([" ", "\n", "  "]).join(word() for _ in range(8)) for _ in range(10_000)]
    words = packing._WordTokens(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    want = [np.array(e.ids, "<u4").tobytes() for e in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert words.encode(texts) == want
    monkeypatch.setattr(packing, "_BYTES_KEPT", 10_000)  # the tables are emptied again and again
    assert [t for i in range(0, 900, 30) for t in words.encode(texts[i:i + 30])] == want[:900]


def test_many_words_stay_known():
    words = packing._WordTokens(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    letters = np.random.default_rng(3).integers(97, 123, (450_000, 7), np.uint8)
    texts = [row.tobytes().decode() for row in np.insert(letters, 7, 32, 1).reshape(-1, 150_000 * 8)]
    first = words.encode(texts[:1])
    for text in texts[1:]:
        words.encode([text])
    words.tokenizer = None  # so no word can be looked at again
    assert words.encode(texts[:1]) == first
