import random

import pyarrow as pa

from paystream.llm import tokens
from paystream.llm.queries import word_tokenizer


def test_words_are_encoded_a_few_at_a_time():
    """A text with many different words doesn't hold the tokenizer's results for all of them at once."""
    encoder = tokens.WordTokenizer(word_tokenizer())
    inner, sizes = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return inner.encode_batch_fast(words, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"word{i}" for i in range(5000))
    ids, bounds = encoder.encode(pa.array([text]))
    assert sum(sizes) == 5000 and max(sizes) <= 2000
    assert ids.tolist() == inner.encode(text, add_special_tokens=False).ids and bounds.tolist() == [0, len(ids)]


def test_letters_are_encoded_together_and_once():
    """The tokenizer gets each word of letters once, whatever punctuation is beside it, and many words in one text."""
    encoder = tokens.WordTokenizer(word_tokenizer())
    inner, given = encoder.tokenizer, []

    class Recording:
        def encode_batch_fast(self, words, **options):
            given.extend(words)
            return inner.encode_batch_fast(words, **options)

    encoder.tokenizer = Recording()
    text = "river (river) river! \"river\" river; été? «été été: stone/river stone&&& stone"
    for _ in range(2):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == inner.encode(text, add_special_tokens=False).ids
    assert [t for t in given if t[:1].isalpha()] == ["river été stone"]


def test_ids_are_those_of_the_whole_text():
    """Also with apostrophes, accents apart from their letters, signs between letters, and letters that lower-case to two characters."""
    rng = random.Random(5)  # the texts are made up for the test
    parts = ["a", "the", "S", "re", "É", "ß", "×", "÷", "'", "'s", "'", "’", ".", ",", "&&", "<", "|", "=", "\u0338", "e\u0301", "\u0301", "İ", "ΑΣ", "ª", "1", "42",
             "漢字", "。", "한", "\u1112\u1161", "\u00a0", "\u2028", "\x1c", " ", " ", " ", "\n", "\t", "🙂", "\u200d"]
    texts = [None, "", " ", *("".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(3000))]
    encoder = tokens.WordTokenizer(word_tokenizer())
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for first in range(0, len(texts), 500):
        ids, bounds = encoder.encode(pa.array(texts[first:first + 500], pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == whole[first:first + 500]
