"""Token ids of text columns."""

from __future__ import annotations

import os
import string
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paystream.llm.textbatches import text_bytes

#: Words whose ids a Python worker keeps: those that a batch holds more than once, as most others never come again.
CACHED_WORDS = 300_000
#: Words encoded at a time, as the tokenizer's results take far more memory than the ids.
ENCODED_WORDS = 2_000
#: ASCII punctuation and symbols, by byte.
MARKS = np.isin(np.arange(256), list(string.punctuation.encode()))


def part_punctuation(column: pa.Array) -> pa.Array:
    """Put A-Z in lower case, and a space between Latin letters and ASCII punctuation.

    This leaves fewer different words, and doesn't change their ids.  An
    apostrophe stays with the letters after it, as in 's."""
    data, bounds = text_bytes(column)
    if pc.any(pc.match_substring(column, "<|")).as_py() or not len(data):  # may be a special token, which must stay as it is
        return column
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    letter, mark = (data >= 97) & (data <= 122), MARKS[data]
    accented = np.flatnonzero(data == 0xC3)
    accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]  # not the signs for times and division
    letter[accented] = letter[accented + 1] = True
    places = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:] & (data[:-1] != 39))) + 1
    spaced = np.insert(data, places, 32)
    bounds = bounds + np.searchsorted(places, bounds, "left")
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(spaced))


class WordTokenizer:
    """Encodes texts with a tokenizer that lower-cases and never joins what white space parts.

    The ids of a text are then those of its words one after another, so each
    distinct word of a batch is encoded once, and up to CACHED_WORDS are kept."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def _encode_words(self, words: list[str]) -> pa.Array:
        """The ids of each word, as bytes.

        Words of letters are encoded as one text, which takes half the time.
        Their ids part where one ends a word, if there are as many of these as words."""
        if all(map(str.isalpha, words)):
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(self.final[ids]) + 1
            if len(ends) == len(words):
                bounds = np.append(0, ends * self.dtype.itemsize)
                return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([np.array(f.ids, self.dtype).tobytes() for f in found], pa.large_binary())

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, one after another, and the rows' n + 1 boundaries.  A null has no ids."""
        words = pc.ascii_split_whitespace(part_punctuation(pc.fill_null(column, "")).cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        distinct, index = coded.dictionary, coded.indices.to_numpy()
        place = pc.fill_null(pc.index_in(distinct, value_set=self.words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        letters = pc.utf8_is_alpha(distinct.take(pa.array(new))).to_numpy(zero_copy_only=False)
        parts = [self.ids]
        for some in (new[letters], new[~letters]):
            for first in range(0, len(some), ENCODED_WORDS):
                parts.append(self._encode_words(distinct.take(pa.array(some[first:first + ENCODED_WORDS])).to_pylist()))
        new = np.concatenate([new[letters], new[~letters]])
        place[new] = len(self.words) + np.arange(len(new))
        table = pa.concat_arrays(parts)
        often = new[np.bincount(index, minlength=len(distinct))[new] > 1][:CACHED_WORDS - len(self.words)]
        if len(often):
            self.words = pa.concat_arrays([self.words, distinct.take(pa.array(often))])
            self.ids = pa.concat_arrays([self.ids, table.take(pa.array(place[often]))])
        ids, ends = text_bytes(table.take(pa.array(place[index])))
        bounds = words.offsets.to_numpy()
        return ids.view(self.dtype), ends[bounds - bounds[0]] // self.dtype.itemsize


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, with the words that earlier tasks of this Python worker have met."""
    return WordTokenizer(path)
