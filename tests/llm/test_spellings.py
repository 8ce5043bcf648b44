"""Spelling groups against a comparison of all words with each other.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from paystream.llm.spellings import count_words, spelling_forms


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    stems = ["letter", "lettre", "éclair", "eclair", "aaaaaa", "aaaaaaa", "Straßen", "naïveté", "tables", "stables", "tabless", "x" * 300]
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(60)):
            w = rng.choice(stems)
            if rng.random() < 0.4:
                i = rng.randrange(len(w))
                w = w[:i] + rng.choice(["", "e", "é", w[i] * 2]) + w[i + 1:]
            words.append(rng.choice([w, w, w.upper(), w.capitalize()]))
        texts.append(rng.choice([" ", ", ", "1", "\n", "Ā", "×"]).join(words))
    rows = [(t, "w", 1) for t in [*texts, None, "", "a", "12 3!", "word" * 20000]]
    return spark.createDataFrame(rows, "text string, word string, n int").repartition(5)


def counted(docs):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    seen = Counter(w for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or "") for w in [w.translate(lower)])
    return {w: n for w, n in seen.items() if n >= 3 and len(w) >= 5}


def test_counts_match_plain_counts(docs):
    assert {r["word"]: r["n"] for r in count_words(docs).collect()} == counted(docs)


@pytest.mark.parametrize("most_bytes", [32 << 20, 64])  # the second lets nearly every edit through the filters
def test_forms_match_all_pairs(docs, most_bytes):
    words = counted(docs)
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * n:
            form[w] = best
    found = {r["word"]: r for r in spelling_forms(count_words(docs), most_bytes=most_bytes).collect()}
    assert found.keys() == words.keys() and sum(w in form and form[w] in form for w in words) > 5
    for w, r in found.items():
        root = w
        while root in form:
            root = form[root]
        assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (form.get(w), root, words[w], len(near[w]), words.get(form.get(w)))


def test_no_words(spark):
    assert spelling_forms(count_words(spark.createDataFrame([(None,), ("one two",)], "text string"))).count() == 0
