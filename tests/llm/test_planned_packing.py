"""Planned packing against piece-by-piece best fit and a round trip.  All texts are made up for the tests."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from paystream.llm.planned_packing import pack_planned, plan_slots
from paystream.llm.queries import word_tokenizer
from paystream.llm.token_matrix import best_fit_decreasing

SCHEMA = "doc_id bigint, text string, length string, sequence_id string, _row int"


@pytest.mark.parametrize("lengths", [range(1, 65), range(20, 40), [64], [33, 32], range(1, 5)])
def test_plan_equals_piece_by_piece_best_fit(lengths):
    drawn = np.random.default_rng(len(lengths)).choice(np.array(lengths), 500)
    filled, ranks = defaultdict(list), defaultdict(set)
    for length, rank, pieces, first, offset, each in plan_slots(Counter(drawn.tolist()), 64):
        for i in range(pieces):
            ranks[length].add(rank + i)
            filled[first + i // each].append((offset + i % each * length, length))
    assert {n: len(r) for n, r in ranks.items()} == Counter(drawn.tolist())
    for places in filled.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist() and sum(places[-1]) <= 64
    plain = best_fit_decreasing(drawn, 64)
    assert sorted(sum(n for _, n in p) for p in filled.values()) == sorted(int(drawn[m].sum()) for m in plain)


def test_plan_is_small_for_any_number_of_pieces():
    counts = {n: 10 ** 9 + n for n in range(1, 1025)}
    assert len(plan_slots(counts, 1024)) < 20 * 1024


def test_every_id_has_one_place(spark):
    from tokenizers import Tokenizer
    rng = np.random.default_rng(1)
    texts = [None, "", " \n", "One", "ab" * 300, *(["same words here"] * 40), *(" ".join(f"w{n}" for n in rng.integers(0, 900, k)) for k in [5000, *rng.integers(1, 90, 60)])]
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(texts)] + [(3, "One", "x", "y", 1)]  # the last row repeats an id
    encoder = Tokenizer.from_file(word_tokenizer())
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pack_planned(spark.createDataFrame(rows, SCHEMA).repartition(3), word_tokenizer(), window=256).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 256 and r["start"] == 256 * r["piece"]
        found[r["doc_id"]].append((r["piece"], ids))
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for _, part in sorted(found[i]) for x in part] == (ids if i != 3 else ids * 2)
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist() and sum(places[-1]) <= 256
    assert len(sequences) <= 1.03 * sum(n for p in sequences.values() for _, n in p) / 256 + 1


def test_no_documents(spark):
    assert pack_planned(spark.createDataFrame([], SCHEMA), word_tokenizer()).count() == 0
