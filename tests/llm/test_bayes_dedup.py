"""Near-duplicate removal against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from trapscore.llm.bayes_dedup import BATCH, deduplicate, least_matches


def _expected(rows):
    """Group of each (doc_id, text), from all pairs of shingle sets."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else set(words))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    first = {}
    for g, (doc_id, _) in zip(group, rows):
        first[g] = min(doc_id, first.get(g, doc_id))
    return sorted((doc_id, len(s), first[g], first[g] == doc_id) for (doc_id, _), s, g in zip(rows, sets, group))


def _rows(seed: int):
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 25])):
            words = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 12))):
                words[rng.randrange(len(words))] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(words))
    texts += texts[:5] + [None, "", " \t", "One", "one", "one two", "ONE  two"]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("block_shingles", [1 << 22, 1000])
def test_groups_equal_comparison_of_all_pairs(spark, block_shingles):
    rows = _rows(block_shingles)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, node int, component_id string")
    found = deduplicate(docs, block_shingles=block_shingles).collect()
    assert sorted(map(tuple, found)) == _expected(rows)


def test_rows_without_id_or_with_repeated_ids(spark):
    text = "the fox went over the old wall again"
    rows = [(1, text), (2, text.upper()), (2, "another text under the same id"), (3, "another text under the same id"),
            (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0), r.component_id or 0, r.kept) for r in deduplicate(docs).collect())
    assert found == [(0, 0, True), (0, 0, True), (1, 1, True), (2, 1, False), (2, 2, True), (3, 2, False)]
    assert deduplicate(docs.limit(0)).count() == 0


def test_few_matches_end_a_comparison():
    need = least_matches(80)
    assert need == sorted(need) and need[0] > BATCH // 3
    # A pair at the threshold falls below the bound of a batch about once in a million cases.
    assert 0.6 < need[-1] / (BATCH * len(need)) < 0.8
