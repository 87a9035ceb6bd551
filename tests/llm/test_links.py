"""Neighbour search and quotation linking over small rows. All messages are made up for the tests."""

from __future__ import annotations

import numpy as np

from trapscore.llm.neighbours import nearest, whole_vectors
from trapscore.llm.quotations import conversations


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=6).round(2).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 420)}  # one common vector
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = whole_vectors(spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>"))
    found = nearest(table, table.filter("vec_id % 50 = 0"), pivots=16, block_rows=40).collect()
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 420, 50):
        scores = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == expected
    none = table.limit(0)
    assert nearest(none, none).count() == 0


def test_replies_follow_what_they_quote(spark):
    messages = spark.createDataFrame([
        ("a", 1, "Shall we meet?\nAt noon."), ("b", 2, "> shall  we meet?\nYes."),
        ("c", 3, "> > Shall we meet?\n> Yes.\nGood."), ("d", 4, "> Nobody said this.\nHm."), ("e", 5, None),
        ("f", 6, "> > At noon.\nOnly the deeper quote is known."), ("b", 2, "> shall  we meet?\nYes."), (None, 7, "x"),
    ], "message_id string, sent int, text string")
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in conversations(messages).collect()}
    assert found == {
        "a": ("a", 0, None, "Shall we meet?\nAt noon."), "b": ("a", 1, "a", "Yes."), "c": ("a", 2, "b", "Good."),
        "d": ("d", 0, None, "Hm."), "e": ("e", 0, None, None), "f": ("a", 1, "a", "Only the deeper quote is known.")}
    assert conversations(messages.limit(0)).count() == 0


def test_deeper_quotes_tell_equal_messages_apart(spark):
    messages = spark.createDataFrame([
        ("a1", 1, "Is the camera on?"), ("a2", 2, "> Is the camera on?\nYes.\nSince noon."),
        ("b1", 3, "Did the owl come back?"), ("b2", 4, "> Did the owl come back?\nYes.\nSince noon."),
        ("b3", 5, "> > Did the owl come back?\r\n> Yes.\r\n> Since noon.\r\nGood."),
        ("b4", 6, "> > Did the owl come back?\n> Yes.\nReally?\n> Since noon.\nThat is late."),
        ("b5", 7, "> > > Did the owl come back?\n> > Yes.\n> > Since noon.\n> Good.\nIndeed."),
    ], "message_id string, sent int, text string")
    found = {r.message_id: r.parent_id for r in conversations(messages).collect()}
    assert found == {"a1": None, "a2": "a1", "b1": None, "b2": "b1", "b3": "b2", "b4": "b2", "b5": "b3"}
