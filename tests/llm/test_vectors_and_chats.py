"""Nearest vectors and preference pairs on small rows made up for the tests."""

from __future__ import annotations

import random

from parcelflow.llm.preferences import format_preferences
from parcelflow.llm.voronoi_knn import nearest_by_product


def test_nearest_by_product_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-50, 50) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, [9, 9, 9, 9, 9, 9]) for i in range(60)] + [(2000, [3]), (2001, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    asked = table.where("vec_id % 20 = 0")
    expected = set()
    for q, x in rows:
        if q % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)
            expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scored[:10])}
    assert {tuple(r) for r in nearest_by_product(table, asked).collect()} == expected
    few = nearest_by_product(table.where("vec_id < 3"), asked.where("vec_id = 0")).collect()
    assert len(few) == 2
    assert nearest_by_product(table.where("false"), asked).count() == 0


def test_preferences_share_their_first_turns(spark):
    # Made-up conversations.
    ask, good, bad = ("user", "hi"), ("assistant", "hello"), ("assistant", "no")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]),
            (4, [ask], [ask, (None, None), bad]), (5, [], [])]
    turns = "array<struct<role:string,text:string>>"
    found = {r.pair_id: r for r in format_preferences(
        spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")).collect()}
    one = found[1]
    assert one.prompt == "<|user|>\nhi<|end|>\n" and one.chosen == "<|assistant|>\nhello<|end|>\n"
    (span,) = one.rejected_spans
    assert one.rejected[span.start:span.start + span.length] == "no<|end|>\n"
    assert (found[2].chosen, found[2].rejected, found[2].prompt_turns) == ("", "", 2)
    assert (found[3].prompt, found[3].chosen, found[3].rejected) == ("", "", "<|user|>\nhi<|end|>\n")
    assert found[4].rejected.startswith("<|unknown|>\n<|end|>\n") and len(found[4].rejected_spans) == 1
    assert found[5].prompt == ""
