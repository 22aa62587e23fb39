"""Shards differ by one row at most, slots have no gaps, and few rows move when the rows change little."""

from __future__ import annotations

from collections import Counter

import pytest

from faretrail.llm.sharding import assign_shards


@pytest.mark.parametrize("rows", [0, 1, 15, 1003])
def test_balance_and_slots(spark, rows):
    data = [(None if i % 3 == 0 else i % 200, i % 7, "x") for i in range(rows)]
    got = assign_shards(spark.createDataFrame(data, "id long, text long, own string"), "id", "text", 16).collect()
    assert Counter((r.id, r.text, r.own) for r in got) == Counter(data)
    sizes = Counter(r.shard for r in got)
    assert sum(sizes.values()) == rows and all(rows // 16 <= sizes[s] <= rows // 16 + 1 for s in range(16))
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sizes[s])) for s in sizes)


def test_most_rows_stay_when_a_shard_is_added(spark):
    rows = spark.range(4000).selectExpr("id", "id AS text")
    before, after = ({r.id: r.shard for r in assign_shards(rows, "id", "text", n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.45 * len(before)
