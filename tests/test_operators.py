"""Skew-safe operators on data with a hot key: many exact copies and many distinct versions
of one country, spread over several input partitions. Checked against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wellpanel.operators import frequent_groups, previous_values, rank_descending, without_keys


def _hot_rows():
    # Made-up rows: one hot country with repeated and revised years, a few small ones, NULLs.
    rng = random.Random(3)
    rows = []
    for _ in range(1500):
        rows.append(("Hot", 2019, 5.0, 1.0))
    for i in range(600):
        rows.append(("Hot", 2015 + i % 9, round(rng.uniform(3, 8), 2), float(i % 7)))
    for c in ["A", "B", None]:
        for y in [2015, 2016, None, 2018, 2018]:
            rows.append((c, y, None if y == 2016 else float(y or 0) / 1000, 1.0))
    rows.append(("B", 2020, float("nan"), None))
    rng.shuffle(rows)
    return rows


def _frame(spark):
    return spark.createDataFrame(_hot_rows(), "Country string, Year long, Score double, GDP double").repartition(8)


def _k(v):
    return ("nan",) if isinstance(v, float) and v != v else (v,)


def test_previous_values_chain_properties(spark):
    rows = _hot_rows()
    out = previous_values(_frame(spark), "Country", "Year", ["Score", "GDP"], buckets=16).collect()
    assert len(out) == len(rows)
    by_key = defaultdict(list)
    for r in out:
        by_key[r.Country].append(r)
    inputs = defaultdict(list)
    for r in rows:
        inputs[r[0]].append(r)
    for country, got in by_key.items():
        own = Counter((r.Year, _k(r.Score), _k(r.GDP)) for r in got)
        assert own == Counter((r[1], _k(r[2]), _k(r[3])) for r in inputs[country])
        firsts = [r for r in got if not r.has_previous]
        assert len(firsts) == 1
        years = sorted((r.Year is not None, r.Year or 0) for r in got)
        assert (firsts[0].Year is not None, firsts[0].Year or 0) == years[0]
        # Every row except one (the last) is somebody's previous row.
        prevs = Counter((r.prev_Score is None, _k(r.prev_Score), _k(r.prev_GDP)) for r in got if r.has_previous)
        own_vals = Counter((r.Score is None, _k(r.Score), _k(r.GDP)) for r in got)
        missing = own_vals - prevs
        assert sum(missing.values()) == 1 and not (prevs - own_vals)


def test_previous_values_after_a_count_are_the_same(spark):
    df, columns = _frame(spark), ("Country", "Year", ["Score", "GDP"])
    rows = lambda found: Counter(tuple(map(_k, r)) for r in found.collect())
    want = rows(previous_values(df, *columns))
    assert len(frequent_groups(df, "Country", 100)) == 1 and frequent_groups(df, "Country") == []
    for most in (0, 100, 10_000):
        assert rows(previous_values(df, *columns, frequent=frequent_groups(df, "Country", most))) == want


def test_rows_without_given_keys(spark):
    # Made-up keys: some with a missing part, which equals nothing, and some that occur twice.
    rows = spark.range(3000).selectExpr("if(id % 50 = 0, NULL, concat('c', id % 700)) AS Country", "if(id % 31 = 0, NULL, id % 9) AS Year", "id")
    keys = rows.where("id % 4 = 0").select("Country", "Year").unionByName(spark.sql("SELECT 'elsewhere' AS Country, 1L AS Year"))
    want = sorted(r.id for r in rows.join(keys, ["Country", "Year"], "left_anti").collect())
    assert 0 < len(want) < 3000
    for most in (0, 10_000):
        found = without_keys(rows, keys, keys.count(), most)
        assert found.columns == rows.columns and sorted(r.id for r in found.collect()) == want


def test_rank_descending_matches_counting(spark):
    rows = [r for r in _hot_rows() if r[2] is not None]
    df = _frame(spark).where(F.col("Score").isNotNull())
    out = rank_descending(df, ["Country"], "Score", ["Country", "Year", "Score"], "rank", "n").collect()
    assert len(out) == len(rows)
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r[2])

    def key(v):
        return float("inf") if v != v else v

    for r in out:
        scores = by[r.Country]
        assert r.n == len(scores)
        assert r.rank == 1 + sum(1 for s in scores if key(s) > key(r.Score))


def test_chunked_expansion_restores_every_copy(spark):
    from wellpanel.operators.copies import COPIES, collapse_copies, expand_copies

    df = _frame(spark)
    collapsed = collapse_copies(df, ["Country", "Year", "Score", "GDP"])
    expanded = expand_copies(collapsed, COPIES, index_col="i", chunk=100)
    assert expanded.count() == len(_hot_rows())
    hot = expanded.where("Country = 'Hot' AND Year = 2019 AND Score = 5.0 AND GDP = 1.0")
    idx = sorted(r.i for r in hot.collect())
    assert idx == list(range(1, len(idx) + 1)) and len(idx) >= 1500


def test_previous_values_with_small_chunks(spark):
    from wellpanel.operators import copies

    old = copies.EXPAND_CHUNK
    try:
        copies.expand_copies.__defaults__ = (copies.COPIES, None, 50)
        test_previous_values_chain_properties(spark)
    finally:
        copies.expand_copies.__defaults__ = (copies.COPIES, None, old)


def test_rank_descending_in_value_ranges_matches_counting(spark):
    rows = [r for r in _hot_rows() if r[2] is not None]
    df = _frame(spark).where(F.col("Score").isNotNull())
    out = rank_descending(
        df, ["Country"], "Score", ["Country", "Year", "Score"], "rank", "n", hot_distinct=5, ranges=7
    ).collect()
    assert len(out) == len(rows)
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r[2])

    def key(v):
        return float("inf") if v != v else v

    for r in out:
        scores = by[r.Country]
        assert r.n == len(scores)
        assert r.rank == 1 + sum(1 for s in scores if key(s) > key(r.Score))
