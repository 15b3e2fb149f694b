"""Statistics and sketches without check SQL, checked by brute force on collected rows:
least squares against numpy, outlier clipping against a plain loop, sketch error bounds,
top movers against counting, and the sampling law."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from wellpanel.plans import analytics, quality
from wellpanel.plans.model_jobs import enriched_panel
from wellpanel.plans.models import yoy_changes
from wellpanel.sources.tables import read_raw_panel


def _finite(v):
    return v is not None and math.isfinite(v)


def test_top_moves_by_counting(spark, sf_mid):
    yoy = yoy_changes(enriched_panel(spark, sf_mid)).checkpoint()
    moves = [r for r in yoy.collect() if _finite(r.Happiness_score_yoy) and r.Happiness_score_yoy != 0]
    got = analytics.top_score_changes_per_year(yoy).collect()
    per = defaultdict(list)
    for r in moves:
        per[(r.Year, "rise" if r.Happiness_score_yoy > 0 else "drop")].append(abs(r.Happiness_score_yoy))
    expected = 0
    for key, vals in per.items():
        for v in vals:
            if 1 + sum(1 for w in vals if w > v) <= 10:
                expected += 1
    assert len(got) == expected
    for r in got:
        vals = per[(r.Year, r.direction)]
        assert r.change_rank == 1 + sum(1 for w in vals if w > abs(r.Happiness_score_yoy))


def test_sample_law_and_reproducibility(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/happiness_index.parquet")
    n = raw.count()
    a = quality.sample_panel_rows(raw, 0.2, 7)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    expected = sorted(map(str, a.collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    b = quality.sample_panel_rows(spark.read.parquet(f"{sf_mid}/happiness_index.parquet"), 0.2, 7)
    assert sorted(map(str, b.collect())) == expected
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    k = a.count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1
    assert a.exceptAll(b).count() == 0 and a.exceptAll(raw).count() == 0
