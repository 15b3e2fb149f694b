"""Clean panel, versions and yearly profiles of landed files, and the three workflows, against a
plain reading of the same files. All rows are made up."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from tests.helpers import assert_same_rows
from tests.test_lake import HEADER, _csv_line, listing_of, write
from wellpanel.plans import lake_jobs, releases, workflows
from wellpanel.plans.model_jobs import DOWNSTREAM_MODELS, rebuild_models
from wellpanel.plans.models import country_profile, enrich, stage
from wellpanel.schema import RAW_SCHEMA
from wellpanel.sources.tables import publish_table

NAMES = ["Aland", " aland", "ALAND ", "Bélia", unicodedata.normalize("NFD", "Bélia"), "bélia", "Ceta", "  ", None]
REGIONS = ["North", "north ", "South", "", None]


def made_rows(rng: random.Random, n: int) -> list[tuple]:
    number = lambda: rng.choice([None, 1.5, 2.25, 12.0, float("nan"), 0.0, -0.0])
    year = lambda: rng.choice([2015, 2016, 2017, 2017, 2091, None])
    rows = [(rng.choice(NAMES), year(), *(number() for _ in range(5)), rng.choice([None, 2.0, 5.0]), rng.choice(REGIONS), *(number() for _ in range(7))) for _ in range(n)]
    return rows + rows[: n // 4]


@pytest.fixture()
def lake(spark, tmp_dir):
    """A lake of ten files, two of which landed together, and its rows with (time, id, line)."""
    rng, root = random.Random(8), f"{tmp_dir}/lake"
    days = [(2023, 1, 1), (2023, 12, 31), (2024, 2, 1), (2024, 2, 1), (2025, 5, 5), (2023, 6, 1), (2025, 1, 1), (2024, 7, 7), (2025, 6, 1)]
    files = {f"f{i}.csv": (made_rows(rng, 30), datetime(*day, 12, tzinfo=timezone.utc)) for i, day in enumerate(days)}
    files["g.csv"] = files["f8.csv"][0], datetime(2025, 6, 2, tzinfo=timezone.utc)  # lands an identical copy
    for name, (rows, landed) in files.items():
        write(f"{root}/{name}", [HEADER, *map(_csv_line, ((*r[:1], *("NaN" if v != v else v for v in r[1:])) for r in rows)), "bad,line"], landed)
    listing = listing_of(spark, root)
    ids = {r.path: r.object_id for r in listing.collect()}
    blank = lambda row: tuple(None if v == "" else v for v in row)
    rows = [((landed, ids[name], i), blank(r)) for name, (rows, landed) in files.items() for i, r in enumerate(rows, 2)]
    return root, listing, rows


def same(row: tuple) -> tuple:
    """A row in a form in which equal values compare as equal."""
    return tuple("nan" if v != v else v for v in row)


def test_clean_panel(spark, tmp_dir, lake):
    root, listing, rows = lake
    composed = lambda v: unicodedata.normalize("NFC", v).strip() if v and v.strip() else None
    best, aside = {}, 0
    for when, row in rows:
        if composed(row[0]) is None or row[1] is None or not 2015 <= row[1] <= 2023:
            aside += 1
        else:
            key = composed(row[0]).lower(), row[1]
            best[key] = max(best.get(key, (when, row)), (when, row), key=lambda x: x[0])
    usual = []
    for place in (0, 8):
        counts = defaultdict(Counter)
        for _, row in best.values():
            if composed(row[place]):
                counts[composed(row[place]).lower()][composed(row[place])] += 1
        usual.append({k: min(c, key=lambda n: (-c[n], n)) for k, c in counts.items()})
    name = lambda names, v: names[composed(v).lower()] if composed(v) else None
    want = [(name(usual[0], r[0]), *r[1:8], name(usual[1], r[8]), *r[9:]) for _, r in best.values()]
    for _ in range(2):
        found = releases.clean_country_panel(spark, root, listing, f"{tmp_dir}/aside", "clean_test")
        assert_same_rows([tuple(r) for r in found.collect()], want)
        reasons = Counter(r.reason for r in spark.read.parquet(f"{tmp_dir}/aside").collect())
        assert reasons["malformed line"] == 10 and sum(reasons.values()) == 10 + aside
        assert set(reasons) == {"malformed line", "no country", "no year", "year outside 2015 to 2023"}


def test_versions(spark, lake):
    root, listing, rows = lake
    landed = {}
    for (time, *place), row in rows:
        if row[0] is not None and row[1] is not None:
            key = row[0], row[1], time
            landed[key] = max(landed.get(key, (place, row)), (place, row), key=lambda x: x[0])
    series = defaultdict(list)
    for (country, year, time), (_, row) in sorted(landed.items(), key=lambda x: x[0]):
        versions = series[country, year]
        if not versions or same(versions[-1][1]) != same(row):
            versions.append((time.replace(tzinfo=None), row))
    want = [(*row, time, after) for v in series.values() for (time, row), after in zip(v, [*(t for t, _ in v[1:]), None])]
    found = [tuple(r) for r in releases.panel_version_history(spark, root, listing).collect()]
    assert_same_rows(found, want)
    assert any(r[-1] for r in found)


def test_profile_history(spark, tmp_dir, lake):
    root, listing, rows = lake
    raw_rows = made_rows(random.Random(9), 60)
    raw = spark.createDataFrame(raw_rows, RAW_SCHEMA)

    def profiles(until: int) -> list[tuple]:
        best = {}
        for when, row in rows:
            if row[0] is not None and row[1] is not None and when[0].year <= until:
                best[row[:2]] = max(best.get(row[:2], (when, row)), (when, row), key=lambda x: x[0])
        panel = [r for r in raw_rows if r[:2] not in best] + [r for _, r in best.values()]
        return [(until, *r) for r in country_profile(enrich(stage(spark.createDataFrame(panel, RAW_SCHEMA)))).collect()]

    want = {year: profiles(year) for year in (2023, 2024, 2025)}
    history = lambda objects: [tuple(r) for r in releases.country_profile_history(spark, raw, root, objects, "history_test").collect()]
    assert_same_rows(history(listing.where("modified_at < '2025-01-01'")), want[2023] + want[2024])
    for _ in range(2):
        assert_same_rows(history(listing), want[2023] + want[2024] + want[2025])
    changed = spark.table("history_test.country_profile_history").selectExpr("snapshot_year", "'kept' AS Country", *spark.table("history_test.country_profile_history").columns[2:])
    changed.where("snapshot_year = 2023").checkpoint().write.mode("overwrite").saveAsTable("history_test.earlier")
    releases.country_profile_history(spark, raw, root, listing, "history_test", "earlier")
    stored = spark.table("history_test.earlier")
    assert stored.where("snapshot_year = 2023").count() == len(want[2023]) and stored.where("snapshot_year > 2023").count() == len(want[2024] + want[2025])


def test_release_changes_the_stored_models(spark, tmp_dir, lake, monkeypatch):
    root, listing, _ = lake
    raw = spark.createDataFrame(made_rows(random.Random(10), 60), RAW_SCHEMA)
    names = ["happiness_index", "happiness_index_inflation", *(n for n, _ in DOWNSTREAM_MODELS)]
    read = lambda database: {n: [tuple(r) for r in spark.table(f"{database}.{n}").collect()] for n in names if n != "country_yoy_changes"}
    for database in ("release_test", "whole_test"):
        rebuild_models(publish_table(raw, database, "happiness_index"), database, raw_table="happiness_index")
    before = read("release_test")
    merged = publish_table(lake_jobs.upsert_rows(raw, lake_jobs.newest_file_rows(lake_jobs.parsed_csv_lines(spark, root), listing)), "whole_test", "happiness_index")
    rebuild_models(merged, "whole_test", raw_table="happiness_index")
    after = read("whole_test")

    # A model that can't be built leaves everything as it was.
    with monkeypatch.context() as broken:
        broken.setattr(releases, "DOWNSTREAM_MODELS", [*DOWNSTREAM_MODELS[:2], ("multi_year_averages", lambda e: e.select("no_such_column"))])
        with pytest.raises(Exception, match="no_such_column"):
            releases.publish_release(spark, root, listing, "release_test")
    for name, rows in read("release_test").items():
        assert_same_rows(rows, before[name])

    # Stopped while an old table is aside and the new one has no name yet.
    spark.sql("ALTER TABLE release_test.multi_year_averages RENAME TO release_test.multi_year_averages__replaced_00000000000000000001")
    found = {(r.Country, r.Continent): r for r in releases.publish_release(spark, root, listing, "release_test").collect()}
    for name, rows in read("release_test").items():
        assert_same_rows(rows, after[name])
    old, new = ({r[:2]: same(tuple(r[i] for i in (2, 3, 7, -2, -1))) for r in tables["multi_year_averages"]} for tables in (before, after))
    close = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 1e-9)
    want = {k: "added" if k not in old else "removed" if k not in new else "changed" for k in old.keys() | new.keys()}
    want = {k: v for k, v in want.items() if v != "changed" or not all(map(close, old[k], new[k]))}
    assert {k: r.change for k, r in found.items()} == want and {"added", "changed"} <= set(want.values())
    assert all(close("nan" if r.new_avg_inflation != r.new_avg_inflation else r.new_avg_inflation, new[k][1]) for k, r in found.items() if k in new)
    assert releases.publish_release(spark, root, listing, "release_test").count() == 0


def test_workflows_stop_at_a_failure(spark, tmp_dir, lake):
    root, _, rows = lake
    done = lambda **options: {(r.workflow, r.object_name): r.n_items for r in workflows.run_workflows(spark, root, f"{tmp_dir}/landed", "flow_test", **options).collect()}
    counts = done()
    assert counts["land", "files"] == 10 and counts["load", "happiness_index"] == len(rows) == counts["transform", "happiness_index_inflation"]
    assert len(counts) == 8
    with pytest.raises(lake_jobs.BadRecordBudgetExceeded):
        done(max_bad=9)
    assert spark.table("flow_test.happiness_index").count() == len(rows)


def test_workflows_from_the_command_line(tmp_dir, lake):
    root, _, rows = lake
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    settings = f"--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2 --conf spark.sql.warehouse.dir={tmp_dir}/warehouse pyspark-shell"
    for command in (["land", root, f"{tmp_dir}/landed"], ["load", f"{tmp_dir}/landed", "--database", "cli", "--table", "raw"], ["transform", "--database", "cli", "--table", "raw"]):
        env = os.environ | {"PYTHONPATH": home, "PYSPARK_SUBMIT_ARGS": settings}
        said = subprocess.run([sys.executable, "-m", "wellpanel", *command], cwd=tmp_dir, env=env, capture_output=True, text=True)
        assert said.returncode == 0, said.stderr[-2000:]
    assert f"|happiness_index_inflation   |{len(rows)}" in said.stdout.replace("transform|", "") or str(len(rows)) in said.stdout


def test_snapshots_are_made_where_a_profile_lies(spark, lake):
    """The rows that stand for a profile in every year aren't shuffled for each of them."""
    root, listing, rows = lake
    raw = spark.createDataFrame([r for _, r in rows if len(r) == len(RAW_SCHEMA)][:20], RAW_SCHEMA)
    made = releases.profile_snapshots(raw, releases.landed_lines(spark, root, listing), [2023, 2024, 2025])
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(Country#" in plan and "hashpartitioning(snapshot_year#" not in plan
