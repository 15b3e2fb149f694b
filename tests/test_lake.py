"""Lake jobs on small folders written by the tests: CSV dialect, bad-line budget, layout,
retention, landing, duplicate files and upserts."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.edge_panel import EDGE_ROWS
from wellpanel.plans import lake_jobs
from wellpanel.sources.tables import read_raw_panel

AS_OF = datetime(2025, 6, 30, tzinfo=timezone.utc)


def _fmt(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _csv_line(row) -> str:
    out = []
    for v in row:
        s = _fmt(v)
        out.append('"' + s.replace('"', '""') + '"' if ("," in s or '"' in s) else s)
    return ",".join(out)


# A header whose names mean nothing: fields bind by position.
HEADER = ",".join(f"c{i:02d}" for i in range(1, 17))


def write(path: str, lines: list[str], mtime: datetime | None = None, crlf: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(path, "wb") as fh:
        fh.write("".join(line + end for line in lines).encode("utf-8"))
    if mtime is not None:
        ts = mtime.timestamp()
        os.utime(path, (ts, ts))


def listing_of(spark, lake: str):
    rows = []
    for i, full in enumerate(sorted(glob.glob(os.path.join(lake, "**", "*"), recursive=True))):
        if os.path.isfile(full):
            mtime = datetime.fromtimestamp(os.path.getmtime(full), tz=timezone.utc)
            rows.append((1000 + i, os.path.relpath(full, lake), mtime))
    return spark.createDataFrame(rows, "object_id long, path string, modified_at timestamp")


def edge_lake(tmp_dir: str, extra_bad: list[str] | None = None) -> str:
    """The edge panel split over two CSV files, one with CRLF line ends, plus files that a
    load must ignore."""
    lines = [_csv_line(r) for r in EDGE_ROWS]
    write(f"{tmp_dir}/lake/a.csv", [HEADER] + lines[:6] + [""])
    write(f"{tmp_dir}/lake/b.csv", [HEADER] + lines[6:] + (extra_bad or []), crlf=True)
    write(f"{tmp_dir}/lake/notes.txt", ["not,a,panel"])
    write(f"{tmp_dir}/lake/c.CSV", [HEADER, lines[0]])
    write(f"{tmp_dir}/lake/d.csv.tmp", [HEADER, lines[0][:10]])
    return f"{tmp_dir}/lake"


FIELDS = [_fmt(v) for v in EDGE_ROWS[0]]


def _bad(i: int) -> str:
    """A malformed line, made up for the tests: too few or too many fields, a non-numeric
    score, a fractional year, lower-case nan, or a percent sign."""
    kinds = [
        ",".join(FIELDS[:15]),
        ",".join(FIELDS + ["x"]),
        ",".join(FIELDS[:9] + ["abc"] + FIELDS[10:]),
        ",".join(FIELDS[:1] + ["2015.5"] + FIELDS[2:]),
        ",".join(FIELDS[:9] + ["nan"] + FIELDS[10:]),
        ",".join(FIELDS[:9] + ["1.0%"] + FIELDS[10:]),
    ]
    return kinds[i % len(kinds)]


def test_scan_reads_only_csv_and_binds_by_position(spark, tmp_dir):
    lake = edge_lake(tmp_dir, [_bad(i) for i in range(4)])
    rows = lake_jobs.csv_glob_scan(spark, lake).collect()
    good = [r for r in rows if r.bad_line is None]
    bad = [r for r in rows if r.bad_line is not None]
    assert len(good) == 13 and len(bad) == 4
    assert all(r.Country is None and r.Year is None for r in bad)
    assert not any(b.bad_line.endswith("\r") for b in bad)
    got = sorted((r.Country or "", r.Year or 0, r.Score) for r in good)
    want = sorted((r[0] or "", r[1] or 0, r[9]) for r in EDGE_ROWS)
    assert got == want


def test_quoting_spaces_and_special_numbers(spark, tmp_dir):
    # Made-up rows exercising quoted commas, doubled quotes, padded numbers and NaN.
    row = ['"Isle, ""North"""', "2015", " 1.5 ", "NaN", "Inf", "-Inf", "", "0", "North", "6", "1", "1", "1", "1", "1", "1"]
    write(f"{tmp_dir}/lake/q.csv", [HEADER, ",".join(row), '"",2016,,,,,,,"",,,,,,,'])
    rows = sorted(lake_jobs.csv_glob_scan(spark, f"{tmp_dir}/lake").collect(), key=lambda r: r.Year)
    first, second = rows
    assert first.Country == 'Isle, "North"' and first.Headline_Consumer_Price_Inflation == 1.5
    assert first.Energy_Consumer_Price_Inflation != first.Energy_Consumer_Price_Inflation
    assert first.Food_Consumer_Price_Inflation == float("inf") and first.Official_Core_Consumer_Price_Inflation == float("-inf")
    assert second.bad_line is None and second.Country is None and second.Continent_Region is None


def test_no_csv_file_is_an_error(spark, tmp_dir):
    write(f"{tmp_dir}/lake/only.txt", ["x"])
    with pytest.raises(FileNotFoundError):
        lake_jobs.csv_glob_scan(spark, f"{tmp_dir}/lake")


def test_budget_boundary_and_failed_load_keeps_table(spark, tmp_dir):
    db = "lake_budget_test"
    at_budget = edge_lake(f"{tmp_dir}/ok", [_bad(i) for i in range(10)])
    loaded = lake_jobs.load_raw_panel(spark, at_budget, db, max_bad=10)
    assert loaded.count() == 13
    over = f"{tmp_dir}/over/lake"
    lines = [_csv_line(r) for r in EDGE_ROWS]
    write(f"{over}/x.csv", [HEADER] + lines + [_bad(i) for i in range(6)])
    write(f"{over}/y.csv", [HEADER] + [_bad(i) for i in range(5)])
    with pytest.raises(lake_jobs.BadRecordBudgetExceeded):
        lake_jobs.load_raw_panel(spark, over, db, max_bad=10)
    assert spark.table(f"{db}.happiness_index").count() == 13
    again = lake_jobs.load_raw_panel(spark, at_budget, db, max_bad=10)
    assert again.count() == 13


def test_stored_files_are_sorted_and_ranges_disjoint(spark, tmp_dir):
    db = "lake_layout_test"
    lines = [_csv_line(r) for r in EDGE_ROWS] * 40
    write(f"{tmp_dir}/lake/big.csv", [HEADER] + lines)
    lake_jobs.load_raw_panel(spark, f"{tmp_dir}/lake", db, max_bad=0, rows_per_file=100)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.happiness_index").where("col_name = 'Location'").first().data_type
    files = sorted(glob.glob(location.replace("file:", "") + "/*.parquet"))
    assert len(files) > 1

    def key(r):
        return (r["Year"] is not None, r["Year"] or 0, r["Country"] is not None, (r["Country"] or "").encode(),
                r["Continent_Region"] is not None, (r["Continent_Region"] or "").encode())

    ranges = []
    for f in files:
        rows = pq.read_table(f).to_pylist()
        if not rows:
            continue
        keys = [key(r) for r in rows]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_reports_and_quarantine(spark, tmp_dir):
    lake = edge_lake(tmp_dir, [_bad(0), _bad(3)])
    write(f"{lake}/empty.csv", [])
    write(f"{lake}/noheader.csv", [_csv_line(EDGE_ROWS[0]), _csv_line(EDGE_ROWS[1])])
    listing = listing_of(spark, lake)
    report = {r.path: r for r in lake_jobs.file_load_report(spark, lake, listing).collect()}
    assert set(report) == {"a.csv", "b.csv", "empty.csv", "noheader.csv"}
    assert (report["b.csv"].data_lines, report["b.csv"].good_rows, report["b.csv"].bad_rows) == (9, 7, 2)
    assert report["empty.csv"].data_lines == 0
    skipped = lake_jobs.skipped_first_lines(spark, lake, listing).collect()
    assert [r.path for r in skipped] == ["noheader.csv"]
    quarantine = lake_jobs.bad_csv_rows(spark, lake, listing, f"{tmp_dir}/quarantine").collect()
    assert sorted(r.line_no for r in quarantine) == [9, 10]
    assert spark.read.parquet(f"{tmp_dir}/quarantine").count() == 2


def test_retention_and_live_load(spark, tmp_dir):
    lake = f"{tmp_dir}/lake"
    lines = [_csv_line(r) for r in EDGE_ROWS]
    write(f"{lake}/young.csv", [HEADER] + lines[:3], AS_OF - timedelta(days=364))
    write(f"{lake}/old.csv", [HEADER] + lines[3:] + [_bad(1)] * 20, AS_OF - timedelta(days=366))
    listing = listing_of(spark, lake)
    flags = {r.path: r.expired for r in lake_jobs.lake_retention(listing, AS_OF).collect()}
    assert flags == {"young.csv": False, "old.csv": True}
    live = lake_jobs.load_live_files(spark, lake, AS_OF, database="lake_live_test")
    assert live.count() == 3
    assert os.path.exists(f"{lake}/old.csv")


def test_landing_copies_bytes(spark, tmp_dir):
    drop = f"{tmp_dir}/drop"
    write(f"{drop}/x.csv", [HEADER, _csv_line(EDGE_ROWS[0])], crlf=True)
    write(f"{drop}/X.CSV", [HEADER])
    write(f"{drop}/copy.csv", [HEADER, _csv_line(EDGE_ROWS[0])], crlf=True)
    write(f"{drop}/marker.done", [])
    for run in range(2):
        manifest = lake_jobs.land_raw_files(spark, drop, f"{tmp_dir}/lake", f"{tmp_dir}/manifest{run}")
        got = {r.file_name: r.length for r in manifest.collect()}
        assert got == {n: os.path.getsize(f"{drop}/{n}") for n in os.listdir(drop)}
    for n in os.listdir(drop):
        assert open(f"{drop}/{n}", "rb").read() == open(f"{tmp_dir}/lake/{n}", "rb").read()


def test_dropped_files_are_listed_by_a_task(spark, tmp_dir):
    names = ["a.csv", "_b", ".c", "sub/d e#%+é.csv"]  # made up; the last one is Hadoop's checksum of another
    for name in [*names, ".a.csv.crc"]:
        path = os.path.join(tmp_dir, "drop", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        open(path, "w").close()
    found = lake_jobs.list_files(spark, f"{tmp_dir}/drop").collect()
    assert sorted(r.file_name for r in found) == sorted(names)
    assert all(r.source.endswith(f"{tmp_dir}/drop/{r.file_name}") for r in found)


def test_duplicate_files_and_upsert(spark, tmp_dir):
    lake = f"{tmp_dir}/lake"
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    revised = list(EDGE_ROWS[0])
    revised[9] = 9.5
    write(f"{lake}/one.csv", [HEADER, _csv_line(EDGE_ROWS[0]), _csv_line(EDGE_ROWS[12])], base)
    write(f"{lake}/two.csv", [HEADER, _csv_line(EDGE_ROWS[0]), _csv_line(EDGE_ROWS[12])], base + timedelta(days=1))
    write(f"{lake}/new.csv", [HEADER, _csv_line(revised)], base + timedelta(days=2))
    write(f"{lake}/empty1.csv", [])
    write(f"{lake}/empty2.csv", [])
    listing = listing_of(spark, lake)
    dups = {r.path: (r.first_object_id, r.n_copies) for r in lake_jobs.duplicate_lake_files(spark, lake, listing).collect()}
    ids = {r.path: r.object_id for r in listing.collect()}
    assert dups == {"one.csv": (ids["one.csv"], 2), "two.csv": (ids["one.csv"], 2)}
    # Hashing every file on executors in chunks finds the same groups.
    chunked = lake_jobs.duplicate_lake_files(spark, lake, listing, whole_file_max_bytes=0).collect()
    assert {r.path: (r.first_object_id, r.n_copies) for r in chunked} == dups
    raw = spark.createDataFrame(EDGE_ROWS + [EDGE_ROWS[0]], read_raw_panel(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").schema)
    merged = lake_jobs.upsert_new_release(spark, raw, lake, listing, "lake_upsert_test")
    aland = merged.where((F.col("Country") == "Aland") & (F.col("Year") == 2015)).collect()
    assert [r.Score for r in aland] == [9.5]
    assert merged.count() == 13
    assert merged.where(F.col("Country").isNull()).count() == 1
    again = lake_jobs.upsert_new_release(spark, spark.table("lake_upsert_test.happiness_index"), lake, listing, "lake_upsert_test")
    assert again.count() == 13


def test_full_refresh_publishes_catalog_view_and_tables(spark, tmp_dir):
    db = "lake_refresh_test"
    lake = edge_lake(tmp_dir, [_bad(0)])
    first = {r.table_name: r.n_rows for r in lake_jobs.full_refresh(spark, lake, db).collect()}
    assert first == {
        "happiness_index": 13, "stg_happiness": 13, "happiness_index_inflation": 13,
        "continent_annual_trends": 8, "country_yoy_changes": 5, "happiness_inflation_analysis": 9,
        "multi_year_averages": 8,
    }
    view = spark.catalog.getTable(f"{db}.stg_happiness")
    assert view.tableType == "VIEW"
    from wellpanel.plans.models import stage

    expected = stage(spark.table(f"{db}.happiness_index"))
    assert spark.table(f"{db}.stg_happiness").exceptAll(expected).count() == 0
    assert expected.exceptAll(spark.table(f"{db}.stg_happiness")).count() == 0
    again = {r.table_name: r.n_rows for r in lake_jobs.full_refresh(spark, lake, db).collect()}
    assert again == first


def test_repeated_drop_and_create(spark):
    from wellpanel.schema import RAW_SCHEMA
    from wellpanel.sources.tables import create_table, drop_table

    db = "ddl_test"
    create_table(spark, db, "happiness_index")
    drop_table(spark, db, "happiness_index")
    drop_table(spark, db, "happiness_index")
    create_table(spark, db, "happiness_index")
    create_table(spark, db, "happiness_index")
    table = spark.table(f"{db}.happiness_index")
    assert table.count() == 0 and [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in RAW_SCHEMA]


def test_large_files_read_in_splits_keep_exact_line_numbers(spark, tmp_dir):
    from wellpanel.sources.lake import read_lake_lines

    lake = edge_lake(tmp_dir, [_bad(i) for i in range(4)])
    body = [_csv_line(r) for r in EDGE_ROWS] * 90 + [_bad(1), ""] + [_csv_line(EDGE_ROWS[2])] * 5
    write(f"{lake}/big.csv", [HEADER] + body, crlf=True)
    write(f"{lake}/empty.csv", [])

    def rows(df):
        return sorted((r.path, r.line_no, r.line, r.raw_line) for r in df.collect() if r.line != "")

    whole = rows(read_lake_lines(spark, lake, whole_file_max_bytes=1 << 40))
    old_split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    try:
        split_df = read_lake_lines(spark, lake, whole_file_max_bytes=0)
        assert split_df.rdd.getNumPartitions() > 5
        assert rows(split_df) == whole
        from wellpanel.sources.lake import data_lines, parse_lines

        parsed = data_lines(parse_lines(split_df))
        assert parsed.where("NOT is_good").count() == 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_split)
        spark.conf.set("spark.sql.files.openCostInBytes", old_cost)
    assert max(r[1] for r in whole if r[0] == "big.csv") == len(body) + 1
