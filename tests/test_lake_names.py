"""Lake files with unusual names and lines, read whole and in splits. All rows are made up."""

import os

import pytest

from wellpanel.plans import lake_jobs
from wellpanel.sources.lake import parse_lines, read_lake_lines

ROW = "Aland,2020,1,1,1,1,1,1,North,5.5,1,1,1,1,1,1"


@pytest.mark.parametrize("whole_file_max_bytes", [0, 1 << 26])
def test_names_and_lines_lose_nothing(spark, tmp_dir, whole_file_max_bytes):
    lake = os.path.join(tmp_dir, "lake root+1")
    os.makedirs(lake)
    lines = [b"header", ROW.encode(), b"," * 30_000, b'"' + b'x""' * 20_000 + b'",' + ROW.encode().split(b",", 1)[1], b"A\xff" + ROW.encode()[5:]]
    names = ["plain.csv", "with space.csv", "a b%20#é+c.csv"]
    for name in names:
        with open(os.path.join(lake, name), "wb") as file:
            file.write(b"\n".join(lines) + b"\n")
    found = parse_lines(read_lake_lines(spark, lake, whole_file_max_bytes=whole_file_max_bytes)).where("NOT is_blank").collect()
    assert {r.path for r in found} == set(names)
    good = sorted((r.path, r.line_no) for r in found if r.is_good)
    assert good == sorted((n, i) for n in names for i in (2, 4, 5))


HIDDEN = ["_under.csv", ".dot.csv", "inner/_under.csv", "_old/x.csv", "a/b/c/d/e/f/g/.deep/h/y.csv", "_part=1.csv"]


def hidden_lake(tmp_dir: str) -> str:
    for path in ("plain.csv", "_notes.txt", *HIDDEN):
        os.makedirs(os.path.dirname(f"{tmp_dir}/lake/{path}"), exist_ok=True)
        with open(f"{tmp_dir}/lake/{path}", "w") as file:
            file.write(f"header\r\n{ROW}\n\n{ROW}")
    return f"{tmp_dir}/lake"


def test_files_with_hidden_names_are_read(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr("wellpanel.sources.lake.READ_BYTES", 16)
    lake = hidden_lake(tmp_dir)
    found = parse_lines(read_lake_lines(spark, lake)).where("is_good").collect()
    assert sorted((r.path, r.line_no) for r in found) == sorted((n, i) for n in ("plain.csv", *HIDDEN) for i in (2, 4))
    listing = spark.createDataFrame([(i, n) for i, n in enumerate(("_notes.txt", "plain.csv", *HIDDEN))], "object_id long, path string")
    copies = lake_jobs.duplicate_lake_files(spark, lake, listing.selectExpr("*", "timestamp '2024-01-01' AS modified_at"))
    assert {(r.first_object_id, r.n_copies) for r in copies.collect()} == {(0, 8)} and copies.count() == 8


def test_late_uploads_skip_digits_that_are_no_date(spark):
    rows = [(1, "x_20231399_1.csv", "2024-01-01 00:00:00"), (2, "x_20230101_1.csv", "2024-01-01 00:00:00"), (3, "plain.csv", "2024-01-01 00:00:00")]
    listing = spark.createDataFrame(rows, "object_id long, path string, modified_at string").selectExpr("object_id", "path", "CAST(modified_at AS timestamp) AS modified_at")
    assert [(r.object_id, r.lag_days) for r in lake_jobs.late_uploads(listing).collect()] == [(2, 365)]
