"""What the landed files say about each country and year: one clean panel, every version of it,
yearly snapshots of the country profiles, and what a release changes in them.

All jobs start from the good lines of the lake's .csv files, each with the time at which its
object landed. The first step always keeps one row for each key, or for each key and landing
time, by an aggregation that combines within tasks, so an extract that is landed over and over
costs no more than its first copy.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellpanel.operators import broadcast_if_small, join_null_safe
from wellpanel.plans.lake_jobs import newest_file_rows, parsed_csv_lines, upsert_rows
from wellpanel.plans.model_jobs import DOWNSTREAM_MODELS
from wellpanel.plans.models import enrich, finish_profile, stage, staging_sql
from wellpanel.plans.quality import normalize_text
from wellpanel.schema import RAW_NAMES
from wellpanel.sources.lake import data_lines, with_object_ids
from wellpanel.sources.tables import (
    DEFAULT_DATABASE,
    conform_raw,
    publish_catalog_view,
    publish_folder,
    publish_table,
    publish_view,
    qualified,
    restore_tables,
    staged_table,
    stored,
    swap_tables,
)

FIRST_YEAR, LAST_YEAR = 2015, 2023
MEASURES = [n for n in RAW_NAMES if n not in ("Country", "Year")]
#: A text of nothing but white space.
BLANK = r"(?U)^[\s\x1C-\x1F]*$"


def landed_lines(spark: SparkSession, lake_dir: str, listing: DataFrame) -> DataFrame:
    """The data lines of all .csv files, parsed, with their object's id and landing time."""
    return with_object_ids(data_lines(parsed_csv_lines(spark, lake_dir)), listing)


def newest(rows: DataFrame, *keys: str) -> DataFrame:
    """For each key, when its newest row landed and that row: the one of the latest object, then of
    the larger object id, then the larger line number."""
    rank = F.struct("listed_at", "object_id", "line_no", F.struct(*RAW_NAMES).alias("row"))
    return rows.groupBy(*keys).agg(F.max(rank).alias("newest"))


@F.pandas_udf(T.StringType())
def compose_text(values: pd.Series) -> pd.Series:
    """Unicode NFC form without surrounding white space."""
    return values.str.normalize("NFC").str.strip()


def clean_country_panel(
    spark: SparkSession,
    lake_dir: str,
    listing: DataFrame,
    quarantine_dir: str,
    database: str = DEFAULT_DATABASE,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """One row for each country and year, the newest, stored as table clean_country_panel.

    Country and region names are the same if they are so in composed form, without outer white
    space and in lower case. Each shows its most frequent composed spelling in the rows taken,
    or the smallest of equally frequent ones; blank names are NULL. Bad lines, and rows without a
    country or with a year that is missing or outside the span, go to ``quarantine_dir`` with their
    file, line number and reason. Both outputs replace earlier ones only when they are complete.
    """
    no_country = F.col("Country").isNull() | F.col("Country").rlike(BLANK)
    reason = (
        F.when(~F.col("is_good"), "malformed line")
        .when(no_country, "no country")
        .when(F.col("Year").isNull(), "no year")
        .when(~F.col("Year").between(first_year, last_year), f"year outside {first_year} to {last_year}")
    )
    lines = stored(landed_lines(spark, lake_dir, listing).select("object_id", "listed_at", "path", "line_no", "line", *RAW_NAMES, reason.alias("reason")))
    # Python sees one row for each spelling and year; the newest of them is the newest of all.
    spelled = newest(lines.where("reason IS NULL"), "Country", "Year")
    country = normalize_text(F.col("Country"))
    taken = spelled.groupBy(country.alias("country_key"), "Year").agg(F.max("newest").alias("newest")).select("newest.row.*")
    names = {"Country": "country", "Continent_Region": "region"}
    taken = stored(taken.select("*", *(f(F.col(n)).alias(f"{a}_{b}") for n, a in names.items() for f, b in ((compose_text, "name"), (normalize_text, "key")))))
    for name, short in names.items():
        taken = join_null_safe(taken, _usual_spellings(taken, short), [f"{short}_key"], "left").withColumn(name, F.col(f"{short}_usual"))
    publish_folder(lines.where("reason IS NOT NULL").select("object_id", "path", "line_no", "line", "reason"), quarantine_dir)
    return publish_table(conform_raw(taken), database, "clean_country_panel")


def _usual_spellings(rows: DataFrame, short: str) -> DataFrame:
    """The most frequent name for each key, which is NULL for blank names."""
    key, name = f"{short}_key", f"{short}_name"
    counts = rows.where(F.col(key) != "").groupBy(key, name).agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy(key).agg(F.min(F.struct(-F.col("n"), name)).alias("first"))
    return broadcast_if_small(stored(usual.select(key, F.col(f"first.{name}").alias(f"{short}_usual"))))


def panel_version_history(spark: SparkSession, lake_dir: str, listing: DataFrame) -> DataFrame:
    """Every version of each (Country, Year) that landed, with valid_from and valid_to.

    Of the rows that landed for a key at the same time, the one of the larger object id and line
    number is its version. A version equal to the one before it is none; the newest one has no
    valid_to. The panel as of a moment is where("valid_from <= moment AND (valid_to IS NULL OR
    valid_to > moment)"). The result depends on the files alone, not on their order.
    """
    rows = landed_lines(spark, lake_dir, listing).where("is_good AND Country IS NOT NULL AND Year IS NOT NULL")
    # A key has at most one row here for each landing time, however often it was repeated.
    landed = newest(rows, "Country", "Year", "listed_at").select("listed_at", "newest.row.*")
    by_time = Window.partitionBy("Country", "Year").orderBy("listed_at")
    values = F.struct(*MEASURES)
    changed = landed.withColumn("_before", F.lag(values).over(by_time)).where(~values.eqNullSafe(F.col("_before")))
    return changed.select(*RAW_NAMES, F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(by_time).alias("valid_to"))


def landing_year(time: Column) -> Column:
    """The calendar year in UTC."""
    return F.year(F.to_utc_timestamp(time, F.current_timezone())).cast("long")


def country_profile_history(
    spark: SparkSession,
    raw: DataFrame,
    lake_dir: str,
    listing: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = "country_profile_history",
) -> DataFrame:
    """The country profiles at the end of every year in which .csv objects landed, as a table.

    Snapshots of years before the newest one that the table holds stay as they are. The newest
    one is made anew, since more files may have landed in its year, and later ones are added.
    """
    objects = listing.where(F.col("path").endswith(".csv"))
    years = sorted(r[0] for r in objects.select(landing_year(F.col("modified_at"))).distinct().collect())
    known = None
    if spark.catalog.tableExists(f"{database}.{table}"):
        known = spark.table(qualified(database, table))
        last = known.agg(F.max("snapshot_year")).first()[0] or years[0]
        years, known = [y for y in years if y >= last], known.where(F.col("snapshot_year") < last)
    snapshots = profile_snapshots(raw, landed_lines(spark, lake_dir, listing), years)
    return publish_table(known.unionByName(snapshots) if known else snapshots, database, table)


def profile_snapshots(raw: DataFrame, lines: DataFrame, years: list[int]) -> DataFrame:
    """The country profiles at the end of each of the years, in which the lines landed.

    At a year's end, the rows of a (Country, Year) are those of the newest line landed by then or,
    before any landed, those of raw. Every row therefore counts from one year until another. Rows
    are added up by these spans first, so that no snapshot has to read them again.
    """
    dated = lines.where("is_good AND Country IS NOT NULL AND Year IS NOT NULL").withColumn("since", landing_year(F.col("listed_at")))
    landed = stored(newest(dated, "Country", "Year", "since").select("since", "newest.row.*"))
    until = F.lead("since").over(Window.partitionBy("Country", "Year").orderBy("since"))
    span = ("since", "until")
    new = _sums(enrich(stage(landed.withColumn("until", until), span), also=span), "Country", "Continent", *span)

    first = landed.groupBy("Country", "Year").agg(F.min("since").alias("until"))
    old = _sums(enrich(stage(raw)), "Country", "Continent", "Year")
    old = join_null_safe(old, first, ["Country", "Year"], "left").drop("Year").withColumn("since", F.lit(None).cast("long"))
    valid = lambda y: F.coalesce(y >= F.col("since"), F.lit(True)) & F.coalesce(y < F.col("until"), F.lit(True))
    # All spans of a profile lie in one task, so that its snapshots need no further shuffle.
    spans = new.unionByName(old).repartition("Country", "Continent")
    each = spans.withColumn("snapshot_year", F.explode(F.filter(F.array(*map(F.lit, years)).cast("array<bigint>"), valid)))
    keys = ["snapshot_year", "Country", "Continent"]
    means = [F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name) for name in AVERAGED]
    return finish_profile(each.groupBy(*keys).agg(*means, F.max("max_inflation").alias("max_inflation"), F.min("min_inflation").alias("min_inflation")), keys)


#: The means of a profile and what they are taken of.
AVERAGED = {
    "avg_happiness_score": "Score",
    "avg_inflation": "Avg_inflation",
    "avg_nominal_gdp": "GDP_per_capita",
    "avg_real_gdp": "Real_GDP_per_capita",
    "avg_social_support": "Social_support",
    "avg_life_expectancy": "Healthy_life_expectancy",
}


def _sums(enriched: DataFrame, *keys: str) -> DataFrame:
    """What profiles can be put together from."""
    parts = [f(source).alias(f"{name}_{short}") for name, source in AVERAGED.items() for f, short in ((F.sum, "sum"), (F.count, "n"))]
    return enriched.groupBy(*keys).agg(*parts, F.max("Avg_inflation").alias("max_inflation"), F.min("Avg_inflation").alias("min_inflation"))


# What a change report compares.
COMPARED = ["avg_happiness_score", "avg_inflation", "avg_real_gdp", "inflation_category", "happiness_category"]


def publish_release(spark: SparkSession, lake_dir: str, listing: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Merge the lake's .csv files into the stored raw table, bring all models up to date, and
    report the country profiles that this added, removed or changed.

    The merged table and all models are written beside the stored ones before any of these is
    replaced, so a run that fails changes nothing. One that is stopped while it replaces them can
    be started again and ends with the same tables, since merging the same files twice does.
    """
    models = dict([("happiness_index_inflation", lambda raw: enrich(stage(raw))), *DOWNSTREAM_MODELS])
    restore_tables(spark, database, ["happiness_index", *models])
    read = lambda name: spark.table(qualified(database, name))
    merged = upsert_rows(read("happiness_index"), newest_file_rows(parsed_csv_lines(spark, lake_dir), listing))
    staged = {"happiness_index": staged_table(merged, database, "happiness_index")}
    source = "happiness_index"
    for name, build in models.items():
        staged[name] = staged_table(build(read(staged[source])), database, name)
        source = "happiness_index_inflation"
    changes = stored(profile_changes(read("multi_year_averages"), read(staged["multi_year_averages"])))
    swap_tables(spark, database, staged)
    publish_view(stage(read("happiness_index")), "stg_happiness")
    publish_catalog_view(spark, database, "stg_happiness", staging_sql(qualified(database, "happiness_index")))
    return changes


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Country profiles that are only in new (added), only in old (removed) or differ (changed),
    with their values before and after. Means differ by more than 1e-9, or if one is missing."""
    sides = [side.select("Country", "Continent", *(F.struct(*COMPARED).alias(n) if n == name else F.lit(None).alias(n) for n in ("old", "new"))) for name, side in (("old", old), ("new", new))]
    both = sides[0].unionByName(sides[1]).groupBy("Country", "Continent").agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    differ = [
        ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) & (F.coalesce(F.abs(F.col(f"old.{c}") - F.col(f"new.{c}")) > 1e-9, F.lit(True)) if c.startswith("avg") else F.lit(True))
        for c in COMPARED
    ]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(reduce(or_, differ), "changed")
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in COMPARED for side in ("old", "new")]
    return both.select("Country", "Continent", change.alias("change"), *values).where("change IS NOT NULL")
