"""Quality rules for documents, backed by the record of their hosts.

Every document is measured by simple rules. How often a rule fails on a host says how far the
host's other documents can be trusted: a document stays if it passes the base rules itself and
no rule fails on most of its host. A small host says little, so its failure rates are shrunk
towards the usual rate by a beta prior fitted to all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wellpanel.llm.columns import SPACES, any_of, broadcast_if_bounded, checkpointed, computed_once, packed, split_words, unpacked
from wellpanel.sources.tables import stored

#: Words count as repeated if they stand in a window of so many words (a power of 2) that occurs twice.
WINDOW = 8
#: The prior counts for at least ten documents, so that one or two never condemn a host; for a hundred
#: where hosts can't be compared, and for a million where they differ by chance alone.
LEAST_WEIGHT, UNKNOWN_WEIGHT, MOST_WEIGHT = 10.0, 100.0, 1e6
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The rules, by what makes a document fail. Documents that fail a base rule always go.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "20 * n_dup_lines > n_words",
}


def with_quality_verdicts(df: DataFrame, text: str = "text", host: str = "source", max_host_rate: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """df with five measures of each text and the verdicts base_failed and kept.

    Measures: n_words, word_chars (code points in words), n_symbols (characters of #*$%&|<>),
    n_dup_lines (lines with a word, equal to an earlier line), n_repeat_words (words in 8-word
    windows that occur twice or more). kept is false if base_failed, or if a rule's shrunk failure
    rate on the document's host is above max_host_rate. A NULL or empty text has no words and
    fails; documents without a host share one; repeated rows count each; columns of df named as a
    result are replaced; an empty table gives an empty table. keep names the columns of df to
    return (all by default); the measured rows are stored once, so leave out what isn't needed.
    """
    given = packed(df, keep, text=df[text], host=df[host].cast("string"))
    measured = stored(measure(given).drop("text"))
    bad = checkpointed(rejected_hosts(measured, max_host_rate))
    judged = measured.join(broadcast_if_bounded(bad), F.col("host").eqNullSafe(F.col("bad_host")), "left")
    judged = judged.withColumn("base_failed", F.expr(" OR ".join(BASE_RULES.values())))
    judged = judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected").isNull())
    return unpacked(judged, *MEASURES, "base_failed", "kept")


def rejected_hosts(measured: DataFrame, max_rate: float) -> DataFrame:
    """The hosts on which some rule fails more often than max_rate, as (bad_host, rejected).

    A host's n documents with f failures count as (f + a) / (n + a + b), where a and b are the
    parameters of a beta distribution of the hosts' true rates.
    """
    rates = [F.avg(F.expr(rule).cast("double")).alias(name) for name, rule in HOST_RULES.items()]
    hosts = checkpointed(measured.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *rates))
    n = F.col("n").cast("double")
    sums = [F.sum(n * F.col(name) ** power).alias(f"{name}_{power}") for name in HOST_RULES for power in (1, 2)]
    totals = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("n_2"), *sums).first()
    return hosts.where(F.greatest(*(_shrunk(name, totals) for name in HOST_RULES)) > max_rate).select(
        F.col("host").alias("bad_host"), F.lit(True).alias("rejected")
    )


def _shrunk(rule: str, totals: Row) -> Column:
    """A host's rate, drawn towards that of all documents by as many of them as prior_weight tells."""
    mean = totals[f"{rule}_1"] / totals["n"] if totals["n"] else 0.0
    weight = prior_weight(totals["hosts"], totals["n"] or 0, totals["n_2"] or 0, totals[f"{rule}_1"] or 0, totals[f"{rule}_2"] or 0)
    return (F.col(rule) * F.col("n") + mean * weight) / (F.col("n") + weight)


def prior_weight(hosts: int, n: float, n_2: float, failed: float, failed_2: float) -> float:
    """How many documents the prior counts for: a + b of the beta distribution.

    Given are the sums over hosts of their documents n, of n squared, of n times the failure rate
    and of n times its square. Rates of hosts differ by chance too, by as much as documents of one
    host do. Only what they differ beyond that tells how unlike hosts are.
    """
    if hosts < 2 or n <= hosts:
        return UNKNOWN_WEIGHT
    between = (failed_2 - failed**2 / n) / (hosts - 1)
    within = (failed - failed_2) / (n - hosts)
    size = (n - n_2 / n) / (hosts - 1)
    return max(size * within / (between - within), LEAST_WEIGHT) if between > within else MOST_WEIGHT


def measure(df: DataFrame) -> DataFrame:
    """df with the measures of its column text."""
    words = split_words(F.col("text"), SPACES)
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(any_of(SPACES, negated=True)))
    df = computed_once(
        df,
        words=F.transform(words, lambda w: F.xxhash64(w)),
        lines=F.coalesce(lines, F.array().cast("array<string>")),
        word_chars=F.coalesce(F.length(F.regexp_replace("text", any_of(SPACES) + "+", "")), F.lit(0)).cast("long"),
        n_symbols=F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long"),
    )
    df = df.withColumn("n_words", F.size("words").cast("long"))
    df = df.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    return _with_repeats(df).drop("lines")


def _doubled(half: Column, step: int) -> Column:
    both = F.transform(half, lambda h, i: F.xxhash64(h, F.get(half, i + step)))
    return F.slice(both, 1, F.greatest(F.size(half) - step, F.lit(0)))


def _with_repeats(df: DataFrame) -> DataFrame:
    """df with n_repeat_words, from the hashes of the words in order."""
    df, step = df.withColumnRenamed("words", "windows"), 1
    while step < WINDOW:  # hashes of 2, 4 and then 8 words, each from two of half as many
        df = computed_once(df.withColumnRenamed("windows", "half"), windows=_doubled(F.col("half"), step)).drop("half")
        step *= 2
    # Most texts repeat nothing; only the others have their windows sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = computed_once(df, placed=F.when(repeats, placed))
    same = lambda x, i, step: F.coalesce(F.get("placed", i + step)["h"] == x["h"], F.lit(False))
    twice = F.filter("placed", lambda x, i: same(x, i, 1) | ((i > 0) & same(x, i, -1)))
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i + WINDOW - a["end"])).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"].cast("long"),
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("windows", "placed")
