"""The derived tables computed row by row in plain Python, to check the Spark models against."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

INFLATION = [f"{kind}_Price_Inflation" for kind in ("Energy_Consumer", "Food_Consumer", "Headline_Consumer", "Official_Core_Consumer", "Producer")]
ENRICHED = {
    "Country": pa.string(), "Year": pa.int64(), "Score": pa.float64(), "Avg_inflation": pa.float64(), "Real_GDP_per_capita": pa.float64(),
    "GDP_per_capita": pa.float64(), "Social_support": pa.float64(), "Healthy_life_expectancy": pa.float64(), "Freedom": pa.float64(),
    "Generosity": pa.float64(), "Corruption_perception": pa.float64(), "Continent": pa.string(),
}


def mean(values: list) -> float | None:
    """Added in the given order: means of a row can lie on the bound of a band, where it matters."""
    present, total = [v for v in values if v is not None], 0.0
    for value in present:
        total += value
    return total / len(present) if present else None


def ratio(a: float | None, b: float | None) -> float | None:
    return None if a is None or b is None or b == 0 else a / b


def extreme(values: list, largest: bool) -> float | None:
    """NaN counts as larger than every number."""
    present = [v for v in values if v is not None]
    key = lambda v: (math.isnan(v), v if v == v else 0.0)
    return (max if largest else min)(present, key=key, default=None)


def band(value: float | None, bands: list[tuple[float, str]], otherwise: str) -> str:
    return next((label for above, label in bands if value is not None and value > above), otherwise)


def enriched_rows(source_dir: str) -> list[tuple]:
    rows = []
    for r in pq.read_table(f"{source_dir}/happiness_index.parquet").to_pylist():
        gdp, deflator = r["GDP_per_Capita"], r["GDP_Deflator_Index_Growth_Rate"]
        real = None if gdp is None or deflator is None else gdp / ((100 + deflator) / 100)
        factors = ("Social_Support", "Healthy_Life_Expectancy_at_Birth", "Freedom_to_Make_Life_Choices", "Generosity", "Perceptions_of_Corruption")
        rows.append((r["Country"], r["Year"], r["Score"], mean([r[c] for c in INFLATION]), real, gdp, *(r[f] for f in factors), r["Continent_Region"]))
    return rows


def enriched_table(source_dir: str) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(zip(*enriched_rows(source_dir)), ENRICHED.values())], names=[*ENRICHED])


def ratio_rows(source_dir: str) -> list[tuple]:
    return [
        (country, year, score, ratio(score, inflation), ratio(score, gdp), gdp, real, support, life, inflation)
        for country, year, score, inflation, real, gdp, support, life, *_ in enriched_rows(source_dir)
        if None not in (score, gdp, inflation)
    ]


def trend_rows(source_dir: str) -> list[tuple]:
    groups = defaultdict(list)
    for r in enriched_rows(source_dir):
        groups[r[-1], r[1]].append(r)
    return [(*key, *(mean([r[i] for r in rows]) for i in (2, 5, 3))) for key, rows in groups.items()]


def profile_rows(source_dir: str) -> list[tuple]:
    groups = defaultdict(list)
    for r in enriched_rows(source_dir):
        groups[r[0], r[-1]].append(r)
    found = []
    for key, rows in groups.items():
        _, _, scores, inflation, real, gdp, support, life, *_ = map(list, zip(*rows))
        score, price, nominal, deflated = map(mean, (scores, inflation, gdp, real))
        gap = None if nominal is None or deflated is None else deflated - nominal
        labels = (
            band(price, [(10, "High Inflation"), (5, "Moderate Inflation"), (0, "Low Inflation")], "Deflationary"),
            band(score, [(7, "Very Happy"), (6, "Happy"), (5, "Neutral")], "Unhappy"),
        )
        found.append((*key, score, price, extreme(inflation, True), extreme(inflation, False), nominal, deflated, gap, mean(support), mean(life), ratio(score, price), ratio(deflated, nominal), *labels))
    return found
