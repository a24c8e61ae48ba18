"""A monthly price index for flats of unchanged quality.

Mean prices also move when larger, newer or better placed flats are sold. Here
one least-squares fit explains the logarithm of every price by a month effect
and by the flat's quality; the month effects alone make the index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.pricing import CATEGORICAL, training_rows_load
from tessera.session import materialize

MONTH = ["transaction_year", "transaction_month"]
# The columns that make up each group of effects.
EFFECTS = {"month": MONTH, **{c: [c] for c in CATEGORICAL}}
MEASURES = {
    "area": "ln(floor_area_sqm)",
    "storey": "storey_avg",
    "lease": "remaining_lease_months",
    "log_price": "ln(resale_price)",
}
# The fit solves for one unknown per month, town, flat type and flat model. Their number
# follows from the categories, not from the sales; above this bound the job fails.
MAX_UNKNOWNS = 5_000
# Directions with less than this share of the largest eigenvalue count as undetermined.
SINGULAR = 1e-12


def effect_sums(rows: DataFrame) -> DataFrame:
    """Every sum that the least-squares fit needs: one row per pair of categories and per category.

    The rows first shrink to one row per occurring combination of categories.
    ``grouping`` tells which of the category columns a row is for. The measures
    are centred on their means, so that no digits are lost in the sums of squares.
    """
    means = rows.agg(*[F.avg(F.expr(value)).alias(name) for name, value in MEASURES.items()]).first()
    centred = rows.select(
        *MONTH, *CATEGORICAL, *[(F.expr(value) - F.lit(means[name] or 0.0)).alias(name) for name, value in MEASURES.items()]
    )
    products = [(a, b) for i, a in enumerate(MEASURES) for b in list(MEASURES)[i:]]
    cells = centred.groupBy(*MONTH, *CATEGORICAL).agg(
        F.count(F.lit(1)).alias("sales"),
        *[F.sum(name).alias(name) for name in MEASURES],
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in products],
    )
    sets = [[]] + list(EFFECTS.values()) + [a + b for a, b in combinations(EFFECTS.values(), 2)]
    sums = ["sales", *MEASURES, *[f"{a}_{b}" for a, b in products]]
    return cells.groupingSets([[F.col(c) for c in columns] for columns in sets], *MONTH, *CATEGORICAL).agg(
        F.grouping_id().alias("grouping"), *[F.sum(name).alias(name) for name in sums]
    )


def solve_month_effects(sums: list) -> dict[tuple[int, int], float | None]:
    """Each month's effect less that of the earliest month; None where the sales don't determine it."""
    columns = MONTH + CATEGORICAL
    places = {}  # (effect, value) -> its unknown
    pairs = []
    for row in sums:
        named = [c for i, c in enumerate(columns) if not row["grouping"] >> (len(columns) - 1 - i) & 1]
        keys = [(e, tuple(row[c] for c in cols)) for e, cols in EFFECTS.items() if cols[0] in named]
        if len(keys) == 1:
            places.setdefault(keys[0], len(places))
        pairs.append((keys, row))
    measures = [name for name in MEASURES if name != "log_price"]
    first, size = len(places), len(places) + len(measures)
    if size > MAX_UNKNOWNS:
        raise ValueError(f"{size} months and categories are more than the {MAX_UNKNOWNS} that one fit can hold")

    gram, target = np.zeros((size, size)), np.zeros(size)
    for keys, row in pairs:
        if len(keys) == 2:
            a, b = (places[key] for key in keys)
            gram[a, b] = gram[b, a] = row["sales"]
        elif len(keys) == 1:
            a = places[keys[0]]
            gram[a, a], target[a] = row["sales"], row["log_price"]
            for i, name in enumerate(measures, first):
                gram[a, i] = gram[i, a] = row[name]
        else:
            for i, a in enumerate(measures):
                target[first + i] = row[f"{a}_log_price"] or 0.0
                for j, b in enumerate(measures[i:], i):
                    gram[first + i, first + j] = gram[first + j, first + i] = row[f"{a}_{b}"] or 0.0

    # Unit diagonal, so that the bound for singular directions means the same for all unknowns.
    # A measure that hardly varies has no effect to estimate.
    diagonal = np.diag(gram).copy()
    scale = np.where(diagonal > 1e-18 * max(diagonal.max(initial=0.0), 1.0), 1 / np.sqrt(np.maximum(diagonal, 1e-300)), 0.0)
    values, vectors = np.linalg.eigh(gram * np.outer(scale, scale))
    sound = values > SINGULAR * values.max(initial=0.0)
    inside = vectors[:, sound]
    solution = scale * (inside @ ((inside.T @ (scale * target)) / values[sound]))

    months = sorted(value for effect, value in places if effect == "month")
    effects = {}
    for month in months:
        contrast = np.zeros(size)
        contrast[places["month", month]] += 1
        contrast[places["month", months[0]]] -= 1
        # The contrast is determined if the sales leave no freedom along it.
        scaled = scale * contrast
        free = np.linalg.norm(vectors[:, ~sound].T @ scaled)
        determined = free <= 1e-6 * np.linalg.norm(scaled)
        effects[month] = float(contrast @ solution) if determined else None
    return effects


def price_index(rows: DataFrame) -> DataFrame:
    """Sales and quality-adjusted price index of each month; the earliest month has 100.

    ``rows`` are model input rows; those without a price or floor area above 0
    are left out. One unpenalised least-squares fit sets the logarithm of the
    price to a month, town, flat type and flat model effect plus multiples of
    the logarithm of the area, the storey and the remaining lease. A month whose
    sales share too little with the others to be compared has a NULL index.

    Spark sums over the rows; only the sums per category and pair of categories
    reach the driver, which solves for the effects.
    """
    spark = rows.sparkSession
    sums = effect_sums(rows.where((F.col("resale_price") > 0) & (F.col("floor_area_sqm") > 0))).collect()
    effects = solve_month_effects(sums)
    only_month = (1 << len(CATEGORICAL)) - 1
    sales = {(row.transaction_year, row.transaction_month): row.sales for row in sums if row.grouping == only_month}
    index = [
        (int(year), int(month), sales[year, month], None if effect is None else 100 * float(np.exp(effect)))
        for (year, month), effect in effects.items()
    ]
    return spark.createDataFrame(index, "transaction_year int, transaction_month int, sales bigint, price_index double")


def constant_quality_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly resale price index for flats of unchanged quality."""
    return price_index(materialize(training_rows_load(spark, tables_dir), "index-rows"))
