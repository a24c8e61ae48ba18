"""Star-schema normalisation: dense-keyed dimensions and a fact table.

Dimensions hold the distinct member combinations among the sales, NULL being
a value like any other. The fact replaces each sale's members by their ids
through NULL-safe equi-joins on all member columns (joining on fewer columns
would multiply sales). Join strategy is left to adaptive execution: a
dimension whose measured size is under the broadcast threshold is broadcast,
a larger one is joined by shuffle with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.operators.joins import null_safe_join
from tessera.operators.numbering import DEFAULT_BUCKETS, dense_ids
from tessera.session import materialize
from tessera.sources.schemas import SALE_COLUMNS, SALE_FIELDS

# Dimension name -> (id column, member columns).
DIMENSIONS = {
    "location": ("location_id", ["town", "street_name", "block"]),
    "flat": ("flat_id", ["flat_type", "flat_model", "storey_range", "floor_area_sqm"]),
    "lease": ("lease_id", ["lease_commence_date", "remaining_lease"]),
    "time": ("time_id", ["month"]),
}
FACT_COLUMNS = ["transaction_id", "time_id", "location_id", "flat_id", "lease_id", "resale_price"]


def time_attributes(month: str = "month") -> list:
    """year, month_num and quarter of a sale month (all NULL if it does not parse)."""
    num = P.month_number(month)
    return [
        P.month_year(month).alias("year"),
        num.alias("month_num"),
        P.quarter_of(num).alias("quarter"),
    ]


def dimension_members(sales: DataFrame, name: str) -> DataFrame:
    """Distinct member combinations of one dimension, without ids."""
    _, cols = DIMENSIONS[name]
    return sales.select(*cols).distinct()


def finish_dimension(numbered: DataFrame, name: str) -> DataFrame:
    """Order a numbered dimension's columns, adding time attributes to the time dimension."""
    id_col, cols = DIMENSIONS[name]
    extra = time_attributes() if name == "time" else []
    return numbered.select(id_col, *cols, *extra)


def build_dimension(sales: DataFrame, name: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One dimension table with ids dense from 1."""
    id_col, cols = DIMENSIONS[name]
    return finish_dimension(dense_ids(dimension_members(sales, name), id_col, cols, buckets), name)


def number_sales(sales: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct sales with ``transaction_id`` dense from 1 (reproducible)."""
    return dense_ids(sales.select(*SALE_COLUMNS), "transaction_id", SALE_COLUMNS, buckets).select(
        "transaction_id", *SALE_COLUMNS
    )


# Dimensions of at most so many members (some 60 MB) are broadcast once their size is known.
BROADCAST_MEMBERS = 500_000


def attach_ids(sales: DataFrame, dims: dict[str, DataFrame], sizes: dict[str, int] | None = None) -> DataFrame:
    """Replace members by dimension ids (NULL-safe on every member column).

    ``sizes`` are the dimensions' row counts, if known. The location, which has
    most members, comes last: when it is too large to broadcast, the sales are
    shuffled for it with short ids in place of all other texts.
    """
    fact = sales
    for name in ["time", "lease", "flat", "location"]:
        id_col, cols = DIMENSIONS[name]
        members = dims[name].select(id_col, *cols)
        if sizes and sizes[name] <= BROADCAST_MEMBERS:
            members = F.broadcast(members)
        fact = null_safe_join(fact, members, cols, "left")
    return fact.select(*[c for c in FACT_COLUMNS if c in fact.columns])


def months_apart(sizes: dict[str, int], buckets: int = DEFAULT_BUCKETS) -> bool:
    """Whether the sale months are few enough to number the sales month by month."""
    return sizes["time"] <= buckets


def build_fact(
    sales: DataFrame, dims: dict[str, DataFrame], buckets: int = DEFAULT_BUCKETS, sizes: dict[str, int] | None = None
) -> DataFrame:
    """The fact of distinct sales with ``transaction_id`` dense from 1 (reproducible).

    Member ids and price tell sales apart as well as their texts do, so only these
    short rows are shuffled and sorted for the numbering. With ``months_apart``, ids
    rise with ``time_id``, and each task has a range of the sale months.
    """
    along = ("time_id", sizes["time"]) if sizes and months_apart(sizes, buckets) else None
    numbered = dense_ids(attach_ids(sales, dims, sizes), "transaction_id", FACT_COLUMNS[1:], buckets, along=along)
    return numbered.select(*FACT_COLUMNS)


def build_star(sales: DataFrame, buckets: int = DEFAULT_BUCKETS) -> dict[str, DataFrame]:
    """The five star tables from distinct sales: resale, location, flat, lease, time."""
    dims = {name: build_dimension(sales, name, buckets) for name in DIMENSIONS}
    return {"resale": build_fact(sales, dims, buckets), **dims}


def sales_from_star(star: dict[str, DataFrame], keep_id: bool = False) -> DataFrame:
    """Join the fact back to its dimensions by id, giving one row per sale."""
    joined = star["resale"]
    for name, (id_col, cols) in DIMENSIONS.items():
        joined = joined.join(star[name].select(id_col, *cols), id_col)
    cols = (["transaction_id"] if keep_id else []) + SALE_COLUMNS
    return joined.select(*cols)


# Sales are compared in so many parts, whose sums are small enough to shuffle from every task.
CHECK_PARTS = 1 << 16


def sale_hash(seed: int) -> Column:
    """A hash of a whole sale that is the same for sales that grouping takes for equal."""
    # Hashes skip NULLs, so their places are hashed too; adding 0.0 makes -0.0 hash like 0.0.
    values = [F.col(f.name) + F.lit(0.0) if f.dataType.typeName() == "double" else F.col(f.name) for f in SALE_FIELDS]
    return F.xxhash64(F.lit(seed), *values, *[F.col(c).isNull() for c in SALE_COLUMNS])


def sale_part() -> Column:
    """The part in which a sale is compared."""
    return sale_hash(1).bitwiseAND(F.lit(CHECK_PARTS - 1))


def compare_parts(both: DataFrame) -> DataFrame:
    """For each part of the sales of both sides: its original sales, and whether the rebuilt ones are the same.

    A part is alike if both sides have as many sales and all their 128-bit hashes
    cancel out. Copies among the rebuilt sales are noticed by the numbers, since
    the original ones are distinct.
    """
    hashed = both.select("_side", sale_part().alias("_part"), sale_hash(1).alias("_first"), sale_hash(2).alias("_second"))
    return hashed.groupBy("_part").agg(
        F.count_if(F.col("_side") == 0).alias("_sales"),
        (
            (F.count_if(F.col("_side") == 0) == F.count_if(F.col("_side") == 1))
            & (F.bit_xor("_first") == 0)
            & (F.bit_xor("_second") == 0)
        ).alias("_alike"),
    )


def round_trip_check(sales: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Compare the star joined back together with the distinct sales.

    Both sides are tagged, unioned and first compared part by part through
    hashes, which shuffles a few numbers instead of all sales. Only parts that
    differ are grouped on the full row, where NULL members compare equal.
    """
    rebuilt = sales_from_star(star).withColumn("_side", F.lit(1))
    both = sales.select(*SALE_COLUMNS).withColumn("_side", F.lit(0)).unionByName(rebuilt)
    parts = materialize(compare_parts(both), "compared-parts")
    alike = parts.where("_alike").agg(F.coalesce(F.sum("_sales"), F.lit(0))).first()[0]
    differing = parts.where("NOT _alike").select("_part")
    if differing.isEmpty():
        suspects = both.limit(0)
    else:
        suspects = both.withColumn("_part", sale_part()).join(F.broadcast(differing), "_part", "left_semi")
    per_row = suspects.groupBy(*SALE_COLUMNS).agg(
        F.count_if(F.col("_side") == 0).alias("_s"), F.count_if(F.col("_side") == 1).alias("_r")
    )
    in_both = F.coalesce(F.sum(F.when((F.col("_s") > 0) & (F.col("_r") > 0), 1)), F.lit(0))
    totals = per_row.agg(
        (F.coalesce(F.sum("_s"), F.lit(0)) + F.lit(alike)).cast("long").alias("distinct_sales"),
        (in_both + F.lit(alike)).cast("long").alias("matched"),
        F.coalesce(F.sum(F.when((F.col("_s") > 0) & (F.col("_r") == 0), 1)), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(F.when(F.col("_s") == 0, F.col("_r"))), F.lit(0)).cast("long").alias("extra"),
    )
    fact_rows = star["resale"].agg(F.count(F.lit(1)).cast("long").alias("fact_rows"))
    # Both sides are single-row aggregates; join them on a constant key.
    one = F.lit(1).alias("_one")
    return totals.select("*", one).join(fact_rows.select("*", one), "_one").select(
        "distinct_sales",
        "fact_rows",
        "matched",
        "missing",
        "extra",
        (
            (F.col("fact_rows") == F.col("distinct_sales"))
            & (F.col("missing") == 0)
            & (F.col("extra") == 0)
        ).alias("ok"),
    )
