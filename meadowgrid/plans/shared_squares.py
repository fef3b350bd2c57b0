"""Co-visited squares: frequent itemsets and pairwise visitor overlap."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit

from meadowgrid.functions.payloads import format_square_list
from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.operators.landings import aggregate_visited_squares
from meadowgrid.operators.skew import join_lookup, shuffle_partitions
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize, write_intermediate


def _count_bees_by_square_set(landings: DataFrame, settings: Settings) -> DataFrame:
    """Return each distinct set of ``squares`` with the number of ``bees`` that visited exactly that set."""
    set_counts = (
        aggregate_visited_squares(landings, settings)
        .groupBy("squares")
        .agg(count("*").alias("bees"))
    )
    return materialize(
        set_counts.withColumn(
            "squares", expr(SquareSets.on(settings).to_array("squares"))
        )
    )


def _init_subsets(set_counts: DataFrame) -> DataFrame:
    """Prepare square sets for ``_extend_subsets``, repartitioning first because each explodes into many rows."""
    return set_counts.repartition(shuffle_partitions(set_counts), "squares").withColumn(
        "passed", lit(0)
    )


def _extend_subsets(subsets: DataFrame, column_name: str) -> DataFrame:
    """Extend each subset with every higher square ID in its source set. The grid size bounds the fan-out."""
    extended = subsets.selectExpr(
        "*",
        f"posexplode(slice(squares, passed + 1, size(squares))) AS (skipped, {column_name})",
    )
    return extended.withColumn("passed", expr("passed + skipped + 1")).drop("skipped")


def find_frequent_square_sets(
    landings: DataFrame,
    settings: Settings = DEFAULTS,
    max_size: int = 4,
    min_bees: int = 5,
    min_percent: int = 2,
) -> DataFrame:
    """Return sets of 2 to ``max_size`` squares co-visited by at least ``min_bees`` and ``min_percent`` of all bees.

    Uses Apriori-style pruning: sets grow one square at a time and only frequent ones are extended,
    so a bee that visited every square doesn't generate all subsets of the grid.
    """
    set_counts = _count_bees_by_square_set(landings, settings)
    total_bees = set_counts.agg(F.sum("bees")).first()[0] or 0
    is_frequent = (
        f"bee_count >= {min_bees} AND 100 * bee_count >= {min_percent * total_bees}"
    )
    item_columns = ["square_1"]
    subsets = _extend_subsets(_init_subsets(set_counts), item_columns[0])
    results_by_size = []
    for size in range(2, max_size + 1):
        item_columns = [*item_columns, f"square_{size}"]
        subsets = _extend_subsets(subsets, item_columns[-1])
        frequent_sets = (
            subsets.groupBy(*item_columns)
            .agg(F.sum("bees").alias("bee_count"))
            .filter(is_frequent)
        )
        if size < max_size:
            stored_sets = write_intermediate(frequent_sets)
            frequent_sets = stored_sets.rows
            subsets = join_lookup(
                subsets,
                stored_sets,
                item_columns,
                ["squares", *item_columns],
                "left_semi",
            )
        formatted_squares = format_square_list(array(*item_columns)).alias("squares")
        results_by_size.append(
            frequent_sets.select(
                formatted_squares, lit(size).alias("set_size"), "bee_count"
            )
        )
    return reduce(DataFrame.union, results_by_size)


def frequent_square_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sets of two to four squares that are frequently visited by the same bees, in any order."""
    return find_frequent_square_sets(read_landings(spark, data_dir, settings), settings)


def compute_visitor_overlap(
    landings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the shared visitor count and Jaccard index for each pair of squares with a common visitor."""
    set_counts = _count_bees_by_square_set(landings, settings)
    visitor_counts = (
        set_counts.select(explode("squares").alias("square"), "bees")
        .groupBy("square")
        .agg(F.sum("bees"))
    )
    return (
        _extend_subsets(
            _extend_subsets(_init_subsets(set_counts), "square_a"), "square_b"
        )
        .groupBy("square_a", "square_b")
        .agg(F.sum("bees").alias("shared_bees"))
        .join(visitor_counts.toDF("square_a", "bees_a"), "square_a")
        .join(visitor_counts.toDF("square_b", "bees_b"), "square_b")
        .selectExpr(
            "square_a",
            "square_b",
            "shared_bees",
            "shared_bees / (bees_a + bees_b - shared_bees) AS overlap",
        )
    )


def square_visitor_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the visitor overlap between each pair of squares."""
    return compute_visitor_overlap(read_landings(spark, data_dir, settings), settings)
