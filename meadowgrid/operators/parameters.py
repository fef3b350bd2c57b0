"""Apply each row of a parameter table to the data in bounded batches."""

from collections.abc import Callable
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, struct

from meadowgrid.workspace import materialize


def map_parameter_batches(
    parameters: DataFrame, compute: Callable[[Column], DataFrame], at_once: int = 32
) -> DataFrame:
    """Call ``compute`` on each batch of ``parameters`` and union the results.

    A batch is a literal array of up to ``at_once`` structs. Exploding it multiplies the data by a known
    factor and needs no join. Each full batch's result is materialized before the next is planned.
    """
    row_iterator = parameters.toLocalIterator()
    array_type = f"array<{parameters.schema.simpleString()}>"
    results = []
    while True:
        batch = list(islice(row_iterator, at_once))
        structs = [
            struct(*(lit(value).alias(name) for name, value in row.asDict().items()))
            for row in batch
        ]
        result = compute(array(*structs).cast(array_type))
        if len(batch) < at_once:
            return reduce(DataFrame.unionByName, results, result)
        results.append(materialize(result))
