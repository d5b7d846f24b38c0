"""Unpivot columns into rows so that one small aggregation can handle any number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode_outer

from riskloom.functions.columns import named


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that summaries that skip nulls list every column, even for empty input."""
    null_row_df = df.sparkSession.range(0, 1, numPartitions=1).drop("id")
    return df.unionByName(null_row_df, allowMissingColumns=True)


class LongForm:
    """A DataFrame unpivoted to long format.

    ``rows`` has one row per input row and entry of ``values``, with the ``group`` columns and
    ``value``. ``group`` lists the keys and the column given by ``name``. That column holds the
    entry's index, which is several times cheaper to group by than a string; ``labelled`` maps it
    back to the entry's name.
    """

    def __init__(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        keys: Sequence[str] = (),
        name: str = "column_name",
    ):
        if not values:
            raise ValueError("there are no columns to work on")
        self._labels, self._name = list(values), name
        self.group = [*keys, name]
        exploded = posexplode_outer(array(*values.values())).alias(name, "value")
        self.rows = df.select(*map(named, keys), exploded)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Replace entry indexes with their names in a DataFrame derived from ``rows``."""
        return df.withColumn(self._name, lit(self._labels)[col(self._name)])

    def agg(self, *aggregates: Column) -> DataFrame:
        """Aggregate ``value`` per key and entry."""
        return self.labelled(
            self.rows.groupBy(*map(named, self.group)).agg(*aggregates)
        )
