"""Top-k, consecutive row numbering and pagination without shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
)

from shopscout.functions.constants import lookup_constant
from shopscout.sources.scratch import materialize

PAGE_SIZE = 20

# To fetch a single page, approximate quantiles narrow the input until the top-k skips at most about this many rows.
_MAX_SKIPPED_ROWS = 10_000
_QUANTILE_ACCURACY = 10_000


class NumberedRows(NamedTuple):
    """Rows with a ``number`` column that runs from 1 to ``total``."""

    rows: DataFrame
    total: int


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in ``pos``.

    Spark also applies the limit before the shuffle, so a skewed group contributes only k rows per map task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("pos", row_number).filter(col("pos") <= k)


def collect_ordered(value_col: str, position_col: str = "pos") -> Column:
    """Aggregate the values of a top-k group into an array ordered by position."""
    return sort_array(collect_list(struct(position_col, value_col)))[value_col]


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> NumberedRows:
    """Assign consecutive row numbers; ``order_by`` must not produce ties.

    Each range partition numbers its own rows. The sorted rows are materialized so that a task retry
    cannot change the partition boundaries, and only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        materialized_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total = 0
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = total + 1 - min_id
        total += row_count
    offset = lookup_constant(offsets, col("_range"))
    return NumberedRows(
        materialized_df.withColumn("number", col("_serial") + offset).drop(
            "_range", "_serial"
        ),
        total,
    )


def paginate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Add ``number``, ``page``, ``pos`` within the page, ``total`` and ``pages``; filter to ``page`` if given.

    ``order_by`` must not produce ties, and its first key must be numeric, ascending and non-null.
    """
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("page and page_size count from 1")
    if page is None:
        numbered_df, total = number_rows(df, order_by)
    else:
        numbered_df, total = _number_slice(
            df, order_by, (page - 1) * page_size, page_size
        )
    row_index = col("number") - 1
    return numbered_df.withColumns(
        {
            "page": floor(row_index / page_size) + 1,
            "pos": (row_index % page_size + 1).cast("int"),
            "total": lit(total).cast("bigint"),
            "pages": lit(-(-total // page_size)).cast("bigint"),
        }
    )


def _number_slice(
    df: DataFrame, order_by: Sequence[Column | str], offset: int, limit: int
) -> NumberedRows:
    """Number only the ``limit`` rows after ``offset``, without sorting or materializing the rest.

    Quantiles of the first sort key give a lower bound just before the slice. Rows below it are only counted.
    """
    sort_key = col(order_by[0]) if isinstance(order_by[0], str) else order_by[0]
    total = num_in_range = df.count()
    to_skip = min(offset, total)
    while to_skip > _MAX_SKIPPED_ROWS:
        margin = 2 / _QUANTILE_ACCURACY + 2 / num_in_range
        percentiles = [
            max(to_skip / num_in_range - margin, 0.0),
            min((to_skip + limit) / num_in_range + margin, 1.0),
        ]
        low, high = df.agg(
            percentile_approx(sort_key, percentiles, _QUANTILE_ACCURACY)
        ).first()[0]
        num_below, num_in_range = df.agg(
            count_if(sort_key < low), count_if(sort_key.between(low, high))
        ).first()
        df = df.filter(sort_key.between(low, high))
        to_skip = to_skip - num_below
        if not num_below:
            break
    top_df = df.orderBy(*order_by).limit(to_skip + limit)
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint") + (
        min(offset, total) - to_skip
    )
    return NumberedRows(
        top_df.withColumn("number", row_number).filter(col("number") > offset), total
    )
