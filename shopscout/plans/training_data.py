"""Jobs that load, export and profile model training data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from shopscout.operators.joins import repartition_if_small
from shopscout.operators.training_lines import (
    ENCODED_FEATURES,
    RATINGS,
    RAW_FEATURES,
    LineFormat,
    get_invalid_lines,
    get_valid_rows,
    parse_lines,
)
from shopscout.sources.outputs import Outputs, StoredTable
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import read_table, table_path
from shopscout.sources.text_files import read_lines, write_quoted

# 2^16 HyperLogLog registers give distinct counts a relative standard error of about 0.4%.
_SKETCH_BITS = 16


class BadLineError(ValueError):
    """Raised when a strict load encounters an invalid line."""


def read_parsed(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    """Read and parse the training lines of the given format."""
    lines = read_table(spark, data_dir, "training_lines").filter(
        col("file_kind") == line_format.kind
    )
    return parse_lines(repartition_if_small(lines, "line_id"), line_format)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ratings, including zero ratings and duplicate (user, shop) pairs."""
    return get_valid_rows(read_parsed(spark, data_dir, RATINGS))


def get_quarantine_table(outputs: Outputs, line_format: LineFormat) -> StoredTable:
    """Return the ``bad_<kind>_lines`` quarantine table."""
    return outputs.table(
        f"bad_{line_format.kind}_lines",
        columns="line_id bigint, line string, reason string",
    )


def parse_and_quarantine_lines(
    outputs: Outputs, data_dir: str, line_format: LineFormat
) -> DataFrame:
    """Parse and materialize the lines of the given format, quarantine invalid ones and return all lines."""
    parsed = materialize(read_parsed(outputs.spark, data_dir, line_format))
    get_quarantine_table(outputs, line_format).replace(get_invalid_lines(parsed))
    return parsed


def ratings_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse and validate the rating lines.

    Writes ``ratings`` and ``bad_rating_lines``. In strict mode, an invalid line raises ``BadLineError`` and
    ``ratings`` is left unchanged.
    """
    return _load_training_lines(
        Outputs(spark, out_dir), data_dir, RATINGS, "ratings", strict
    )


def raw_features_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse and validate the raw click feature lines.

    Writes ``raw_features`` and ``bad_raw_feature_lines``.
    """
    return _load_training_lines(
        Outputs(spark, out_dir), data_dir, RAW_FEATURES, "raw_features", strict
    )


def encoded_features_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse and validate the encoded click feature lines.

    Writes ``encoded_features`` and ``bad_encoded_feature_lines``.
    """
    return _load_training_lines(
        Outputs(spark, out_dir), data_dir, ENCODED_FEATURES, "encoded_features", strict
    )


def training_files_import(
    spark: SparkSession,
    data_dir: str,
    ratings: str | None = None,
    raw_features: str | None = None,
    encoded_features: str | None = None,
) -> DataFrame:
    """Create the input table ``training_lines`` from text files. An existing table is not overwritten."""
    paths = {
        RATINGS.kind: ratings,
        RAW_FEATURES.kind: raw_features,
        ENCODED_FEATURES.kind: encoded_features,
    }
    dfs = [
        read_lines(spark, path).withColumn("file_kind", lit(kind))
        for kind, path in paths.items()
        if path
    ]
    if not dfs:
        raise ValueError("name at least one training file")
    lines = reduce(DataFrame.union, dfs).select(
        monotonically_increasing_id().alias("line_id"), "file_kind", "line"
    )
    lines.write.parquet(table_path(data_dir, "training_lines"))
    return read_table(spark, data_dir, "training_lines")


def ratings_file_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ratings in the interchange format and count the occurrences of each distinct output line.

    Writes ``ratings_export``.
    """
    ratings = read_ratings(spark, data_dir).drop("line_id")
    path = (
        Outputs(spark, out_dir)
        .folder("ratings_export")
        .publish(lambda folder: write_quoted(ratings, folder))
    )
    return read_lines(spark, path).groupBy("line").agg(count("*").alias("copies"))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, shop and (user, shop) counts per rating value and overall, in a single pass.

    Run before training to check the size and sparsity of the rating matrix.
    """
    sketch_inputs = {
        "user_count": "user_id",
        "shop_count": "shop_id",
        "pair_count": xxhash64("user_id", "shop_id"),
    }
    rating_sketches = materialize(
        read_ratings(spark, data_dir)
        .groupBy("rating")
        .agg(
            count("*").alias("ratings"),
            *(
                hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    overall_sketches = rating_sketches.agg(
        coalesce(F.sum("ratings"), lit(0)).alias("ratings"),
        *(hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    return rating_sketches.unionByName(
        overall_sketches, allowMissingColumns=True
    ).select(
        coalesce(col("rating").cast("string"), lit("all")).alias("scope"),
        "ratings",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_inputs),
    )


def rating_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out RMSE of the global, per-user and per-shop mean rating baselines.

    A recall model that does not outperform these baselines has not learned user preferences.
    """
    baselines = {
        "overall": lit(0).cast("bigint"),
        "user": col("user_id"),
        "shop": col("shop_id"),
    }
    group_keys = array(
        *(
            struct(lit(name).alias("baseline"), key.alias("key"))
            for name, key in baselines.items()
        )
    )
    group_stats = (
        read_ratings(spark, data_dir)
        .select("rating", inline(group_keys))
        .groupBy("baseline", "key")
        .agg(count("*").alias("n"), var_pop("rating").alias("variance"))
    )
    n = col("n")

    def build_metrics(name: str) -> Column:
        is_scored = (col("baseline") == name) & (n > 1)
        scored_count = coalesce(F.sum(when(is_scored, n)), lit(0))
        # The leave-one-out residual is the deviation from the group mean scaled by n / (n - 1).
        sum_squared_error = F.sum(
            when(is_scored, n * col("variance") * F.pow(try_divide(n, n - 1), 2))
        )
        return struct(
            lit(name).alias("baseline"),
            scored_count.alias("scored"),
            count_if((col("baseline") == name) & (n == 1)).alias("skipped"),
            sqrt(try_divide(sum_squared_error, scored_count)).alias("rmse"),
        )

    return group_stats.agg(
        array(*map(build_metrics, baselines)).alias("reports")
    ).select(inline("reports"))


def _load_training_lines(
    outputs: Outputs,
    data_dir: str,
    line_format: LineFormat,
    table_name: str,
    strict: bool,
) -> DataFrame:
    parsed = parse_and_quarantine_lines(outputs, data_dir, line_format)
    first_invalid = (
        get_invalid_lines(parsed).orderBy("line_id").first() if strict else None
    )
    if first_invalid:
        raise BadLineError(
            f"{line_format.kind} line {first_invalid.line_id} is bad: {first_invalid.reason}"
        )
    outputs.table(table_name).replace(get_valid_rows(parsed))
    return parsed.drop("line")
