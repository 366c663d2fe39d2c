"""Rendering results as the text layouts downstream tools read.

Each renderer is a projection to a single ``line`` column built from
JVM-side string functions, so rendering pipelines into the stage that
computes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.formatting import NAN, double_text


def station_means_lines(means: DataFrame) -> DataFrame:
    """``station<TAB>mean_tmin,mean_tmax``; a missing mean prints as NaN."""
    return means.select(F.concat(
        F.col("station_id"), F.lit("\t"),
        double_text("mean_tmin", NAN), F.lit(","),
        double_text("mean_tmax", NAN),
    ).alias("line"))


def station_series_lines(series: DataFrame) -> DataFrame:
    """``station, [(year, tmin, tmax),(year, tmin, tmax)]``; a missing mean prints as 0.0."""
    tuple_text = F.transform(
        F.col("series"),
        lambda e: F.concat(
            F.lit("("), e["year"].cast("string"), F.lit(", "),
            double_text(e["mean_tmin"], 0.0), F.lit(", "),
            double_text(e["mean_tmax"], 0.0), F.lit(")"),
        ),
    )
    return series.select(F.concat(
        F.col("station_id"), F.lit(", ["), F.array_join(tuple_text, ","), F.lit("]"),
    ).alias("line"))


def tab_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` with the value in round-trip double text."""
    return df.select(F.concat(F.col(key).cast("string"), F.lit("\t"), double_text(value)).alias("line"))


def tuple_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key,value)`` with the value in round-trip double text."""
    return df.select(F.concat(F.lit("("), F.col(key).cast("string"), F.lit(","),
                              double_text(value), F.lit(")")).alias("line"))


def count_lines(df: DataFrame, key: str, count: str) -> DataFrame:
    """``key<TAB>count`` with an integer count."""
    return df.select(F.concat(F.col(key), F.lit("\t"), F.col(count).cast("string")).alias("line"))


def csv_pair_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key,value`` with the value in round-trip double text."""
    return df.select(F.concat(F.col(key), F.lit(","), double_text(value)).alias("line"))
