"""Reports over all taxa of wide survey checklists.

A checklist has a count for each of some 900 taxa. Its cells become two
vectors of zeros and ones, which tasks add up element by element before the
exchange; lines are never exploded into one row for each cell.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.ensemble import clean_cell
from cairn.sources.survey import MONTH_FIELD, TAXON_FIELDS, is_header


def taxon_cells(line: Column) -> Column:
    """The taxon cells of a line, null where the line is too short."""
    padded = F.concat(F.split(line, ",", -1), F.array_repeat(F.lit(None).cast("string"), TAXON_FIELDS.stop))
    return F.slice(padded, TAXON_FIELDS.start + 1, len(TAXON_FIELDS))


def month_of(line: Column) -> Column:
    """The line's month, null when it is no whole number."""
    text = F.get(F.split(line, ",", MONTH_FIELD + 2), F.lit(MONTH_FIELD))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def taxon_names(headers: DataFrame) -> DataFrame:
    """``(position, taxon)`` from header ``(line)`` rows; the smallest name where they differ."""
    return (headers.select("line").distinct()
            .select(F.posexplode(taxon_cells(F.col("line"))).alias("place", "taxon"))
            .groupBy((F.col("place") + TAXON_FIELDS.start).alias("position")).agg(F.min("taxon").alias("taxon")))


def month_frequencies(checklists: DataFrame, headers: DataFrame) -> DataFrame:
    """``(month, position, taxon, n_checklists, n_present, frequency)`` for every month and taxon with readable counts.

    ``checklists`` has ``(month, line)``. A taxon that is never seen keeps its rows.
    """
    counts = F.transform(taxon_cells(F.col("line")), lambda cell: clean_cell(cell))
    flags = checklists.select("month", counts.alias("counts")).select(
        "month",
        array_to_vector(F.transform("counts", lambda n: n.isNotNull().cast("double"))).alias("readable"),
        array_to_vector(F.transform("counts", lambda n: F.coalesce(n != 0, F.lit(False)).cast("double"))).alias("present"))
    sums = flags.groupBy("month").agg(*[vector_to_array(Summarizer.sum(F.col(c))).alias(c) for c in ("readable", "present")])
    rows = (sums.select("month", F.posexplode(F.arrays_zip("readable", "present")).alias("place", "n"))
            .select("month", (F.col("place") + TAXON_FIELDS.start).alias("position"),
                    F.col("n.readable").cast("long").alias("n_checklists"), F.col("n.present").cast("long").alias("n_present"))
            .where("n_checklists > 0"))
    return (rows.join(taxon_names(headers), "position", "left")
            .select("month", "position", "taxon", "n_checklists", "n_present",
                    (F.col("n_present") / F.col("n_checklists")).alias("frequency")))


def land_checklists(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decompress ``(line)`` rows once; returns checklists ``(month, line)``, headers and refused rows.

    Refused rows lie under ``kind=refused`` with the reason: they have no usable month.
    """
    month = month_of(F.col("line"))
    kind = F.when(is_header(), "header").when(month.isNull(), "refused").otherwise("checklist")
    reason = F.when(kind == "refused", "no month")
    landed = lines.select("line", month.alias("month"), reason.alias("reason"), kind.alias("kind"))
    landed.write.partitionBy("kind").parquet(path)
    stored = lines.sparkSession.read.schema(landed.schema).parquet(path)
    return (stored.where("kind = 'checklist'").select("month", "line"), stored.where("kind = 'header'").select("line"),
            stored.where("kind = 'refused'").select("line", "reason"))
