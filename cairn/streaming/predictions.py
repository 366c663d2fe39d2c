"""Scoring checklists as they arrive, with a saved ensemble.

Scoring is stateless: the ensemble's coefficients become literal
expressions when the stream starts, every arriving line is scored in its
own micro-batch, and the file sink's commit log guarantees each line lands
in the output exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cairn.operators import ensemble as ens
from cairn.sources.survey import LINES_SCHEMA, survey_fields


def start_prediction_stream(spark: SparkSession, source: str, model: DataFrame, sink: str, checkpoint: str,
                            files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start scoring ``(line_no, line)`` files landing in ``source`` into Parquet at ``sink``."""
    lines = (spark.readStream.schema(LINES_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))
    # A line that cannot be scored stays in the output with a null prediction.
    predictions = ens.predict_all(ens.clean_features(survey_fields(lines)), model)
    writer = (predictions.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_predictions(spark: SparkSession, sink: str) -> DataFrame:
    """Committed predictions (the sink's log hides files of unfinished batches)."""
    return spark.read.parquet(sink)
