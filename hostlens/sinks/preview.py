"""Preview sink: the schema and untruncated rows of a table or of each micro-batch.

For inspection while developing or operating a job. The printed previews bring
`n` rows to the driver; the text preview writes all rows from the executors.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the schema and the first `n` rows without truncating any cell."""
    df.printSchema()
    df.show(n, truncate=False)


def preview_stream(df: DataFrame, checkpoint: str, n: int = 20, every: str = "2 seconds") -> StreamingQuery:
    """Print up to `n` untruncated rows of every micro-batch of a stream."""
    writer = (
        df.writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", str(n))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(processingTime=every).start()


def schema_text(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def text_preview_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Write each batch as readable text: a line with its schema, then every row in full as JSON."""

    def write(rows: DataFrame, batch_id: int) -> None:
        head = rows.sparkSession.createDataFrame([(schema_text(rows.schema),)], "line string")
        lines = rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
        head.union(lines).write.mode("overwrite").text(os.path.join(path, f"batch_id={batch_id}"))

    return write


def read_text_preview(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows shown, with the batch and the schema line that they stood under."""
    lines = spark.read.text(path).select(F.col("batch_id").cast("long").alias("batch_id"), "value")
    is_row = F.col("value").startswith("{")
    heads = lines.where(~is_row).select("batch_id", F.col("value").alias("schema"))
    rows = lines.where(is_row).select("batch_id", F.from_json("value", schema).alias("row"))
    return rows.join(heads, "batch_id").select("batch_id", "schema", "row.*")
