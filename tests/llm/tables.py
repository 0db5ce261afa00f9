"""Small tables with the columns of real ones and columns whose names clash with internal ones."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopline.session import shared_dir

CLASHING = ["node", "root", "bucket", "spans", "score", "lang_pred", "id", "size", "length", "piece", "a", "b", "n"]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, lang)."""
    rows = [(*row, None)[:3] for row in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return table.withColumns({name: F.lit("other") for name in CLASHING})


def stored_tables(spark):
    """Names of the tables in the folder that all executors share."""
    folder = shared_dir(spark).removeprefix("file://")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()
