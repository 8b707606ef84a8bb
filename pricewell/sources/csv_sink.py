"""CSV extracts for BI tools.

An extract is written once: the row count is observed during the write
(``DataFrame.observe``) instead of counting in a second pass. Values keep
their white space (tabs, no-break spaces), fields holding a comma, a quote or
a line break are quoted with inner quotes doubled, NULL is an empty field and
empty text a pair of quotes. Bounded extracts may be written as one file;
unbounded ones are ordered part files. Either way the header is the first line
of the first file and stands nowhere else, so that the files in order of their
names make one CSV.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# When reading, an empty field must not equal what a pair of quotes gives.
_NO_VALUE = "\x00"


def write_csv(
    df: DataFrame,
    path: str,
    headers: Sequence[str],
    order: Sequence[str],
    single_file: bool = False,
) -> int:
    """Replace the extract at ``path`` with ``df`` sorted by ``order``; returns rows written.

    ``headers`` names the output fields, one per column of ``df`` in order.
    """
    # Named after the target, so concurrent writes never share an observation.
    observation = Observation(f"rows written to {path}")
    texts = [F.col(c).cast("string").alias(f"text_{i}") for i, c in enumerate(df.columns)]
    rows = df.select(F.lit(1).alias("is_row"), *[F.col(c).alias(f"key_{i}") for i, c in enumerate(order)], *texts)
    head = df.sparkSession.range(1).select(
        F.lit(0).alias("is_row"),
        *[F.lit(None).cast(df.schema[c].dataType).alias(f"key_{i}") for i, c in enumerate(order)],
        *[F.lit(h).alias(f"text_{i}") for i, h in enumerate(headers)],
    )
    keys = [F.col(f"key_{i}").asc_nulls_last() for i in range(len(order))]
    ordered = head.unionByName(rows).orderBy("is_row", *keys)
    observed = ordered.observe(observation, F.coalesce(F.sum("is_row"), F.lit(0)).alias("rows"))
    written = observed.select(*[f"text_{i}" for i in range(len(headers))])
    if single_file:
        written = written.coalesce(1)
    written.write.mode("overwrite").options(**CSV_OPTIONS, nullValue="").csv(path)
    return int(observation.get["rows"])


def read_csv(spark: SparkSession, path: str, headers: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read an extract back under ``schema``, without its header line."""
    texts = T.StructType([T.StructField(name, T.StringType()) for name in schema.names])
    lines = spark.read.options(**CSV_OPTIONS, nullValue=_NO_VALUE, multiLine="true").schema(texts).csv(path)
    is_header = F.lit(True)
    for name, header in zip(schema.names, headers):
        is_header &= F.col(f"`{name}`").eqNullSafe(F.lit(header))
    return lines.where(~is_header).select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )
