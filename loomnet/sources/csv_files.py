"""Folders of delimited text files with typed columns, and a quarantine for lines that don't fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomnet.session import work_dir

ABSENT = "\x00"  # stands for a field without text; a quoted empty field is empty text


def load_delimited(spark: SparkSession, path: str, columns: str | T.StructType, sep: str = ",", header: bool = True,
                   output_dir: str | None = None) -> DataFrame:
    """Read all delimited files below ``path`` into ``columns`` (a schema or its DDL).

    ``header`` says that the first line of every file names the columns; it is dropped, whatever it
    says. Quoted fields may hold separators, line breaks and doubled quotes. A field without text is
    null, ``""`` is empty text. A line with another number of fields, or with text that its column's
    type can't take, goes to the quarantine: see ``rejected``. The files are read once.
    """
    schema = columns if isinstance(columns, T.StructType) else T.StructType.fromDDL(columns)
    out = output_dir or work_dir(spark, "delimited")
    texts = T.StructType([*(T.StructField(f"c{i}", T.StringType()) for i in range(len(schema))), T.StructField("malformed", T.StringType())])
    lines = spark.read.schema(texts).csv(path, sep=sep, header=header, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue=ABSENT,
                                         emptyValue="", enforceSchema=True, columnNameOfCorruptRecord="malformed")
    typed = [F.col(f"c{i}").try_cast(f.dataType) for i, f in enumerate(schema)]
    reasons = [F.when(F.col(f"c{i}").isNotNull() & value.isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}"))
               for i, (f, value) in enumerate(zip(schema, typed, strict=True))]
    reason = F.coalesce(F.when(F.col("malformed").isNotNull(), F.lit(f"expected {len(schema)} fields")), *reasons)
    record = F.coalesce("malformed", F.to_json(F.array(*(F.col(f"c{i}") for i in range(len(schema))))))
    parsed = lines.select(*(value.alias(f"c{i}") for i, value in enumerate(typed)), F.col("_metadata.file_path").alias("file"), reason.alias("reason"), record.alias("record"))
    parsed = parsed.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record"))).withColumn("fits", F.col("reason").isNull())
    parsed.write.mode("overwrite").partitionBy("fits").parquet(out)
    return spark.read.schema(parsed.schema).parquet(out).filter("fits").select(*(F.col(f"c{i}").alias(f.name) for i, f in enumerate(schema)))


def rejected(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines that ``load_delimited`` set aside in ``output_dir``: file, reason, record."""
    return spark.read.schema("file string, reason string, record string, fits boolean").parquet(output_dir).filter("not fits").drop("fits")
