"""Delimited text: reading export files and parsing CSV records held in string columns.

Records are split with one JVM regular expression: a field is either a double-quoted run
(where a doubled quote stands for one quote and commas are kept) or a run without commas.
Every rule is a Column expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Possessive runs need no backtracking, so a field may have any length. Each field follows a
# comma; one is put before the line, so that an empty first field counts too. Quotes only
# enclose a field if it ends with them: "Bo" Lee is text as it stands.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD_PATTERN = f",({QUOTED}(?=,|\\z)|[^,]*+)"
NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Field names of a customer export line, in order (14 fields).
CUSTOMER_FIELDS = [
    "row_number", "customer_id", "surname", "credit_score", "geography", "gender", "age", "tenure",
    "balance", "products", "has_card", "is_active", "salary", "exited",
]
NUMERIC_FEATURES = [3, 6, 7, 8, 9, 10, 11, 12]


def read_delimited(spark: SparkSession, path: str, columns: list[str], header: bool = True, sep: str = ",") -> DataFrame:
    """Read delimited files with an explicit all-string schema; types come later, by rule."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).option("header", header).option("sep", sep).csv(path)


def cast_columns(df: DataFrame, columns: list[str], to: str = "double", strict: bool = True) -> DataFrame:
    """Convert the named string, float or integer columns to ``to`` in place.

    Strict conversion is Spark's ANSI cast, which fails the job on text that is not a
    number; otherwise such values become NULL. Surrounding spaces are ignored.
    """
    out = []
    for c in df.columns:
        if c in columns:
            v = F.trim(F.col(c)) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)
            out.append((v.cast(to) if strict else v.try_cast(to)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(f.rlike(f"^{QUOTED}$"), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def csv_fields(line: Column) -> Column:
    """Array of the line's fields with CSV quoting resolved."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1), _unquote)


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def number(f: Column) -> Column:
    """A field parsed as a double after trimming spaces; NULL when it is not a number."""
    return F.when(F.trim(f).rlike(NUMBER), F.trim(f).try_cast("double"))


def whole_number(f: Column) -> Column:
    """A field parsed as a long, exactly; a number with a zero fraction counts too."""
    d = number(f)
    return F.when(d.isNotNull(), F.coalesce(F.trim(f).try_cast("long"), F.when(d == F.rint(d), d.try_cast("long"))))


def customer_record(fields: Column, check_ids: bool = True, check_target: bool = True) -> Column:
    """Typed customer fields and a reason when the record is not valid.

    Valid: exactly 14 fields; numeric fields parse after trimming; the target is 0 or 1.
    """
    f = [F.get(fields, F.lit(i)) for i in range(14)]
    n_ok = F.size(fields) == 14
    num = {i: number(f[i]) for i in NUMERIC_FEATURES}
    problems = [F.when(~n_ok, F.lit("expected 14 fields"))]
    if check_ids:
        problems.append(F.when(n_ok & (whole_number(f[0]).isNull() | whole_number(f[1]).isNull()),
                               F.lit("row number or customer id is not a number")))
    for i in NUMERIC_FEATURES:
        problems.append(F.when(n_ok & num[i].isNull(), F.lit(f"field {CUSTOMER_FIELDS[i]} is not a number")))
    target = number(f[13])
    if check_target:
        problems.append(F.when(n_ok & ~F.coalesce(target.isin(0.0, 1.0), F.lit(False)), F.lit("target is not 0 or 1")))
    reason = F.coalesce(*problems)
    return F.struct(
        reason.alias("reason"),
        whole_number(f[0]).alias("row_number"), whole_number(f[1]).alias("customer_id"), f[2].alias("surname"),
        num[3].alias("credit_score"), f[4].alias("geography"), f[5].alias("gender"),
        num[6].alias("age"), num[7].alias("tenure"), num[8].alias("balance"), num[9].alias("products"),
        num[10].alias("has_card"), num[11].alias("is_active"), num[12].alias("salary"),
        target.try_cast("int").alias("exited"),
    )
