"""CSV shards in, master CSV out.

Recipe exports arrive as headed CSV shards whose columns may come in any
order, and a shard may lack a column.  ``scan_csv_shards`` lists the files of
a glob, reads only the header line of each, reads the files of each distinct
header in one scan, and aligns all groups by column name (absent columns
become null).  Cells are read as text and cast to the target schema; empty
cells and NA markers become null, as a pandas reader would make them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

# Cell texts a pandas CSV reader turns into missing values by default.
NA_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "FAILFAST"}


def _list_files(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(conf).globStatus(path) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def _header(spark: SparkSession, file: str) -> str:
    """First line of ``file`` (the header), read through the cluster file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def _whole_number(c: Column, kind: DataType) -> Column:
    """Integer cells; other programs write 30 as 30.0 when the column has a missing value."""
    number = c.cast("decimal(38,6)")
    broken = F.raise_error(F.concat(F.lit("not a whole number: "), c)).cast(kind)
    return F.when(c.isNull() | (number == F.floor(number)), number.cast(kind)).otherwise(broken)


def _to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        if f.name in present:
            c = F.col(f"`{f.name}`")
            c = F.when(~c.isin(*NA_MARKERS), c)
            whole = isinstance(f.dataType, IntegralType)
            cols.append((_whole_number(c, f.dataType) if whole else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One headed CSV file or folder as ``schema``; NA markers become null."""
    reader = spark.read.options(**_READ_OPTIONS)
    return _to_schema(reader.csv(path), schema)


def scan_csv_shards(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Every headed CSV file matching ``pattern`` as one table of ``schema``, aligned by name."""
    files = _list_files(spark, pattern)
    if not files:
        return spark.createDataFrame([], schema)
    groups: dict[str, list[str]] = {}
    for f in files:
        groups.setdefault(_header(spark, f), []).append(f)
    reader = spark.read.options(**_READ_OPTIONS)
    parts = [_to_schema(reader.csv(fs), schema) for fs in groups.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sink_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV.

    Every cell is quoted and quotes inside are doubled, so line breaks and outer white space are kept
    as they are. Both null and '' become empty cells.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
