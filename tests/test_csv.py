"""CSV shards with reordered columns, quoted commas and newlines, NA markers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import LongType, StringType, StructField, StructType

from larder.sources.csv import scan_csv, scan_csv_shards, sink_csv

SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("minutes", LongType()),
        StructField("steps", StringType()),
        StructField("ingredients", StringType()),
        StructField("description", StringType()),
    ]
)

# Made-up recipe rows for the test; the second shard orders its columns
# differently and lacks the description column.
SHARD_A = (
    "name,id,minutes,steps,ingredients,description\n"
    "Fresh Tomato Salad,1,10,['toss'],\"['fresh tomato', 'scallions', 'olive oil']\",\"two\nlines\"\n"
    "Slow Stew,2,NA,['simmer'],\"['tomato', 'beef']\",null\n"
    ",4,,['wait'],,\n"
)
SHARD_B = (
    "id,name,minutes,ingredients,steps\n"
    "5,Strawberry Ice-Cream,5,\"['strawberries', \"\"confectioners' sugar\"\", 'milk']\",['blend']\n"
)


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_shards_align_by_name(spark):
    folder = tempfile.mkdtemp(prefix="larder-csv-")
    _write(folder, "RAW_recipes_a.csv", SHARD_A)
    _write(folder, "RAW_recipes_b.csv", SHARD_B)
    df = scan_csv_shards(spark, f"{folder}/RAW_recipes*.csv", SCHEMA)
    rows = {r.id: r for r in df.collect()}
    assert set(rows) == {1, 2, 4, 5}
    assert rows[1].description == "two\nlines"
    assert rows[1].ingredients == "['fresh tomato', 'scallions', 'olive oil']"
    assert rows[2].minutes is None and rows[2].description is None
    assert rows[4].name is None and rows[4].ingredients is None
    assert rows[5].ingredients == "['strawberries', \"confectioners' sugar\", 'milk']"
    assert rows[5].description is None and rows[5].steps == "['blend']"


def test_sink_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="larder-csv-")
    _write(folder, "RAW_recipes_a.csv", SHARD_A)
    _write(folder, "RAW_recipes_b.csv", SHARD_B)
    df = scan_csv_shards(spark, f"{folder}/RAW_recipes*.csv", SCHEMA)
    out = os.path.join(folder, "master")
    sink_csv(df, out)
    back = scan_csv(spark, out, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])
