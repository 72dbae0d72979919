"""Request bodies stored in files, just as clients sent them.

Bodies may run over several lines, be cut short or be no JSON at all. A body
is therefore text first: a file holds one body (read whole) or many, each as a
JSON string with its request id on a line of its own. Only then is a body
parsed, and one that doesn't parse is marked, never a failed read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import json as J


def read_request_bodies(spark: SparkSession, path: str) -> DataFrame:
    """(file, body) for every file below ``path``."""
    return (
        spark.read.text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body"))
    )


def write_bodies(requests: DataFrame, folder: str) -> None:
    """Write each request (request_id, body) once, many to a file. No text in a body can end its line."""
    requests.select("request_id", "body").dropDuplicates(["request_id"]).write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)


def read_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """request_id and body of every request below ``folder``."""
    return spark.read.schema("request_id BIGINT, body STRING").option("mode", "FAILFAST").json(folder)


def described_bodies(requests: DataFrame) -> DataFrame:
    """Each request with what its body holds.

    ``valid`` tells whether the body is a JSON object without repeated keys,
    ``items`` how many elements its ``requests`` array has (NULL if there is no
    such array), ``address`` its address if that is a JSON string.
    """
    parsed = requests.withColumn("_body", J.parse_body(F.col("body")))
    valid = J.is_object(F.col("_body"))
    items, address = (F.when(valid, J.field(F.col("_body"), name)) for name in ("requests", "address"))
    return parsed.select(
        "request_id",
        "body",
        valid.alias("valid"),
        F.when(J.is_array(items), F.size(F.try_variant_get(items, "$", "array<variant>"))).alias("items"),
        F.when(F.schema_of_variant(address) == "STRING", J.as_string(address)).alias("address"),
    )
