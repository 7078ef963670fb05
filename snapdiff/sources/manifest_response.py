"""The source's manifest response: nested JSON documents, one node per snapshot.

A response looks like ``{"data": {"images": {"nodes": [...]}}}`` where each node has
``created``, ``imageHash`` and ``tagsByNamespaceAndRepositoryAndImageHash.nodes[].tag``. A folder
of such documents (pages of the response) is read with a declared schema, so nothing is
inferred, and flattened to one row per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

TAG_NODE = StructType([StructField("tag", StringType(), True)])
IMAGE_NODE = StructType(
    [
        StructField("created", StringType(), True),
        StructField("imageHash", StringType(), True),
        StructField(
            "tagsByNamespaceAndRepositoryAndImageHash",
            StructType([StructField("nodes", ArrayType(TAG_NODE, True), True)]),
            True,
        ),
    ]
)
RESPONSE_SCHEMA = StructType(
    [
        StructField(
            "data",
            StructType(
                [
                    StructField(
                        "images",
                        StructType([StructField("nodes", ArrayType(IMAGE_NODE, True), True)]),
                        True,
                    )
                ]
            ),
            True,
        )
    ]
)


def read_manifest_response(spark: SparkSession, path: str) -> DataFrame:
    """Flatten response documents to ``image_hash, created, tags``.

    ``created`` stays as the source wrote it; ``tags`` keeps node order and is an empty list,
    never NULL, for a snapshot without tag nodes.
    """
    docs = spark.read.schema(RESPONSE_SCHEMA).option("multiLine", True).json(path)
    nodes = docs.select(F.explode("data.images.nodes").alias("n"))
    tags = F.transform("n.tagsByNamespaceAndRepositoryAndImageHash.nodes", lambda t: t["tag"])
    return nodes.select(
        F.col("n.imageHash").alias("image_hash"),
        F.col("n.created").alias("created"),
        F.coalesce(tags, F.array().cast("array<string>")).alias("tags"),
    )
