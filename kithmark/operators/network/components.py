"""Connected components of the friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from kithmark.operators.graph.lists import all_users, friendships
from kithmark.plans.components import label_components


def connected_components(lists: DataFrame) -> DataFrame:
    """Return each user's ``component_id`` (the smallest id in the component) and ``component_size``."""
    labels = label_components(friendships(lists)).withColumnRenamed("node", "user_id")
    return (
        all_users(lists)
        .join(labels, "user_id", "left")
        .select(
            "user_id",
            coalesce("component_id", "user_id").alias("component_id"),
            coalesce("component_size", lit(1)).alias("component_size"),
        )
    )
