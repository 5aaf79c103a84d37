"""Group gardens into families by shared ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from leafleague.operators.graph import connected_components
from leafleague.sources.scratch import stage, stage_if_large
from leafleague.sources.tables import SourceLike, read_transactions


def ownership_families(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Group gardens that are transitively connected through current or past owners.

    Each family is labelled with its minimum garden name. Only gardens that changed owner link two
    owners, so connected components runs on the small owner graph rather than on the gardens.
    """
    holdings = stage(
        read_transactions(spark, data)
        .filter("garden_mdm != ''")
        .selectExpr("garden_mdm", "nullif(seller_group, '') AS owner")
        .distinct()
    )
    gardens = stage_if_large(
        holdings.groupBy("garden_mdm").agg(F.min("owner").alias("owner"))
    )
    owner_edges = holdings.join(gardens.withColumnRenamed("owner", "b"), "garden_mdm")
    components = connected_components(owner_edges.selectExpr("owner AS a", "b"))
    owners = stage(
        holdings.filter("owner IS NOT NULL")
        .select("owner")
        .distinct()
        .join(components.withColumnRenamed("node", "owner"), "owner", "left")
        .selectExpr("owner", "coalesce(component, owner) AS component")
    )

    members = stage_if_large(gardens.join(owners, "owner"))
    families = (
        members.groupBy("component")
        .agg(F.min("garden_mdm").alias("family"), count("*").alias("family_gardens"))
        .join(
            owners.groupBy("component").agg(count("*").alias("family_groups")),
            "component",
        )
    )
    ownerless = gardens.filter("owner IS NULL").selectExpr(
        "garden_mdm",
        "garden_mdm AS family",
        "1L AS family_gardens",
        "0L AS family_groups",
    )
    return ownerless.union(
        members.join(stage_if_large(families), "component").select(*ownerless.columns)
    )
