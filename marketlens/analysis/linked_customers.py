"""Detect likely duplicate customer accounts from reviews shared across orders."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.expressions import aliased_columns
from marketlens.metrics.customers import PERSON_KEY
from marketlens.models.marts import Source, open_marts
from marketlens.operators.components import connected_components
from marketlens.session import materialize


def review_linked_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers who share a review with another customer, grouped transitively.

    Each group is identified by its lowest person id and includes its member and total review counts.
    """
    marts = open_marts(spark, source)
    customer_orders = marts.orders([PERSON_KEY]).filter(f"{PERSON_KEY} IS NOT NULL")
    authors = (
        marts.review_keys()
        .join(customer_orders, "order_id")
        .selectExpr("review_id", f"{PERSON_KEY} node")
    )
    return find_linked_groups(materialize(authors))


def find_linked_groups(authors: DataFrame) -> DataFrame:
    """Find connected components of customers from ``review_id`` and person id (``node``) pairs.

    Each customer on a review gets an edge to that review's lowest person id (``anchor``), so n
    customers produce n - 1 edges instead of all pairs. Aggregates are materialized before being
    joined back so that Spark can split skewed partitions caused by a very large review or group.
    """
    reviews = materialize(
        authors.groupBy("review_id").agg(
            *aliased_columns(anchor="min(node)", shared="min(node) < max(node)")
        )
    )
    edges = authors.join(reviews.filter("shared"), "review_id").filter("node <> anchor")
    components = connected_components(edges.select("node", "anchor").distinct())
    review_counts = reviews.selectExpr("anchor AS node").groupBy("node").count()
    group_stats = (
        components.join(review_counts, "node", "left")
        .groupBy("component")
        .agg(
            *aliased_columns(
                group_id="min(node)", group_size="count(*)", group_reviews="sum(count)"
            )
        )
    )
    return components.join(materialize(group_stats), "component").selectExpr(
        f"node AS {PERSON_KEY}", "group_id", "group_size", "group_reviews"
    )
