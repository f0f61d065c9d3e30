"""Graph analytics queries on the friendship network."""

from pyspark.sql import DataFrame, SparkSession

from kithmark.operators.graph.reports import REPORT_USERS
from kithmark.operators.network import (
    cohesion,
    components,
    distances,
    influence,
    similarity,
    triangles,
)
from kithmark.operators.network.graph import Network
from kithmark.sources.tables import load_lists


def friendship_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each friendship by mutual friend count and neighborhood overlap."""
    return triangles.friendship_strength(_load_network(spark, data_dir))


def user_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return triangles.clustering(_load_network(spark, data_dir))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return components.connected_components(load_lists(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop count and predecessor on a shortest path from the highest-degree user."""
    network = _load_network(spark, data_dir)
    return distances.distances_from(network, distances.highest_degree_user(network))


def recommendation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest users more than two hops away to backfill short recommendation lists."""
    return distances.backfill(_load_network(spark, data_dir))


def user_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank score."""
    return influence.pagerank(_load_network(spark, data_dir))


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend friends for the default report users using personalized PageRank."""
    return influence.random_walk_candidates(
        _load_network(spark, data_dir), REPORT_USERS
    )


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities using label propagation."""
    return cohesion.communities(_load_network(spark, data_dir))


def user_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the k-core decomposition."""
    return cohesion.core_numbers(_load_network(spark, data_dir))


def approx_second_degree_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users within two hops of each user."""
    return similarity.second_degree_reach(_load_network(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users whose friend sets have high Jaccard similarity."""
    return similarity.similar_users(_load_network(spark, data_dir))


def _load_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.from_lists(load_lists(spark, data_dir))
