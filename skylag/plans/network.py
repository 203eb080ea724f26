"""Graph analysis of the route network."""

from pyspark.sql import DataFrame, SparkSession

from skylag.operators.graph import shortest_path_lengths, page_rank
from skylag.schema import ROUTE
from skylag.sources.tables import read_table


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest path lengths, in legs, within each carrier's network."""
    edges = (
        read_table(spark, data_dir, "flights").select("unique_carrier", *ROUTE).dropna()
    )
    return shortest_path_lengths(edges, network="unique_carrier")


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank centrality, treating every flight as one edge."""
    return page_rank(read_table(spark, data_dir, "flights").select(*ROUTE).dropna())
