"""Nearest-neighbour search and k-NN classification of text embeddings by cosine distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.lists import is_finite_vector
from tablewright.jobs import job
from tablewright.operators.exact_neighbours import exact_neighbours
from tablewright.operators.neighbours import approximate_neighbours, weighted_vote
from tablewright.session import checkpoint
from tablewright.sources.tables import read_table

DIMENSIONS = 64
NEIGHBOURS = 15


def load_valid_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Load the embeddings that have the expected dimensions and only finite values."""
    return read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding", dimensions)
    )


def _prepare_search_vectors(embeddings: DataFrame) -> DataFrame:
    """Convert embeddings to the search schema, dropping zero vectors as their cosine distance is undefined."""
    nonzero = embeddings.filter(
        (F.array_max("embedding") > 0) | (F.array_min("embedding") < 0)
    )
    return checkpoint(
        nonzero.select(
            F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"
        )
    )


@job
def embedding_knn_vote(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Classify each labelled embedding by a distance-weighted vote of its exact nearest neighbours."""
    vectors = _prepare_search_vectors(
        load_valid_embeddings(spark, data_dir, dimensions).filter(F.isnotnull("label"))
    )
    votes = weighted_vote(exact_neighbours(vectors, k), vectors)
    return vectors.join(votes, "id", "left").select(
        F.col("id").alias("vec_id"),
        "label",
        F.coalesce("neighbours", F.array()).alias("neighbours"),
        "predicted",
        "vote_share",
    )


@job
def embedding_neighbours_approximate(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Find the approximate nearest neighbours of every embedding without comparing all pairs."""
    vectors = _prepare_search_vectors(
        load_valid_embeddings(spark, data_dir, dimensions)
    )
    return approximate_neighbours(vectors, k).withColumnRenamed("id", "vec_id")
