"""Machine learning models trained on earlier seasons and applied to later ones."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.learning.name_pairs import score_name_pairs
from boutbook.learning.result_types import predict_types
from boutbook.learning.styles import cluster_wrestler_styles
from boutbook.learning.winners import predict_win_probabilities
from boutbook.operators.corrections import prepare_sheet
from boutbook.queries.inputs import Inputs
from boutbook.sources.scratch import materialize

FIRST_HELD_OUT_YEAR = 2019


def predict_match_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the wrestler with the lower id wins each held-out bout."""
    return predict_win_probabilities(
        Inputs(spark, data_dir).cleaned(), FIRST_HELD_OUT_YEAR
    )


def impute_result_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the result type for held-out rows and all rows where it is missing."""
    return predict_types(Inputs(spark, data_dir).cleaned(), FIRST_HELD_OUT_YEAR)


def learn_same_wrestler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that two names sharing one part refer to the same wrestler."""
    return score_name_pairs(Inputs(spark, data_dir).cleaned(), FIRST_HELD_OUT_YEAR)


def wrestler_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wrestlers into three groups by win type: pin, wide margin or decision."""
    return cluster_wrestler_styles(Inputs(spark, data_dir).cleaned())
