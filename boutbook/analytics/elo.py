"""Elo ratings that are updated once per season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from boutbook.operators.matches import get_distinct_bouts
from boutbook.scale.joins import lookup
from boutbook.schemas import DOUBLE, INT, LONG, record
from boutbook.sources.files import Folder
from boutbook.sources.scratch import temporary_path
from boutbook.sources.tables import create_local_dataframe

SEASON_RATING_SCHEMA = record(
    wrestler_id=DOUBLE,
    year=INT,
    bouts=LONG,
    wins=LONG,
    rating_before=DOUBLE,
    rating_after=DOUBLE,
)


def compute_season_ratings(
    sheet: DataFrame, initial_rating: float = 1500.0, k_factor: float = 32.0
) -> DataFrame:
    """Compute each wrestler ID's Elo rating before and after every year in which they competed.

    Each year depends on earlier ratings, so years are processed sequentially. Ratings are
    partitioned by the wrestler's next season, so each iteration reads only the bouts and ratings
    it needs.
    """
    spark = sheet.sparkSession
    temp_dir = temporary_path(spark)
    pair_counts = (
        get_distinct_bouts(sheet, "year").groupBy("winner", "loser", "year").count()
    )
    pairs = _write_by_year(pair_counts, f"{temp_dir}/pairs")
    seasons = _write_by_year(_aggregate_seasons(pairs), f"{temp_dir}/seasons")

    def read_ratings(next_year: int | str) -> DataFrame:
        if not Folder(spark, f"{temp_dir}/ratings").count(f"*/next_year={next_year}"):
            return create_local_dataframe(spark, [], SEASON_RATING_SCHEMA)
        return spark.read.schema(SEASON_RATING_SCHEMA).parquet(
            f"{temp_dir}/ratings/*/next_year={next_year}"
        )

    for year in sorted(row.year for row in seasons.select("year").distinct().collect()):
        year_pairs, year_seasons = (
            df.filter(f"year = {year}") for df in (pairs, seasons)
        )
        ratings = _compute_year_ratings(
            read_ratings(year), year_pairs, year_seasons, initial_rating, k_factor
        )
        ratings.write.partitionBy("next_year").parquet(f"{temp_dir}/ratings/{year}")
    return read_ratings("*")


def _write_by_year(df: DataFrame, path: str) -> DataFrame:
    df.hint("rebalance", "year").write.partitionBy("year").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _aggregate_seasons(pairs: DataFrame) -> DataFrame:
    career_window = Window.partitionBy("wrestler_id").orderBy("year")
    unpivot_expr = "stack(2, winner, count, loser, 0L) AS (wrestler_id, won)"
    return (
        pairs.selectExpr(unpivot_expr, "year", "count")
        .groupBy("wrestler_id", "year")
        .agg(F.sum("count").alias("bouts"), F.sum("won").alias("wins"))
        .withColumn("next_year", lead("year").over(career_window))
    )


def _compute_year_ratings(
    previous_ratings: DataFrame,
    pairs: DataFrame,
    seasons: DataFrame,
    initial_rating: float,
    k_factor: float,
) -> DataFrame:
    """Compute one year's ratings, starting from each wrestler's previous season's rating."""
    starting_ratings = previous_ratings.selectExpr(
        "wrestler_id", "rating_after AS rating"
    )
    for side in ("winner", "loser"):
        side_ratings = starting_ratings.withColumnRenamed("rating", f"{side}_rating")
        pairs = lookup(pairs, side_ratings, {side: "wrestler_id"})
    rating_diff = f"coalesce(loser_rating, {initial_rating}D) - coalesce(winner_rating, {initial_rating}D)"
    expected_wins_expr = f"count / (1 + pow(10, ({rating_diff}) / 400)) AS share"
    expected_wins = pairs.selectExpr("*", expected_wins_expr).selectExpr(
        "stack(2, winner, share, loser, count - share) AS (wrestler_id, expected)"
    )
    rating_before = f"coalesce(max(rating), {initial_rating}D)"
    return (
        seasons.unionByName(starting_ratings, allowMissingColumns=True)
        .unionByName(expected_wins, allowMissingColumns=True)
        .groupBy("wrestler_id")
        .agg(
            expr("max(year) AS year"),
            expr("max(bouts) AS bouts"),
            expr("max(wins) AS wins"),
            expr(f"{rating_before} AS rating_before"),
            expr(
                f"{rating_before} + {k_factor}D * (max(wins) - sum(expected)) AS rating_after"
            ),
            expr("max(next_year) AS next_year"),
        )
    )
