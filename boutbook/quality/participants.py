"""Participant data quality checks and counts for a sheet with name keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    struct,
    when,
    zeroifnull,
)

from boutbook.functions.ids import row_hash
from boutbook.operators.participants import appearances, side_key, variants
from boutbook.scale.joins import lookup
from boutbook.schemas import BRACKET_KEY, PARTICIPANT_KEY, SIDES, VARIANT_KEY
from boutbook.sources.scratch import materialize

# 2**14 registers give an 8 KB HyperLogLog sketch with a standard error of 0.8%.
SKETCH_PRECISION = 14


def count_variants(sheet: DataFrame) -> DataFrame:
    """Return the number of ``variants`` per participant."""
    return variants(sheet).groupBy(*PARTICIPANT_KEY).agg(count("*").alias("variants"))


def find_conflicts(sheet: DataFrame) -> DataFrame:
    """Find participants with multiple seeds or wrestler ids, counting null as a distinct value."""
    by_variant = (
        appearances(sheet)
        .groupBy(*VARIANT_KEY)
        .agg(F.min("match_id").alias("match_id"))
    )
    by_variant = materialize(by_variant)
    # Distinct counts are expensive, so compute them only for the few conflicting keys.
    conflicting_keys = by_variant.groupBy(*PARTICIPANT_KEY).count().filter("count > 1")
    return (
        lookup(by_variant, conflicting_keys, PARTICIPANT_KEY, "left_semi")
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            count("*").alias("variants"),
            _count_distinct_with_null("seed").alias("seed_values"),
            _count_distinct_with_null("wrestler_id").alias("id_values"),
            F.min("match_id").alias("first_match_id"),
        )
    )


def _count_distinct_with_null(column: str) -> Column:
    return count_distinct(column) + F.max(isnull(column).cast("long"))


def measure_link_fanout(sheet: DataFrame) -> DataFrame:
    """Return rows that would fan out when joined to observed participants, and by what factor."""
    conflicts = count_variants(sheet).filter("variants > 1")
    for side in SIDES:
        sheet = lookup(sheet, conflicts, side_key(side))
        sheet = sheet.withColumn(f"{side}_variants", F.expr("coalesce(variants, 1)"))
        sheet = sheet.drop("variants")
    return sheet.selectExpr(
        "match_id",
        "w_name",
        "l_name",
        "w_variants",
        "l_variants",
        "w_variants * l_variants AS linked_rows",
    ).filter("linked_rows > 1")


def find_shared_ids(sheet: DataFrame) -> DataFrame:
    """Find all appearances of wrestler ids that map to more than one name."""
    appearances_with_id = appearances(sheet).filter("wrestler_id IS NOT NULL")
    shared_ids = (
        appearances_with_id.groupBy("wrestler_id")
        .agg(count_distinct("name").alias("name_count"))
        .filter("name_count > 1")
    )
    details = appearances_with_id.select(
        "wrestler_id", "match_id", "side", "name", "school", "year"
    )
    return lookup(details, shared_ids, ["wrestler_id"], "inner")


def find_duplicate_seeds(sheet: DataFrame) -> DataFrame:
    """Find seeds assigned to multiple wrestlers in a bracket. Seeds below 1 mean unseeded."""
    return (
        appearances(sheet)
        .filter("seed >= 1")
        .dropna(subset=[*BRACKET_KEY, "name"])
        .groupBy(*BRACKET_KEY, "seed")
        .agg(
            count_distinct(struct("name", "school")).alias("holders"),
            count_distinct("match_id").alias("match_ids"),
        )
        .filter("holders > 1")
    )


def count_rows_by_step(sheet: DataFrame) -> DataFrame:
    """Count rows after each step from matches to participants, per year and in total."""
    by_variant = (
        appearances(sheet)
        .groupBy(*VARIANT_KEY)
        .agg(
            count_if("is_winner").alias("wins"),
            F.expr("any(NOT is_winner) AS has_lost"),
        )
    )
    count_exprs = {
        "match_rows": "sum(wins)",
        "winner_variants": "count_if(wins > 0)",
        "loser_variants": "count_if(has_lost)",
        "stacked_rows": "count_if(wins > 0) + count_if(has_lost)",
        "observed": "count(*)",
        "by_key": "1L",
    }
    by_participant = by_variant.groupBy(*PARTICIPANT_KEY).agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
    )
    # Every key includes the year, so distinct counts are additive across years.
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in count_exprs]
    return _with_total(by_participant.groupBy("year").agg(*sum_exprs), sum_exprs)


def estimate_distinct_counts(sheet: DataFrame) -> DataFrame:
    """Estimate distinct participants and wrestler ids, shuffling only a few sketches per task."""
    sketch_keys = {
        "participants": row_hash(PARTICIPANT_KEY),
        "wrestler_ids": when(col("wrestler_id").isNotNull(), row_hash(["wrestler_id"])),
    }
    by_year = (
        appearances(sheet)
        .select(
            "year", "is_winner", *(key.alias(name) for name, key in sketch_keys.items())
        )
        .groupBy("year")
        .agg(
            count_if("is_winner").alias("match_rows"),
            *(
                hll_sketch_agg(name, SKETCH_PRECISION).alias(name)
                for name in sketch_keys
            ),
        )
    )
    total_exprs = [zeroifnull(F.sum("match_rows")).alias("match_rows")]
    total_exprs += [hll_union_agg(name).alias(name) for name in sketch_keys]
    return _with_total(by_year, total_exprs).withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_keys}
    )


def _with_total(by_year: DataFrame, total_exprs: list[Column]) -> DataFrame:
    total = by_year.agg(*total_exprs).selectExpr(
        "true AS is_total", "int(NULL) AS year", "*"
    )
    return by_year.selectExpr("false AS is_total", "*").unionByName(total)
