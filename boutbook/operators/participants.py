"""Derive participants from a sheet with name keys, and link each match to its two participants."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
)

from boutbook.functions.ids import fingerprint, row_hash, stable_uuid
from boutbook.functions.text import quoted
from boutbook.scale.fanout import lookup_in_tiles
from boutbook.scale.joins import with_key_exists_flag, lookup
from boutbook.scale.sieve import fits_broadcast, lookup_few, build_bloom_predicates
from boutbook.schemas import PARTICIPANT_KEY, SIDES, VARIANT_KEY
from boutbook.session import spares_disk
from boutbook.sources.scratch import materialize, materialize_measured
from boutbook.sources.tables import union_all

# Keys with more variants than this are skewed: their join fan-out would overload individual tasks.
CROWDED_VARIANTS = 16


def appearances(sheet: DataFrame) -> DataFrame:
    """Unpivot each match into two rows, one per ``side``, in a single scan.

    Each ``w_x`` and ``l_x`` pair becomes a single column ``x``; the other columns are repeated.
    """
    columns = sheet.columns
    base_names = [
        name[2:]
        for name in columns
        if name.startswith("w_") and f"l_{name[2:]}" in columns
    ]
    side_columns = {f"{side}_{name}" for side in SIDES for name in base_names}
    return sheet.selectExpr("*", "explode(array('w', 'l')) AS side").selectExpr(
        *(quoted(name) for name in columns if name not in side_columns),
        "side",
        "side = 'w' AS is_winner",
        *(
            f"if(side = 'w', {quoted('w_' + name)}, {quoted('l_' + name)}) AS {quoted(name)}"
            for name in base_names
        ),
    )


def side_key(side: str) -> dict[str, str]:
    """Map one side's join key columns in the sheet to the participant key columns."""
    return dict(
        zip((f"{side}_name", f"{side}_school", "weight", "year"), PARTICIPANT_KEY)
    )


def participant_id(key: Sequence[str] = PARTICIPANT_KEY) -> Column:
    """Build a deterministic participant id from the ``key`` columns: name, school, weight, year."""
    return stable_uuid("participant", key)


def get_variants_by_side(sheet: DataFrame) -> DataFrame:
    """Return the distinct participant variants for each side (winner and loser)."""
    return appearances(sheet).select("side", *VARIANT_KEY).distinct()


def variants(sheet: DataFrame) -> DataFrame:
    """Return the distinct (name, school, weight, year, seed, wrestler id) across both sides."""
    return appearances(sheet).select(*VARIANT_KEY).distinct()


def observed_participants(sheet: DataFrame) -> DataFrame:
    """Return each variant with its own id, so a wrestler with two seeds appears twice."""
    return variants(sheet).withColumn(
        "participant_id", stable_uuid("variant", VARIANT_KEY)
    )


def build_keyed_participants(sheet: DataFrame) -> DataFrame:
    """Return one row per (name, school, weight, year), with its minimum seed and wrestler id."""
    return (
        appearances(sheet)
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.min("seed").alias("seed"),
            F.min("wrestler_id").alias("wrestler_id"),
            count("*").alias("appearances"),
        )
        .withColumn("participant_id", participant_id())
    )


@spares_disk
def link_observed(
    sheet: DataFrame, participants: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Add participant ids for ``sides``, returning one row per match and combination of variants.

    Matches with skewed keys are distributed across the cluster before the join fans them out. If
    ``participants`` is too large to broadcast, a fingerprint check first determines whether it
    contains every variant in the sheet. If so, only keys with multiple variants are joined.
    """
    participants = materialize(participants)
    if not fits_broadcast(participants):
        sheet = materialize(sheet)
        if _contains_all_variants(participants, sheet, sides):
            return link_variants(sheet, participants, sides)
    variant_counts = participants.groupBy(*PARTICIPANT_KEY).count()
    return _link(
        sheet, participants, sides, variant_counts.agg(F.max("count")).first()[0]
    )


def _contains_all_variants(
    participants: DataFrame, sheet: DataFrame, sides: Sequence[str]
) -> bool:
    """Check whether ``participants`` contains every variant on ``sides`` with its derived id."""
    side_keys = {
        side: (*side_key(side), f"{side}_seed", f"{side}_wrestler_id") for side in SIDES
    }
    key_types = list(map(dict(participants.dtypes).get, VARIANT_KEY))
    compatible_sides = [
        side
        for side in SIDES
        if list(map(dict(sheet.dtypes).get, side_keys[side])) == key_types
    ]
    if not (
        sides
        and set(sides) <= set(compatible_sides)
        and key_types[-2:] == ["double", "double"]
    ):
        return False

    def get_sheet_fingerprints(selected_sides: Sequence[str]) -> DataFrame:
        return sheet.select(
            inline(array(*(fingerprint(side_keys[side]) for side in selected_sides)))
        )

    normalized_columns = {name: col(name) + 0 for name in ("seed", "wrestler_id")}
    has_derived_id = col("participant_id").cast("string") == stable_uuid(
        "variant", VARIANT_KEY
    )
    known_variants = participants.withColumns(normalized_columns).filter(has_derived_id)
    known_variants = known_variants.select(inline(array(fingerprint(VARIANT_KEY))))
    # Fast path: checksums detect an exact match with the sheet without shuffling the participants.
    if _checksum(known_variants) == _checksum(
        get_sheet_fingerprints(compatible_sides).distinct()
    ):
        return True
    combined = union_all(
        get_sheet_fingerprints(sides), known_variants.withColumn("held", lit(True))
    )
    coverage = combined.groupBy("high", "low").agg(F.max("held").alias("held"))
    return coverage.filter("held IS NULL").isEmpty()


def _checksum(fingerprints: DataFrame) -> Row:
    """Compute an order-independent 128-bit checksum of a set of fingerprints."""
    return fingerprints.agg(bit_xor("high"), bit_xor("low")).first()


def _link(
    sheet: DataFrame,
    participants: DataFrame,
    sides: Sequence[str],
    max_variants: int | None,
) -> DataFrame:
    def join_participant_ids(
        df: DataFrame, join_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        for side in sides:
            side_id = col("participant_id").alias(f"{side}_participant_id")
            df = join_fn(
                df, participants.select(*PARTICIPANT_KEY, side_id), side_key(side)
            )
        return df

    if (max_variants or 0) <= CROWDED_VARIANTS:
        return join_participant_ids(sheet, lookup)
    variant_counts = participants.groupBy(*PARTICIPANT_KEY).count()
    skewed_keys = materialize(variant_counts.filter(col("count") > CROWDED_VARIANTS))
    flags = [f"_{side}_crowded" for side in sides]
    for side, flag in zip(sides, flags):
        sheet = with_key_exists_flag(sheet, skewed_keys, side_key(side), flag)
    is_skewed = expr(" OR ".join(flags))
    skewed_matches = join_participant_ids(
        sheet.filter(is_skewed).drop(*flags), lookup_in_tiles
    )
    return join_participant_ids(sheet.filter(~is_skewed).drop(*flags), lookup).union(
        skewed_matches
    )


def _link_sparse(
    sheet: DataFrame,
    participants: DataFrame,
    sides: Sequence[str],
    max_variants: int | None,
) -> DataFrame:
    """Return the same rows as :func:`_link`, joining only the sides that pass a Bloom filter.

    Both sides rarely pass, so few matches are shuffled twice or after fanning out.
    """
    bloom_predicates = build_bloom_predicates(
        sheet, participants, *map(side_key, sides)
    )
    if not bloom_predicates:
        return _link(sheet, participants, sides, max_variants)
    # Bitmask with one bit per side, set if that side needs a join.
    join_mask = sum(
        predicate.cast("int") * 2**bit for bit, predicate in enumerate(bloom_predicates)
    )
    candidates = materialize(sheet.withColumn("_joins", join_mask).filter("_joins > 0"))
    linked_subsets = []
    for mask in range(1, 2 ** len(sides)):
        subset = candidates.filter(col("_joins") == mask).drop("_joins")
        join_sides = [side for bit, side in enumerate(sides) if mask >> bit & 1]
        linked_subsets.append(_link(subset, participants, join_sides, max_variants))
    return union_all(*linked_subsets, sheet.filter(join_mask == 0))


def link_variants(
    sheet: DataFrame, participants: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Like :func:`link_observed`, for materialized ``participants`` derived from this sheet.

    Each side's variant and id can be computed from its row. Only the few keys with multiple
    variants are joined, so only their rows of the wide sheet are shuffled.
    """
    # Hash collisions are harmless: they only cause extra keys to be joined.
    hashed = participants.withColumn("_hash", row_hash(PARTICIPANT_KEY))
    duplicate_hashes = materialize(hashed.groupBy("_hash").count().filter("count > 1"))
    multi_variant = lookup_few(hashed, duplicate_hashes, ["_hash"], "inner").drop(
        "_hash"
    )
    multi_variant, metrics = materialize_measured(
        multi_variant, variants=F.max("count")
    )
    linked = _link_sparse(sheet, multi_variant, sides, metrics["variants"])
    for side in sides:
        # Adding zero normalizes -0.0 to 0.0, as grouping did for the participants.
        normalized_columns = {
            f"_{name}": col(f"{side}_{name}") + 0 for name in ("seed", "wrestler_id")
        }
        id_column = f"{side}_participant_id"
        derived_id = stable_uuid("variant", [*side_key(side), *normalized_columns])
        linked = linked.withColumns(normalized_columns).withColumn(
            id_column, coalesce(id_column, derived_id)
        )
    return linked.drop(*normalized_columns)


def with_keyed_participant_ids(sheet: DataFrame) -> DataFrame:
    """Add the :func:`build_keyed_participants` ids for both sides, without a join or extra rows."""
    return sheet.withColumns(
        {
            f"{side}_participant_id": participant_id(list(side_key(side)))
            for side in SIDES
        }
    )


def fill_wrestler_ids(sheet: DataFrame) -> DataFrame:
    """Add ``w_wrestler_id_filled`` and ``l_wrestler_id_filled``.

    A side with a name but no id gets its participant's wrestler id, if exactly one is known. Only
    participants with a missing id to fill are joined, which keeps the lookup table small.
    """
    known_ids = (
        appearances(sheet)
        .filter("name IS NOT NULL")
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.min("wrestler_id").alias("known_id"),
            expr(
                "min(wrestler_id) = max(wrestler_id) AND any(wrestler_id IS NULL) AS fills"
            ),
        )
        .filter("fills")
        .drop("fills")
    )
    for side in SIDES:
        id_column = f"{side}_wrestler_id"
        sheet = lookup(sheet, known_ids, side_key(side))
        sheet = sheet.withColumn(f"{id_column}_filled", coalesce(id_column, "known_id"))
        sheet = sheet.drop("known_id")
    return sheet
