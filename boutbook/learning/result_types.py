"""Predict a match's result type from its score, time and notes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, expr, lit, when

from boutbook.sources.scratch import materialize_measured

# Match result types, most common first.
RESULT_TYPES = ["dec", "fall", "maj", "tech", "for", "def", "dq"]

FEATURE_EXPRESSIONS = {
    "scored": "int(w_score - l_score IS NOT NULL)",
    "margin": "least(greatest(coalesce(w_score - l_score, 0), -100), 100)",
    "clocked": "int(coalesce(min, sec) IS NOT NULL)",
    "overtime": "int(coalesce(ot, '') <> '')",
    "unopposed": "int(coalesce(l_first, l_last) IS NULL)",
    "annotated": "int(coalesce(type_notes, '') <> '')",
}
NOTE_HASH_BUCKETS = 128


def predict_types(matches_df: DataFrame, from_year: int) -> DataFrame:
    """Train a decision tree on labelled rows before ``from_year`` and classify all other rows."""
    result_types = lit(RESULT_TYPES)
    features_df = matches_df.select(
        "match_id",
        "year",
        when(col("type").isin(RESULT_TYPES), col("type")).alias("known_type"),
        "type_notes",
        *(
            expr(expression).alias(name)
            for name, expression in FEATURE_EXPRESSIONS.items()
        ),
    )
    is_training = col("known_type").isNotNull() & (col("year") < from_year).eqNullSafe(
        True
    )
    train_df, metrics = materialize_measured(
        features_df.filter(is_training)
        .groupBy("known_type", "type_notes", *FEATURE_EXPRESSIONS)
        .count(),
        rows=count("*"),
    )

    inference_df = features_df.filter(~is_training)
    if metrics["rows"]:
        label_metadata = {"ml_attr": {"type": "nominal", "vals": RESULT_TYPES}}
        label = array_position(result_types, col("known_type")) - 1.0
        labelled_df = train_df.select(
            "*", label.alias("label", metadata=label_metadata)
        )
        inference_df = _build_pipeline().fit(labelled_df).transform(inference_df)
    else:
        inference_df = inference_df.withColumn("prediction", lit(0))
    predicted_type = result_types[col("prediction").cast("int")]
    return inference_df.select(
        "match_id", "year", "known_type", predicted_type.alias("predicted_type")
    )


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["type_notes"],
                outputCol="note",
                numFeatures=NOTE_HASH_BUCKETS,
            ),
            VectorAssembler(
                inputCols=[*FEATURE_EXPRESSIONS, "note"], outputCol="features"
            ),
            DecisionTreeClassifier(weightCol="count", maxDepth=8, maxBins=256, seed=0),
        ]
    )
