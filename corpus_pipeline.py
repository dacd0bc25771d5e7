"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and can also run as a standalone job. The four
filter stages preserve all input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from boutbook.llm.batches import limit_arrow_batches
from boutbook.llm.decontamination import drop_contaminated
from boutbook.llm.exact_dedup import drop_exact_copies
from boutbook.llm.near_dedup import drop_near_copies
from boutbook.llm.queries import (
    TOXICITY_THRESHOLD,
    train_toxicity_lexicon,
    pack_documents,
)
from boutbook.llm.toxicity import drop_toxic
from boutbook.queries.inputs import Inputs
from boutbook.sources.scratch import new_output_path, working_space
from boutbook.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``.

    A score equal to the threshold counts as toxic. Null and empty texts are kept, long texts are
    scored without truncation, and duplicate rows are kept or dropped together. Empty input gives
    empty output, and extra columns are neither read nor modified. If training yields no terms,
    nothing is dropped and a warning is emitted.
    """
    limit_arrow_batches(spark)
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest.

    Ties are broken by smallest id (nulls last), and only one of any identical rows is kept. Null,
    empty and blank texts form one group, and long texts are compared without truncation. Empty
    input gives empty output, and extra columns are neither read nor modified.
    """
    limit_arrow_batches(spark)
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each group of near duplicates.

    Only one of any tied or identical rows is kept. Texts without words, including nulls, are all
    kept, and long texts are compared without truncation. Empty input gives empty output, and extra
    columns are neither read nor modified.
    """
    limit_arrow_batches(spark)
    return drop_near_copies(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``.

    Null and empty texts are kept, long texts are searched without truncation, and duplicate rows
    are kept or dropped together. Empty input gives empty output, and extra columns are neither
    read nor modified.
    """
    limit_arrow_batches(spark)
    return drop_contaminated(docs, Inputs(spark, sf_dir).table("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and assign each a position in a training sequence.

    A null or empty text yields only the end-of-text token, and long texts span multiple sequences.
    Duplicate rows are packed separately, and ties in length are broken by a seeded hash. Empty
    input gives empty output, and extra columns are dropped.
    """
    limit_arrow_batches(spark)
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing results between them as Parquet."""
    output_dir = new_output_path(spark, "corpus")
    docs = Inputs(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        with working_space(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
