"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the input columns, regardless of their names.
Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from crosswake.llm import (
    boilerplate,
    decontamination,
    near_duplicates,
    packing,
    queries,
    toxicity,
)
from crosswake.llm.batches import set_default_arrow_batch_size
from crosswake.sources.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Classification uses only the text, so duplicate rows get the same result. Null text is
    treated as empty.
    """
    set_default_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across sites and recompute `n_chars`. No documents are dropped.

    Exact duplicate documents count once, so their text survives for the next stage to deduplicate.
    Null text stays null, and a null source is not counted as a site.
    """
    stripped = boilerplate.remove_boilerplate(
        docs, boilerplate.BoilerplateRule(count_copies_once=True)
    )
    if "n_chars" not in docs.columns:
        return stripped
    return stripped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id from each near-duplicate cluster.

    Rows with blank text or a null id are not clustered.
    """
    set_default_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows with null or empty text are kept."""
    set_default_arrow_batch_size(spark)
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences. Null or empty text yields only the EOS token."""
    set_default_arrow_batch_size(spark)
    return packing.pack_pieces(
        packing.split_into_pieces(docs, queries.default_tokenizer_file())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet to shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
