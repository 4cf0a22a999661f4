"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes the SparkSession, the previous stage's output, and the input table directory. Its
output is checkpointed to Parquet and read back, so losing an executor recomputes at most one stage.

Every stage handles nulls in any column, empty and very long texts, duplicate rows and empty input,
and passes extra columns through unchanged. Three column names are reserved: mixing uses `topic`, if present,
instead of learning topics, and sharding adds `shard` and `slot`, overwriting any existing columns with those names.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, struct

from wearline.llm.decontamination import drop_contaminated
from wearline.llm.jaccard import jaccard_components
from wearline.llm.mixture import assign_shards, sample_mixture
from wearline.llm.toxicity import drop_toxic, fit_classifier
from wearline.sources.storage import new_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring at or above their language's toxicity threshold. Null text is scored as an empty string."""
    model, calibration = fit_classifier(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        spark.read.parquet(f"{sf_dir}/labels.parquet"),
    )
    return drop_toxic(docs, model, calibration)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Rows sharing an ID are deduplicated to the one whose text sorts last. Texts with no words and rows with
    a null ID are not clustered and are retained.
    """
    components = jaccard_components(docs)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(desc("row.text"))
    return (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an exact or fuzzy match of a benchmark passage. Null and empty texts are retained."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens to balance sources, languages and topics. Null is treated as its own category."""
    return sample_mixture(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a slot in one of 24 shards, each stratified to match the overall mixture."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each to `output_dir/<stage name>`, and return the final output."""
    output_dir = output_dir or new_scratch_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(
            f"{output_dir}/{name}"
        )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
