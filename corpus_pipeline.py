"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables, and returns what
it keeps with the columns of documents; the last one returns packed pieces. ``run`` writes
each stage's result to shared storage and starts the next one from there, so a lost executor
costs the work of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import contamination, lsh_forest, packing, surrogates, toxicity
from tidewater.llm.queries import SURROGATE_KEY
from tidewater.llm.tokens import vocabulary
from tidewater.session import scratch_path


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, follows a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def _with_own_columns(docs: DataFrame, results: set[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What the step keeps, with the columns of ``docs``, also those named like a result of the step."""
    clashes = {x: f"__kept_{x}" for x in docs.columns if x.lower() in results}
    return step(docs.withColumnsRenamed(clashes)).select(*(F.col(f"`{clashes.get(x, x)}`").alias(x) for x in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, does not reject."""
    weights = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _with_own_columns(docs, {"score", "predicted", "offending"}, lambda x: toxicity.score(x, weights).filter("predicted = 0"))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return lsh_forest.distinct_texts(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """No contaminated documents, and no benchmark passages in the others."""
    return _measured(contamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Surrogates for the personal data in all documents."""
    return _measured(_with_own_columns(docs, {"n_entities"}, lambda x: surrogates.replace(x, SURROGATE_KEY)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 2048 ids, as one row for each piece of a document."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_similar),
    ("benchmark overlap", drop_benchmark),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
