"""From raw documents to a training mix: score, de-duplicate, decontaminate, mask secrets, mix sources.

``run(spark, folder)`` takes ``documents.parquet``, ``labels.parquet`` and
``benchmark.parquet`` from the folder. Every stage works on all that the one
before kept, and each result is written to the shared checkpoint folder, so a
lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.decontaminate import without_leaks
from tickfold.llm.mixing import mix_sources
from tickfold.llm.quality import fit_quality, score_quality
from tickfold.llm.secrets import without_secrets
from tickfold.llm.similar import similar_documents
from tickfold.operators.joins import join_by_size, materialize

# Documents whose probability of good quality is lower go.
LEAST_QUALITY = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; null and empty texts are scored like others."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model, ["row"])
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; null and empty texts have no duplicates."""
    groups = similar_documents(docs)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return join_by_size(docs, copies, "doc_id", how="left_anti").select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of evaluation items; documents that mostly consist of them go."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return without_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, and how many ``copies`` of each; an input column of that name is replaced."""
    rows = F.struct(*[name for name in docs.columns if name != "copies"]).alias("row")
    mixed = mix_sources(docs.select(rows, "doc_id", "text", "source"), ["row"])
    return mixed.where("copies > 0").select("row.*", "copies")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", uncontaminated_documents),
    ("secrets", masked_documents),
    ("source mix", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
