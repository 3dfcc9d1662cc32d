"""From raw documents to packed training windows, in five stages.

Each stage takes all documents that the one before it kept and is written as a
table before the next one starts, so a lost executor or a failed stage repeats
only its own work.  Every stage but the last returns the columns of the
documents, whatever they are; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm import language_id
from cloudtally.llm.decontamination import remove_benchmark
from cloudtally.llm.near_duplicates import near_duplicates
from cloudtally.llm.packing import pack
from cloudtally.llm.personal_data import mask_personal_data
from cloudtally.session import new_run_dir

LEAST_LANGUAGE_LEAD = 0.2  # of the way from an even share among the learned languages to certainty


def _recounted(documents: DataFrame) -> DataFrame:
    """Bring the character count, where there is one, in line with the text."""
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that are in no learned language for the most part.

    One learned language has nothing to be told from, and without any there is
    nothing to compare with; then all texts with a letter stay.
    """
    network = language_id.fit(docs)
    if network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    even = 1 / len(network.languages)
    return docs.filter(language_id.language_of(network)("text")["score"] >= even + LEAST_LANGUAGE_LEAD * (1 - even))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with its first ``doc_id``.

    Where rows share a ``doc_id`` or have none, each gets a key of its own, written once so that it stays the same.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        kept = near_duplicates(docs).filter("kept").select("doc_id")
        return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
    made = new_run_dir(spark, "document-rows")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    rows.write.parquet(made)
    rows = spark.read.schema(rows.schema).parquet(made)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text")))
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id")
            .join(rows.select("row", F.col("document.doc_id").alias("doc_id")), "row")
            .groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def cut_benchmark_phrases(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _recounted(remove_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recounted(mask_personal_data(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training windows."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", cut_benchmark_phrases),
    ("personal data", hide_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder."""
    docs, made = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{made}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{made}/{number}")
    return docs
