"""The corpus operators applied to whole tables, each result as one flat table.

Every function takes the session and the folder that holds ``documents.parquet``
and, where it is used, ``benchmark.parquet``, ``labels.parquet`` or
``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm import html_text, language_id, quality_classifier, secret_scan
from cloudtally.llm.decontamination import benchmark_occurrences
from cloudtally.llm.lexical_search import search
from cloudtally.llm.near_duplicates import near_duplicates
from cloudtally.llm.packing import pack
from cloudtally.llm.personal_data import KINDS, find_personal_data
from cloudtally.llm.quality_rules import quality_rules
from cloudtally.llm.similar_fingerprints import similar_fingerprints
from cloudtally.llm.training_order import read_from, training_order, write_shards
from cloudtally.llm.whitening import whiten
from cloudtally.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _written(spans: str, kinds: list[str], kind: str) -> Column:
    """A list of spans as ``kind:start:end,...`` text."""
    names = "array({})".format(", ".join(f"'{k}'" for k in kinds))
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', {names}[x.{kind}], x.start, x.end)), ',')")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its make-up is that of a language."""
    return quality_rules(_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as token sequences in training order, read back from the shards they are written to."""
    shards = new_run_dir(spark, "training-shards")
    write_shards(training_order(_table(spark, folder, "documents")), shards)
    return read_from(spark, shards)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents, held_out = _table(spark, folder, "documents"), language_id.held_out()
    found = language_id.identify_languages(documents, language_id.fit(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that every document is of good quality, learned from labels that are not held out."""
    documents, held_out = _table(spark, folder, "documents"), language_id.held_out()
    network = quality_classifier.fit(documents, _table(spark, folder, "labels").filter(~held_out))
    return quality_classifier.score_quality(documents, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    return html_text.extract_text(pages, html_text.fit(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(patterns, x -> x.kind = {i})) AS bigint)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written("patterns", list(KINDS), "kind"), 256).alias("base_sha256"),
                        _written("spans", list(KINDS), "kind").alias("spans"))


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in phrases of benchmark items, and of which items."""
    found = benchmark_occurrences(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = "aggregate(spans, 0L, (n, x) -> x - n)"  # end minus begin, summed with alternating signs
    return found.selectExpr("doc_id", "n_words", f"{hit} AS n_hit", "cast(size(items) AS bigint) AS n_items",
                            "sha2(array_join(items, ','), 256) AS items_sha256", "size(items) > 0 AS contaminated")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training windows of 4096 tokens."""
    return pack(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the three general kinds, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secret_scan.RULES]
    found = found.withColumn("general", F.expr("filter(findings, x -> x.rule < 3)"))
    counts = [F.expr(f"cast(size(filter(general, x -> x.rule = {i})) AS bigint)").alias(f"n_{k}") for i, k in enumerate(kinds[:3])]
    return found.select("doc_id", *counts, F.sha2(_written("general", kinds, "rule"), 256).alias("base_sha256"),
                        _written("findings", kinds, "rule").alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight greatest principal components of them all, at unit variance.

    Entries become whole numbers, 1024 to the unit.  Embeddings with a NULL or
    non-finite entry are left out.
    """
    finite = "forall(embedding, c -> c IS NOT NULL AND abs(c) < double('infinity'))"
    whole = "transform(embedding, c -> floor(1024 * cast(c AS double)) + 100000)"
    return whiten(_table(spark, folder, "embeddings").filter(finite).selectExpr("vec_id", f"{whole} AS vector"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of those with similar ones."""
    return similar_fingerprints(_table(spark, folder, "documents"))
