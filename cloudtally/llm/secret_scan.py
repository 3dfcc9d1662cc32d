"""Secret scanning over every historical version, with an incremental ledger.

A version's content is addressed by its SHA-256, so equal contents are one blob.
The ledger records the findings of each pair of a blob and a rule version; only
pairs it does not hold are scanned, once each.  Findings are then joined back to
every path and version that holds the blob.  All of it is SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudtally.session import new_run_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULE_VERSION = "1"
RULES = (
    Rule("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)


def _hits(rule: Rule, order: int) -> Column:
    """The rule's matches in ``content``: text before each since the last one, its length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split("content", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("content", pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all("content", pattern, F.lit(rule.group)).alias("part"))
    rows = F.transform(found, lambda x, i: F.struct(
        F.lit(order).alias("rule"), i.alias("at"), F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit"),
        (F.length(x["part"]) >= rule.least).alias("counts")))
    empty = F.expr("cast(array() AS array<struct<rule: int, at: int, gap: int, hit: int, counts: boolean>>)")
    return F.when(F.col("content").rlike(rule.pattern), rows).otherwise(empty)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob, findings`` for each row of ``blob, content`` with at least one secret; no blob may be repeated.

    ``findings`` lists ``start, rule, end`` in code points, by start and rule.
    """
    hits = blobs.select("blob", F.explode(F.concat(*(_hits(r, i) for i, r in enumerate(rules)))).alias("x")).select("blob", "x.*")
    ends = hits.withColumn("end", F.expr("sum(gap + hit) OVER (PARTITION BY blob, rule ORDER BY at)"))
    spans = ends.filter("counts").select("blob", F.struct((F.col("end") - F.col("hit")).alias("start"), "rule", "end").alias("span"))
    return spans.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("findings"))


def update_ledger(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                  rule_version: str = RULE_VERSION) -> DataFrame:
    """Scan what the ledger has not seen and return its new rows: ``blob, rule_version, findings``.

    ``versions`` has ``version_id, blob, content``.  A scanned blob without
    secrets gets a row with no findings, so it is not scanned again.  An empty
    table gives no rows.
    """
    keyed = versions.withColumn("carrier", F.xxhash64("version_id"))  # never NULL
    unseen = keyed.groupBy("blob").agg(F.min("carrier").alias("carrier"))
    if ledger is not None:
        unseen = unseen.join(ledger.filter(F.col("rule_version") == rule_version).select("blob").distinct(), "blob", "left_anti")
    carried = keyed.select("carrier", "blob", "content").join(unseen.hint("shuffle_hash"), ["carrier", "blob"])
    carried = carried.dropDuplicates(["carrier", "blob"])  # a version row may be repeated
    found = scan_blobs(carried.select("blob", "content"), rules)
    empty = F.expr("cast(array() AS array<struct<start: bigint, rule: int, end: bigint>>)")
    return (unseen.select("blob").join(found, "blob", "left")
            .select("blob", F.lit(rule_version).alias("rule_version"), F.coalesce("findings", empty).alias("findings")))


def find_secrets(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, findings`` for every document, from the ledger and what it lacked.

    Each document counts as one version; NULL text is empty and has no findings,
    and rows that repeat a text or a ``doc_id`` get the findings of their own
    text.  New ledger rows are written once to the shared folder.  Other columns
    are not read.
    """
    spark = documents.sparkSession
    content = F.coalesce("text", F.lit(""))
    versions = documents.select(F.col("doc_id").alias("version_id"), F.sha2(content, 256).alias("blob"), content.alias("content"))
    folder = new_run_dir(spark, "secret-ledger")
    new = update_ledger(versions, ledger, rules)
    new.write.parquet(folder)
    known = spark.read.schema(new.schema).parquet(folder)
    if ledger is not None:
        known = known.union(ledger.filter(F.col("rule_version") == RULE_VERSION).select(*known.columns))
    return (versions.select(F.col("version_id").alias("doc_id"), "blob")
            .join(known.filter("size(findings) > 0").select("blob", "findings"), "blob", "left")
            .select("doc_id", F.coalesce("findings", F.expr("cast(array() AS array<struct<start: bigint, rule: int, end: bigint>>)")).alias("findings")))
