"""Token sequences in training order, as fixed-stride shards.

The texts' token ids form sequences of one length.  Each sequence gets a dense
number, and a keyed Feistel permutation of those numbers gives its slot in the
training order: a bijection that needs no sort key per row and no shuffle of the
whole corpus to be drawn.  The permutation works on the smallest even number of
bits that holds all numbers; a result beyond the last is permuted again
(cycle-walking) until it lies inside.

Slots are dealt in ranges to shards, and one task writes each shard.  Every
record has the same number of bytes and every shard but the last the same number
of records, so slot ``s`` is record ``s % per_shard`` of shard ``s // per_shard``,
and reading resumes there without opening the shards before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm.tokens import task_tokens, vocabulary_file
from cloudtally.session import new_run_dir

SEQUENCE = 2048
PER_SHARD = 4096
PADDING = 0
ROUNDS = 6
MOST_TASKS = 20_000  # beyond it, a task writes several shards in turn


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Map ``0..count-1`` one to one onto itself, in an order that the key decides."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        out[walking] = (left << half) | right
        walking = out >= np.uint64(count)
    return out.astype(np.int64)


def _sequences(documents: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """The texts of each task as one stream of ids, cut into sequences; the last is padded."""
    schema = pa.schema([("task", pa.int32()), ("number", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.int32()), ("tokens", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        rest, owners = np.zeros(0, np.uint32), []  # owners: (doc_id, tokens it still has in the rest)

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal number, owners
            made = []
            for at in range(0, len(ids), length):
                part, room, held = ids[at : at + length], length, []
                while room and owners:
                    doc_id, left = owners[-1]
                    held.append(doc_id)
                    used = min(left, room)
                    room -= used
                    owners[-1] = (doc_id, left - used)
                    if left == used:
                        owners.pop()
                padded = np.full(length, PADDING, "<u4")
                padded[: len(part)] = part
                made.append((task, number, held, len(part), padded.astype("<u2").tobytes()))
                number += 1
            return pa.record_batch(list(zip(*made)) or [[] for _ in schema], schema=schema)

        with task_tokens(vocabulary) as tokens:
            if len(tokens.ends_word) > 1 << 16:
                raise ValueError("records hold 16-bit ids; the vocabulary has more")
            for batch in batches:
                encoded = zip(batch["doc_id"].to_pylist(), tokens.documents(batch["text"]))
                while some := list(islice(encoded, 256)):
                    owners = [*((doc_id, len(part)) for doc_id, part in reversed(some)), *owners]
                    ids = np.concatenate([rest, *(part for _, part in some)])
                    whole = len(ids) // length * length
                    yield rows(ids[:whole])
                    rest = ids[whole:]
        if len(rest):
            yield rows(rest)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "task int, number long, doc_ids array<long>, n_tokens int, tokens binary")


def training_order(documents: DataFrame, key: int = 0, vocabulary: str | None = None,
                   length: int = SEQUENCE, per_shard: int = PER_SHARD) -> DataFrame:
    """``slot, shard, doc_ids, n_tokens, tokens`` for every sequence, ordered by slot within each shard.

    ``tokens`` holds ``length`` little-endian unsigned 16-bit ids, padded after
    ``n_tokens``.  A NULL or empty text is one end-of-text id.  An empty table
    has no sequences.  Other columns are not read.
    """
    spark = documents.sparkSession
    cut = _sequences(documents, vocabulary_file(vocabulary), length)
    folder = new_run_dir(spark, "training-order")
    # All tokens lie here once more until the shards are written, so they are packed tightly.
    cut.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "5").parquet(folder)
    cut = spark.read.schema(cut.schema).parquet(folder)
    ends = cut.groupBy("task").count().orderBy("task").toPandas()  # one row for each task
    firsts = dict(zip(ends["task"].tolist(), (ends["count"].cumsum() - ends["count"]).tolist()))
    count = int(ends["count"].sum())

    @F.pandas_udf("long")
    def slot(task: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(permute(task.map(firsts).to_numpy() + number.to_numpy(), count, key))

    placed = cut.withColumn("slot", slot("task", "number")).withColumn("shard", F.floor(F.col("slot") / per_shard))
    shards = max(1, -(-count // per_shard))
    tasks = min(shards, MOST_TASKS)
    return (placed.select("slot", "shard", "doc_ids", "n_tokens", "tokens")
            .repartitionById(tasks, F.expr(f"cast(shard * {tasks} div {shards} AS int)"))
            .sortWithinPartitions("shard", "slot"))


def write_shards(ordered: DataFrame, folder: str) -> None:
    """Write one file for each shard, with its records in order, under a new folder."""
    ordered.write.partitionBy("shard").option("compression", "none").parquet(folder)


def read_from(spark: SparkSession, folder: str, slot: int = 0, per_shard: int = PER_SHARD) -> DataFrame:
    """The written records from a slot on: what a run that stopped there still has to read.

    Only the slot's own shard and those after it are opened.
    """
    schema = "slot long, doc_ids array<long>, n_tokens int, tokens binary, shard long"
    rest = spark.read.schema(schema).parquet(folder).filter(F.col("shard") >= slot // per_shard)
    return rest.filter(F.col("slot") >= slot).select("slot", "shard", "doc_ids", "n_tokens", "tokens")
