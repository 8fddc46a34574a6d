"""Place documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
Shards take turns claiming their next free slot, so all get equally many slots
and most slots keep their shard when one is added or removed.  A document's
slot follows from its key, and one lookup gives the shard.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import read_corpus

SLOTS = 65_537
SHARDS = 256


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index in ``shards`` that owns each slot.  ``slots`` must be a prime
    number well above the number of shards; shard names must differ."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    turns = []
    for name in shards:
        seed = int.from_bytes(blake2b(name.encode(), digest_size=16).digest(), "big")
        turns.append([seed % slots, (seed >> 64) % (slots - 1) + 1])
    owner, free = [-1] * slots, slots
    while free:
        for shard, turn in enumerate(turns):
            at, skip = turn
            while owner[at] >= 0:
                at = (at + skip) % slots
            owner[at], turn[0], free = shard, (at + skip) % slots, free - 1
            if not free:
                break
    return owner


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard`` (replaced if present).

    The table has ``slots`` rows whatever the input, so it is broadcast and
    documents are not shuffled.  Rows with equal keys share a shard; rows
    without a key share one as well.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots))],
                                  "slot int, shard string")
    kept = docs.drop("slot", "shard")
    return kept.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")).join(
        F.broadcast(table), "slot").select(*kept.columns, "slot", "shard")


def write_shards(docs: DataFrame, shards: list[str], path: str, files_per_shard: int = 8) -> None:
    """Write ``docs`` as one folder per shard, each in several files, so that a
    shard with many or long documents is not the work of one task."""
    spread = F.pmod(F.xxhash64("doc_id", "slot"), F.lit(files_per_shard))
    assign_shards(docs, shards).repartition("shard", spread).drop("slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot and shard of every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "n_chars")
    return assign_shards(docs, [f"shard-{i:04d}" for i in range(SHARDS)])
