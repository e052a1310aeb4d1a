"""Even, stable placement of documents in shards by a lookup table.

Every shard has its own order of preference over the slots of a table of prime size.  The
shards take turns, each claiming its most preferred free slot, until the table is full.  A
document's hash names a slot and the slot its shard, so placement costs one lookup, shards
differ by about one slot, and a shard that leaves or joins moves few documents of the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime; the broadcast table has this many rows.  It should exceed the number of shards a hundredfold.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:05d}" for i in range(64))


def _preference(name: str, slots: int) -> tuple[int, int]:
    digest = hashlib.sha256(name.encode()).digest()
    return int.from_bytes(digest[:8], "little") % slots, int.from_bytes(digest[8:16], "little") % (slots - 1) + 1


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The position in `shards` that owns each slot."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shard names must be distinct, and no more than there are slots")
    if any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime, or some shards never reach every slot")
    owner = [-1] * slots
    preferences = [_preference(name, slots) for name in shards]
    at = [first for first, _ in preferences]
    left = slots
    while left:
        for i, (_, step) in enumerate(preferences):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step) % slots
            owner[at[i]] = i
            left -= 1
            if not left:
                break
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with a column shard; an existing column of that name is replaced.

    The id decides, so rows with one id share a shard; rows without an id are spread by their text.
    """
    owner = fill_table(shards, slots)
    names = F.split(F.lit(",".join(map(str, owner))), ",")
    table = docs.sparkSession.range(1).select(F.posexplode(names).alias("__slot", "__owner"))
    table = table.select("__slot", F.element_at(F.array(*map(F.lit, shards)), F.col("__owner").cast("int") + 1).alias("shard"))
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    placed = docs.drop("shard").withColumn("__slot", F.pmod(key, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "__slot").drop("__slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` with the shard that each belongs to."""
    return assign_shards(docs)
