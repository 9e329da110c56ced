"""Even and stable placement of rows in shards by a lookup table, with built-in functions only.

Every shard has its own permutation of the slots of a table of prime size, and the shards take
turns claiming their most preferred free slot (Eisenbud et al., "Maglev", 2016). So all shards own
the same number of slots, give or take one, and adding or removing a shard moves few other rows.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from themeloom.llm.frames import column, literal_table

TABLE_SIZE = 65_537


def _iter_preferred_slots(shard: int, table_size: int) -> Iterator[int]:
    """All slots in the shard's own order; any step visits each once, as the size is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    first = int.from_bytes(digest[:8]) % table_size
    step = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((first + turn * step) % table_size for turn in range(table_size))


def build_lookup_table(
    shards: int | Iterable[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """The shard of every slot. ``shards`` is their number, or the numbers of those in use."""
    numbers = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if table_size < 2 or any(
        table_size % n == 0 for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"the table size must be a prime, not {table_size}")
    if not 0 < len(numbers) <= table_size:
        raise ValueError(
            f"a table of {table_size} slots cannot serve {len(numbers)} shards"
        )
    owners = {}
    turns = cycle(
        [(shard, _iter_preferred_slots(shard, table_size)) for shard in numbers]
    )
    for shard, wishes in islice(turns, table_size):
        owners[next(slot for slot in wishes if slot not in owners)] = shard
    return [owners[slot] for slot in range(table_size)]


def assign_shards(
    rows: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to, and the ``shard`` that owns it.

    Only the table is broadcast, and nothing is shuffled. Choose it about a hundred times as large
    as the number of shards, or larger. Placement depends on the key alone, so texts and sources
    may be null or skewed, and rows with equal keys share a shard. Null is a key like any other.
    An empty table gives no rows, and input columns named ``slot`` or ``shard`` are replaced.
    """
    owners = enumerate(build_lookup_table(shards, table_size))
    table = literal_table(rows.sparkSession, owners, "slot int, shard int")
    others = rows.drop("slot", "shard")
    slot = pmod(xxhash64(column(key)), lit(table_size)).cast("int")
    placed = others.withColumn("slot", slot).join(broadcast(table), "slot")
    return placed.select(*map(column, others.columns), "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> DataFrame:
    """Write placed rows to a new folder with one subfolder per shard, and read them back.

    A shard that is too large for one task is written by several, as several files.
    """
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return placed.sparkSession.read.schema(placed.schema).parquet(path)
