"""Deal documents to shards of nearly equal bytes through fixed virtual slots."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import row_key
from starmart.sources.tables import TableStore

#: Virtual slots. The number never changes; only the map from slots to shards does.
SLOTS = 4096

#: Stored table of the map's versions: ``version``, ``virtual_slot`` and ``shard``.
SLOT_MAP = "slot_map"


def first_slot_map(shards: int) -> dict[int, int]:
    """The map before any sizes are known: slots go to the shards in turn."""
    return {slot: slot % shards for slot in range(SLOTS)}


def rebalanced(slot_map: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The next version of a slot map: slots move from full shards to the emptiest while that evens them out.

    Each move takes the slot whose size is nearest to half of the difference.
    Slots that need not move stay, so few documents change their shard. Shards
    may be new, or gone: slots of shards from ``shards`` on are dealt out first.
    """
    slot_map = dict(slot_map)
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    total = [0] * shards
    homeless = []
    for slot, shard in slot_map.items():
        if shard < shards:
            held[shard][slot] = sizes.get(slot, 0)
            total[shard] += sizes.get(slot, 0)
        else:
            homeless.append(slot)
    light = [(size, shard) for shard, size in enumerate(total)]
    heapq.heapify(light)
    for slot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
        size, shard = heapq.heappop(light)
        slot_map[slot], held[shard][slot] = shard, sizes.get(slot, 0)
        total[shard] = size + sizes.get(slot, 0)
        heapq.heappush(light, (total[shard], shard))
    for _ in range(4 * SLOTS):
        low = min(range(shards), key=total.__getitem__)
        for high in sorted(range(shards), key=total.__getitem__, reverse=True):  # one huge slot must not keep the others from moving
            gap = total[high] - total[low]
            useful = [(abs(gap - 2 * size), slot) for slot, size in held[high].items() if 0 < size < gap]
            if useful:
                break
        else:
            break
        slot = min(useful)[1]
        held[low][slot] = held[high].pop(slot)
        total[high] -= held[low][slot]
        total[low] += held[low][slot]
        slot_map[slot] = low
    return slot_map


def stored_slot_map(store: TableStore) -> tuple[int, dict[int, int]] | None:
    """The latest version of the slot map in ``store`` and its number; None if there is none."""
    stored = store.read_or_none(SLOT_MAP)
    if stored is None:
        return None
    rows = stored.where(F.col("version") == stored.agg(F.max("version")).scalar()).collect()  # a row for each slot
    return rows[0].version, {r.virtual_slot: r.shard for r in rows}


def _keep(store: TableStore, version: int, slot_map: dict[int, int]) -> None:
    rows = [(version, slot, shard) for slot, shard in slot_map.items()]
    store.append(SLOT_MAP, store.spark.createDataFrame(rows, "version int, virtual_slot int, shard int"), str(version))


def with_shards(docs: DataFrame, shards: int, store: TableStore, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``shard``, ``slot``, ``virtual_slot``, ``map_version`` and ``shard_bytes``.

    A document's id decides its virtual slot; documents without an id go by
    their text. A document's size is its bytes in UTF-8 and 16 more. The latest
    map in ``store`` is rebalanced to the sizes and stored as the next version,
    unless nothing moves. So the shards of grown data differ little from those
    before. The first version deals the slots in turn. ``slot`` numbers a shard's
    documents from 0. Columns of ``docs`` with these names are replaced.
    """
    added = ["shard", "slot", "virtual_slot", "map_version", "shard_bytes"]
    docs = docs.drop(*added)
    key = F.when(F.col(doc_id).isNull(), F.xxhash64(F.lit("text"), F.col(text))).otherwise(F.xxhash64(F.col(doc_id)))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 16
    slotted = docs.withColumns({"virtual_slot": F.pmod(key, F.lit(SLOTS)).cast("int"), "shard_bytes": size})
    sums = slotted.groupBy("virtual_slot").agg(F.sum("shard_bytes").alias("bytes"), F.count("*").alias("n")).collect()  # one row a slot at most
    stored = stored_slot_map(store)
    version, before = stored or (1, first_slot_map(shards))
    if stored is None:
        _keep(store, version, before)
    current = rebalanced(before, {r.virtual_slot: r.bytes for r in sums}, shards)
    if current != before:
        version += 1
        _keep(store, version, current)

    seen = [0] * shards
    offsets = []
    for r in sorted(sums, key=lambda r: r.virtual_slot):
        offsets.append((r.virtual_slot, current[r.virtual_slot], seen[current[r.virtual_slot]]))
        seen[current[r.virtual_slot]] += r.n
    mapped = docs.sparkSession.createDataFrame(offsets, "virtual_slot int, shard int, _before long")
    inside = Window.partitionBy("virtual_slot").orderBy(key, row_key(F.col(doc_id), F.col(text)))
    return (
        slotted.withColumn("_rank", F.row_number().over(inside) - 1)
        .join(F.broadcast(mapped), "virtual_slot")
        .withColumns({"slot": (F.col("_before") + F.col("_rank")).cast("bigint"), "map_version": F.lit(version)})
        .select(*(docs[c] for c in docs.columns), *added)
    )
