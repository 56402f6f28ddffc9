"""Documents dealt into shards of nearly equal bytes, with equal texts kept together.

Groups that can't be divided are sorted by size. One that is larger than an even share has a shard to
itself; each other enters the shard with the tightest remaining capacity that holds it (best fit
decreasing).
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.frames import numbered, settled, whole_text

SHARDS = 8
# A group over this share of a shard is placed by itself; smaller ones are placed in bundles. Both
# bound what is packed in one place: about 2,000 entries a shard, however many documents there are.
GRAIN = 1 / 1000
PART_BYTES = 16_000_000


def best_fit(sizes: list[tuple[int, str]], capacity: int) -> list[list[str]]:
    """Bins of at most ``capacity`` for entries of (size, name), largest first, each to its tightest bin.

    The bins are kept in order of their remaining capacity and searched by bisection. An entry over
    the capacity gets a bin of its own.
    """
    bins: list[list[str]] = []
    room: list[tuple[int, int]] = []
    for size, name in sorted(sizes, key=lambda x: (-x[0], x[1])):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(name)
        insort(room, (left - size, b))
    return bins


def even_bins(sizes: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """A shard for each entry, with none left empty while another could give up an entry.

    An entry over the even share of what is left has a shard to itself. The others are placed with the
    smallest capacity tried at which best fit needs no more than the remaining shards.
    """
    rest = sorted(sizes, key=lambda x: (-x[0], x[1]))
    total, bins = sum(s for s, _ in rest), []
    while rest and rest[0][0] * (shards - len(bins)) > total:
        size, name = rest.pop(0)
        total -= size
        bins.append([name])
    capacity = max([-(-total // (shards - len(bins))), *(s for s, _ in rest[:1])])
    while len(fitted := best_fit(rest, capacity)) > shards - len(bins):
        capacity += max(1, capacity // 2000)
    bins += fitted
    # A few large entries can fit into fewer shards; the fullest that can be divided are then halved.
    size_of = {name: size for size, name in sizes}
    while len(bins) < shards and (several := [b for b in bins if len(b) > 1]):
        fullest = max(several, key=lambda b: sum(size_of[name] for name in b))
        bins.remove(fullest)
        halves = even_bins([(size_of[name], name) for name in fullest], 2)
        bins += [[name for name in fullest if halves[name] == half] for half in (0, 1)]
    return {name: b for b, names in enumerate(bins) for name in names}


def shard(docs: DataFrame, shards: int = SHARDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless number in its shard.

    A row's size is the UTF-8 bytes of its text plus 1. Rows with equal texts, null and empty alike,
    share a shard. With fewer distinct texts than shards some shards stay empty.
    """
    size = F.octet_length(whole_text(text)) + F.lit(1).cast("long")
    group = F.sha2(whole_text(text), 256)
    groups = settled(docs.select(group.alias("_group"), size.alias("_size")).groupBy("_group").agg(F.sum("_size").alias("_size")))
    total = groups.agg(F.sum("_size")).first()[0] or 0
    large = groups.filter(F.col("_size") > total / shards * GRAIN)
    bundles = int(shards / GRAIN)
    bundle = F.pmod(F.xxhash64("_group"), F.lit(bundles)).cast("string")
    sized = large.select("_size", F.col("_group").alias("_entry")).union(
        groups.filter(F.col("_size") <= total / shards * GRAIN).groupBy(bundle.alias("_entry")).agg(F.sum("_size").alias("_size")).select("_size", "_entry")
    )
    # At most 2 * shards / GRAIN entries.
    placed = even_bins([(r["_size"], r["_entry"]) for r in sized.collect()], shards)
    places = docs.sparkSession.createDataFrame(list(placed.items()), "_entry string, _shard int")
    own, shared = F.broadcast(places), F.broadcast(places.withColumnsRenamed({"_entry": "_bundle", "_shard": "_other"}))
    dealt = (
        docs.withColumn("_group", group)
        .join(own, F.col("_group") == F.col("_entry"), "left")
        .join(shared, bundle == F.col("_bundle"), "left")
        .withColumn("shard", F.coalesce("_shard", "_other"))
        .drop("_group", "_entry", "_shard", "_bundle", "_other")
    )
    return numbered(dealt, "shard", [id], "slot", max(1, round(total / shards / PART_BYTES)))
