"""Shards of near-equal bytes from a k-d tree over document metadata.

Documents are points in a space of metadata, equal texts being one point that weighs as
much as all its copies. The tree splits each region along its widest dimension at the
weighted median until there is a leaf per shard, so neighbours in metadata share a shard
and copies never spread over several. Medians come from histograms that narrow down on
the cut; only their bins, a bounded number, reach the driver.

A text whose copies weigh more than ``HEAVY`` of a shard would make a cut coarse. Such
texts, at most shards / HEAVY of them, go first, each to the emptiest shard, and the tree
fills the room that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import work_root

HEAVY = 0.01
BINS = 1024
# A cut is fine enough when the bin it falls in weighs less than this share of a shard.
_PRECISION = 0.001
_SLOT_BUCKETS = 256


def position(value: Column, tie: Column) -> Column:
    """A sortable long from a coordinate between 0 and 1, equal ones being ordered by a hash."""
    scaled = F.floor(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * ((1 << 30) - 1))
    return F.shiftleft(scaled.cast("long"), 32) + tie.bitwiseAND(F.lit((1 << 32) - 1))


def _place_heavy(points: DataFrame, target: float, shards: int) -> tuple[dict[int, int], list[float]]:
    """The shard of each heavy text, and the bytes that every shard still takes."""
    heavy = points.filter(F.col("bytes") > HEAVY * target).select("text_key", "bytes").collect()
    room, placed = [target] * shards, {}
    for row in sorted(heavy, key=lambda r: (-r.bytes, r.text_key)):
        shard = max(range(shards), key=lambda s: (room[s], -s))
        room[shard] -= row.bytes
        placed[row.text_key] = shard
    return placed, [max(r, 0.0) for r in room]


class _Region:
    """Shards first .. end - 1, cut in two once its dimension and cut are known."""

    def __init__(self, first: int, end: int):
        self.first, self.end, self.middle = first, end, (first + end) // 2
        self.dimension, self.cut, self.halves = "", 0, []

    def leaf(self) -> Column:
        if not self.halves:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.halves[0].leaf()).otherwise(self.halves[1].leaf())


def _find_cuts(points: DataFrame, region_of: Column, open_regions: list[_Region], room: list[float], unit: float) -> None:
    """Set ``cut`` of every region to the weighted quantile that leaves each half its room."""
    spans = {r.first: None for r in open_regions}
    dimension = {r.first: r.dimension for r in open_regions}
    key = F.coalesce(*[F.when(F.col("region") == first, F.col(d)) for first, d in dimension.items()])
    located = points.select(region_of.alias("region"), "*").withColumn("key", key).select("region", "key", "bytes")
    bounds = {r.region: (r.lo, r.hi, r.bytes) for r in
              located.groupBy("region").agg(F.min("key").alias("lo"), F.max("key").alias("hi"), F.sum("bytes").alias("bytes")).collect()}
    for region in open_regions:
        if region.first in bounds:
            lo, hi, total = bounds[region.first]
            left, both = sum(room[region.first:region.middle]), sum(room[region.first:region.end])
            spans[region.first] = [lo, hi, total * (left / both if both else 0.5)]
    while pending := {f: s for f, s in spans.items() if s and s[0] < s[1]}:
        rows = F.lit(False)
        width = F.lit(None).cast("long")
        low = F.lit(None).cast("long")
        for first, (lo, hi, _) in pending.items():
            here = F.col("region") == first
            rows = rows | (here & F.col("key").between(lo, hi))
            low, width = F.when(here, F.lit(lo)).otherwise(low), F.when(here, F.lit((hi - lo) // BINS + 1)).otherwise(width)
        bins = (located.filter(rows).groupBy("region", F.expr("1").alias("_"), F.floor((F.col("key") - low) / width).alias("bin"))
                .agg(F.min("key").alias("lo"), F.max("key").alias("hi"), F.sum("bytes").alias("bytes")).collect())
        for first, span in pending.items():
            for b in sorted((b for b in bins if b.region == first), key=lambda b: b.lo):
                if b.bytes > span[2]:
                    # The cut lies in this bin; narrow down unless either edge is close enough.
                    fine = b.lo == b.hi or b.bytes <= _PRECISION * unit
                    edge = b.lo if span[2] < b.bytes / 2 else b.hi + 1
                    span[:] = [edge, edge, 0.0] if fine else [b.lo, b.hi, span[2]]
                    break
                span[2] -= b.bytes
            else:
                span[:] = [span[1] + 1, span[1] + 1, 0.0]
    for region in open_regions:
        region.cut = spans[region.first][0] if spans[region.first] else 0


def kd_shards(points: DataFrame, dimensions: list[str], shards: int) -> Column:
    """The shard of each point as an expression over ``text_key`` and the dimensions."""
    total = points.agg(F.sum("bytes")).first()[0] or 0
    heavy, room = _place_heavy(points, total / shards, shards)
    light = points.filter(~F.col("text_key").isin(list(heavy))) if heavy else points
    root = _Region(0, shards)
    level = [root] if shards > 1 else []
    while level:
        extents = light.groupBy(root.leaf().alias("region")).agg(
            *[(F.max(d) - F.min(d)).alias(d) for d in dimensions]).collect()
        widest = {r.region: max(dimensions, key=lambda d, r=r: r[d]) for r in extents}
        for region in level:
            region.dimension = widest.get(region.first, dimensions[0])
        _find_cuts(light, root.leaf(), level, room, max(total / shards, 1))
        for region in level:
            region.halves = [_Region(region.first, region.middle), _Region(region.middle, region.end)]
        level = [half for region in level for half in region.halves if half.end - half.first > 1]
    shard = root.leaf()
    for number in sorted(set(heavy.values())):
        keys = [key for key, s in heavy.items() if s == number]
        shard = F.when(F.col("text_key").isin(keys), F.lit(number)).otherwise(shard)
    return shard.cast("int")


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, numbered in parallel by hash buckets."""
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(_SLOT_BUCKETS)))
    order = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard and bucket.
    before = (bucketed.groupBy("shard", "_bucket").count()
              .select("shard", "_bucket", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("doc_id", "text_crc32"))
    return (bucketed.withColumn("_place", place).join(F.broadcast(before), ["shard", "_bucket"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1).drop("_bucket", "_before", "_place"))


def shard_documents(docs: DataFrame, dimensions: dict[str, Column], shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per input row, shards being near equal in bytes.

    ``dimensions`` names metadata coordinates between 0 and 1. Copies of a text, whose
    metadata may differ, take the smallest value of each. A size is the text's UTF-8 bytes
    plus one; null texts count as empty, null coordinates as 0. Null ids and repeated rows
    keep a slot each. An empty table gives no row.
    """
    work_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
                       *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"d_{n}") for n, c in dimensions.items()]).checkpoint()
    names = [f"d_{n}" for n in dimensions]
    points = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), *[F.min(n).alias(n) for n in names])
    points = points.select("text_key", "bytes", *[position(F.col(n), F.col("text_key")).alias(n) for n in names]).checkpoint()
    placed = points.select("text_key", kd_shards(points, names, shards).alias("shard"))
    return number_slots(rows.drop(*names).join(placed, "text_key").drop("text_key").checkpoint())
