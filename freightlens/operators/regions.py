"""Regions of a network whose edges run mostly within them, by modularity.

The modularity of a grouping is the share of edges inside its regions less the share expected
if the same edge ends were paired at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightlens.operators.graph import IterationLimitReached, _cut

#: Moves and merges that raise the modularity by less are not made.
TOLERANCE = 5e-6
#: Share of the wanted moves that are made together, and after one and two failures. With 0, only moves
#: that don't touch each other's regions are made.
SHARES = (0.5, 0.125, 0.0)


def find_regions(pairs: DataFrame, start: Column, tolerance: float = TOLERANCE, max_rounds: int = 1000) -> DataFrame:
    """``id`` and ``region``, the smallest id of its region, for each end of the pairs ``src``, ``dst``.

    ``n`` is a pair's number of parallel edges; direction doesn't matter, and a loop has two ends at its vertex.
    ``start`` groups the vertices by their ``id``. From there, vertices move to the region where they raise the
    modularity most, regions merge with their best partners, and those in several pieces are split, until none of these
    helps. The modularity never falls, since joint changes that lower it are taken back and fewer are tried. Each
    step depends on the data alone, so the result repeats. The run fails with
    :class:`IterationLimitReached` after ``max_rounds`` steps.
    """
    both = F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("to")),
                   F.struct(F.col("dst").alias("id"), F.col("src").alias("to")))
    links = _cut(pairs.select(F.inline(both), "n").groupBy("id", "to").agg(F.sum("n").alias("n")))
    placed = _cut(links.groupBy("id").agg(F.sum("n").alias("ends"))
                  .select("id", "ends", _name(0, F.coalesce(start.cast("string"), F.lit(""))).alias("region")))
    all_ends = placed.agg(F.sum("ends")).first()[0] or 1
    links = links.where("id <> to")

    best, failures, sure = None, 0, True
    for number in range(1, max_rounds + 1):
        choices = _cut(_choices(placed, links, all_ends))
        quality = _quality(placed, choices, all_ends)
        if sure or quality > best[0]:
            best, failures = (quality, placed, choices), max(0, failures - 1)
        else:
            _, placed, choices = best
            failures += 1
        wanted = _cut(choices.where(F.col("gain") > tolerance).groupBy("id", "region")
                      .agg(F.max(F.struct("gain", "near")).alias("best")).select("id", "region", "best.*"))
        if not wanted.isEmpty():
            share = SHARES[min(failures, len(SHARES) - 1)]
            sure = share == 0
            turn = F.pmod(F.xxhash64(F.lit(number), "id"), F.lit(1000)) < 1000 * share
            made = _apart(wanted).union(wanted.where(turn)).distinct()
            to = made.select("id", F.coalesce("near", _name(number, F.col("id").cast("string"))).alias("to"))
            placed = _cut(placed.join(to, "id", "left").select("id", "ends", F.coalesce("to", "region").alias("region")))
            continue
        sure = failures > 0
        merged = _cut(_merges(placed, choices, all_ends, tolerance, only_pairs=sure))
        if not merged.isEmpty():
            placed = _cut(placed.join(merged, "region", "left")
                          .select("id", "ends", F.coalesce("to", "region").alias("region")))
            continue
        sure = True
        pieces = _cut(_pieces(placed, links))
        if pieces.select("piece").distinct().count() == placed.select("region").distinct().count():
            return pieces.select("id", F.col("piece").alias("region"))
        placed = _cut(placed.drop("region").join(pieces, "id")
                      .select("id", "ends", _name(number, F.col("piece").cast("string")).alias("region")))
    raise IterationLimitReached(f"regions did not settle in {max_rounds} steps")


def _name(number: int, text: Column) -> Column:
    """A region's working name; the step ``number`` keeps new names apart from older ones."""
    return F.struct(F.lit(number).alias("step"), text.alias("name"))


def _totals(placed: DataFrame, region: str, total: str) -> DataFrame:
    return placed.groupBy(F.col("region").alias(region)).agg(F.sum("ends").alias(total))


def _choices(placed: DataFrame, links: DataFrame, all_ends: int) -> DataFrame:
    """For each vertex the regions ``near`` that it has ``n`` edges to, and what moving there would gain.

    Its own region is among them, with a null gain. A null ``near`` is a new region.
    """
    near = (links.join(placed.select(F.col("id").alias("to"), F.col("region").alias("near")), "to")
            .groupBy("id", "near").agg(F.sum("n").alias("n")))
    alone = placed.select("id", F.lit(None).cast(placed.schema["region"].dataType).alias("near"), F.lit(0).alias("n"))
    own = F.max(F.when(F.col("near") == F.col("region"), F.col("n")).otherwise(0)).over(Window.partitionBy("id"))
    edges = F.lit(all_ends / 2)
    apart = F.coalesce("near_total", F.lit(0)) - F.col("total") + F.col("ends")
    gain = (F.col("n") - F.col("own")) / edges - F.col("ends") * apart / (2 * edges * edges)
    return (near.union(alone).join(placed, "id").withColumn("own", own)
            .join(_totals(placed, "region", "total"), "region")
            .join(_totals(placed, "near", "near_total"), "near", "left")
            .select("id", "region", "near", "n",
                    F.when(F.col("near").isNull() | (F.col("near") != F.col("region")), gain).alias("gain")))


def _quality(placed: DataFrame, choices: DataFrame, all_ends: int):
    """The modularity but for the loops' share, which no grouping changes; exact sums, so that it repeats."""
    inside = choices.where("near = region").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("inside")).first()[0]
    expected = (F.col("total") / F.lit(all_ends)) ** 2
    expected = _totals(placed, "region", "total").agg(F.sum(expected.cast("decimal(28,18)"))).first()[0]
    return inside / all_ends - float(expected or 0)


def _apart(wanted: DataFrame) -> DataFrame:
    """Moves that gain most among all that touch their two regions. Together they gain the sum of their gains."""
    touched = (wanted.select("id", "gain", F.explode(F.array_compact(F.array("region", "near"))).alias("at"))
               .groupBy("at").agg(F.max(F.struct("gain", "id")).alias("first")))
    won = touched.groupBy(F.col("first.id").alias("id")).agg(F.count("*").alias("won"))
    return (wanted.join(won, "id").where(F.col("won") == F.when(F.col("near").isNull(), 1).otherwise(2))
            .select(wanted.columns))


def _merges(placed: DataFrame, choices: DataFrame, all_ends: int, tolerance: float, only_pairs: bool) -> DataFrame:
    """Each ``region`` that merges into ``to``: pairs of which each is the other's best partner.

    Unless ``only_pairs``, whose gains add up, regions whose best partner is in such a pair join it.
    """
    edges = F.lit(all_ends / 2)
    gain = F.col("n") / edges - F.col("total") * F.col("near_total") / (2 * edges * edges)
    rank = F.struct(gain.alias("gain"), F.least("region", "near").alias("a"), F.greatest("region", "near").alias("b"))
    best = (choices.where("near <> region").groupBy("region", "near").agg(F.sum("n").alias("n"))
            .join(_totals(placed, "region", "total"), "region").join(_totals(placed, "near", "near_total"), "near")
            .where(gain > tolerance).groupBy("region").agg(F.max(rank).alias("pair")))
    pairs = best.groupBy("pair.a", "pair.b").agg(F.count("*").alias("sides")).where("sides = 2")
    if only_pairs:
        return pairs.select(F.col("b").alias("region"), F.col("a").alias("to"))
    partner = F.when(F.col("region") == F.col("pair.a"), F.col("pair.b")).otherwise(F.col("pair.a"))
    return (best.select("region", partner.alias("partner"))
            .join(pairs.select(F.explode(F.array("a", "b")).alias("partner"), F.col("a").alias("to")), "partner")
            .where("region <> to").select("region", "to"))


def _pieces(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``piece``: the smallest id that each vertex reaches by edges within its region.

    Each step takes the smallest one of the neighbours, and then that one's own, which shortens long ways.
    """
    at = placed.select("id", "region")
    inner = _cut(links.join(at, "id").join(at.toDF("to", "near"), "to").where("region = near").select("id", "to"))
    found = placed.select("id", F.col("id").alias("piece"))
    while True:
        low = inner.join(found.toDF("to", "low"), "to").groupBy("id").agg(F.min("low").alias("low"))
        found = _cut(found.join(low, "id", "left")
                     .select("id", F.least("piece", "low").alias("piece"), (F.col("low") < F.col("piece")).alias("moved")))
        if found.where("moved").isEmpty():
            return found.select("id", "piece")
        found = (found.select("id", "piece").join(found.select(F.col("id").alias("piece"), F.col("piece").alias("next")),
                                                  "piece").select("id", F.col("next").alias("piece")))
