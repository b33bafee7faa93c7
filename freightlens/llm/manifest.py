"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of a group, in order, are the leaves of a binary hash tree; the groups' roots are the leaves
of another one. A node is the digest of its children's digests, joined. The manifest is a table of
records under content addresses: each digest with the nodes below it, down to ``2 ** DIGIT_BITS``
children, so that a tree of billions of leaves is a few records high.

A request for a leaf descends from the root. Each record on its way is looked up by digest, and a digit of the
leaf's rank selects the child to go on with; the nodes beside the way are collected. Leaves with a common
way share it until they part. The nodes collected are the leaf's proof: with them, anyone who has the root
can check a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.numbering import numbered
from freightlens.session import checkpoint_root

#: Levels of the tree in one record.
DIGIT_BITS = 8
#: Of a step of a proof: the nodes before and after the one that the way leads through.
_STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the parts, joined; digests enter as their hex text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value as it enters a leaf: its length in UTF-8, a colon and its text, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: Column | str) -> Column:
    """The leaf of a row with these values."""
    return digest(*[field(F.col(c) if isinstance(c, str) else c) for c in columns])


def _shifted(value: Column | str, bits: Column) -> Column:
    return F.call_function("shiftright", F.col(value) if isinstance(value, str) else value, bits)


def _levels(nodes: Column, height: Column) -> Column:
    """The nodes' ancestors, from the one ``height`` levels up down to the nodes themselves."""
    def parents(level: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), (F.size(level) - 1).bitwiseAND(F.lit(~1)), F.lit(2)),
                           lambda i: digest(F.get(level, i), F.coalesce(F.get(level, i + 1), F.lit(""))))

    return F.aggregate(F.sequence(F.lit(1), height), F.array(nodes),
                       lambda levels, _: F.concat(F.array(parents(levels[0])), levels))


def build(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees over ``nodes``: ``tree``, ``rank``, ``n`` (of the tree) and ``digest``.

    Returns the roots (``tree``, ``digest`` and ``records``, the number of records from there to a leaf)
    and the records (``digest``, ``levels``: its descendants, level by level).
    """
    roots, records, height = [], [], 0
    nodes = nodes.select("tree", "rank", "n", "digest")
    while True:
        roots.append(nodes.where("n = 1").select("tree", "digest", F.lit(height).alias("records")))
        nodes = nodes.where("n > 1")
        if height and nodes.isEmpty():
            break
        children = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        levels = F.least(F.length(F.bin(F.col("n") - 1)), F.lit(DIGIT_BITS))
        grown = (nodes.groupBy("tree", F.shiftright("rank", DIGIT_BITS).alias("rank"))
                 .agg(F.first("n").alias("n"), children.alias("children"))
                 .withColumn("levels", _levels(F.col("children")["digest"], levels))
                 .select("tree", "rank", F.shiftright(F.col("n") + (2 ** DIGIT_BITS - 1), DIGIT_BITS).alias("n"),
                         F.col("levels")[0][0].alias("digest"), "levels").checkpoint())
        records.append(grown.select("digest", "levels"))
        nodes, height = grown.drop("levels"), height + 1
    return (reduce(DataFrame.union, roots).checkpoint(),
            reduce(DataFrame.union, records).groupBy("digest").agg(F.first("levels").alias("levels")))


def _steps(levels: Column, digit: Column) -> Column:
    """The nodes beside the way from a record's digest to its child ``digit``, from the top."""
    def step(level: Column, depth: Column) -> Column:
        at = _shifted(digit, F.size(levels) - 1 - depth).cast("int")
        left, odd = F.get(level, at - 1), at % 2 == 1
        return F.struct(F.when(odd, left).otherwise("").alias("before"),
                        F.when(odd, "").otherwise(F.coalesce(F.get(level, at + 1), F.lit(""))).alias("after"))

    return F.slice(F.transform(levels, step), 2, F.size(levels))


def descend(starts: DataFrame, records: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer ``requests`` (``tree``, ``rank`` and ``what``, anything) from ``starts``.

    ``starts`` has for each tree its root ``digest``, its height in ``records`` and ``way``, the steps that
    led there. Returns all columns of ``starts`` with the leaf's ``digest`` and its whole ``way`` from the top, and
    ``what``.
    """
    digit = F.col("rank").bitwiseAND(F.lit(2 ** DIGIT_BITS - 1)).cast("int").alias("digit")
    parent = F.shiftright("rank", DIGIT_BITS).alias("rank")
    highest = starts.agg(F.max("records")).first()[0] or 0
    wanted = [requests.groupBy("tree", parent).agg(F.collect_list(F.struct(digit, "what")).alias("wanted"))]
    for _ in range(1, highest):
        wanted.append(wanted[-1].groupBy("tree", parent).agg(F.collect_set(F.struct(digit)).alias("wanted")))

    columns = [c for c in starts.columns if c not in ("digest", "way", "records")]
    reached = starts.withColumn("rank", F.lit(0).cast("long"))
    for height in range(highest, 0, -1):
        found = (reached.where(F.col("records") == height).join(wanted[height - 1], ["tree", "rank"])
                 .join(records, "digest").withColumn("next", F.explode("wanted")))
        found = found.select(
            *columns, F.element_at("levels", -1)[F.col("next.digit")].alias("digest"),
            F.concat("way", _steps(F.col("levels"), F.col("next.digit"))).alias("way"),
            F.lit(height - 1).alias("records"),
            (F.shiftleft("rank", DIGIT_BITS) + F.col("next.digit")).alias("rank"),
            *(["next.what"] if height == 1 else []))
        if height > 1:
            reached = reached.where(F.col("records") < height).unionByName(found).checkpoint()
    alone = reached.where("records = 0").join(requests, ["tree", "rank"])  # trees of one leaf
    answers = alone.select(*columns, "digest", "way", "what")
    return answers.union(found.select(answers.columns)) if highest else answers


def folded(leaf: Column, way: Column) -> Column:
    """The root that a leaf leads to with the nodes beside its way."""
    return F.aggregate(F.reverse(way), leaf, lambda node, s: digest(s["before"], node, s["after"]))


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``way`` to rows that have a ``leaf`` digest.

    The tree of each ``group`` has its rows by ``order``, nulls first; equal ones follow by their leaf. The groups
    follow in binary order, null first. ``way`` has the nodes beside the leaf's way from the root. Rows stay
    as they are, repeated ones included; an empty table stays empty. Columns named ``subroot``, ``root`` or
    ``way`` are replaced. The rows move several times, so leave out large columns.
    """
    checkpoint_root(rows.sparkSession)
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "way")]
    # The key keeps the order: "-" for null comes before "=".
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    # Written first: a range partitioning reads its input twice, and leaves may be hashed from long texts.
    leaves = rows.select(F.struct(*kept).alias("what"), tree.alias("tree"), F.col(order).alias("by"),
                         F.col(leaf).alias("digest")).checkpoint()
    leaves = numbered(leaves, "tree", ["by", "digest"]).checkpoint()
    subroots, records = build(leaves)
    groups = numbered(subroots.select(F.lit("").alias("tree"), F.struct("tree", "digest", "records").alias("what"),
                                      "digest", F.col("tree").alias("by")), "tree", ["by"]).checkpoint()
    root, upper = build(groups)
    top = root.select("tree", "records", "digest", F.col("digest").alias("root"), F.array().cast(_STEPS).alias("way"))
    starts = descend(top, upper, groups.select("tree", "rank", "what")).select(
        "what.*", "root", F.col("digest").alias("subroot"), "way").checkpoint()
    found = descend(starts, records, leaves.select("tree", "rank", "what"))
    return found.select("what.*", "subroot", "root", "way")
