"""Graph analytics on DataFrames: triangles and strongly connected components.

Graphs are a vertex table ``(id)`` and an edge table ``(src, dst)``. Ids
may be any orderable type (labels, hash keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import written

DEFAULT_MAX_ROUNDS = 100_000


def simple_undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected simple graph ``(a, b)`` with ``a < b``: no loops, no parallels."""
    return (edges
            .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct())


def triangle_counts(vertices: DataFrame, edges: DataFrame,
                    src: str = "src", dst: str = "dst") -> DataFrame:
    """Triangles through every vertex of the undirected simple graph of ``edges``.

    Vertices get numbers, so that lists of neighbours stay small however long the ids are.
    Edges are oriented from the endpoint of lower ``(degree, number)`` to the
    higher one, which bounds every out-neighbourhood by ``sqrt(2m)`` for
    ``m`` undirected edges (Suri and Vassilvitskii, WWW 2011): a hub with
    thousands of neighbours keeps only its few higher-degree neighbours as
    out-neighbours. Each oriented edge ``u -> w`` then intersects the two
    bounded out-neighbour lists; every common ``x`` closes one triangle,
    found exactly once, and credits ``u``, ``w`` and ``x``. Vertices in no
    triangle get 0.
    """
    und = _cut(simple_undirected(edges, src, dst))
    deg = _cut(und.select(F.explode(F.array("a", "b")).alias("id"))
               .groupBy("id").agg(F.count(F.lit(1)).alias("d"))
               .withColumn("number", F.monotonically_increasing_id()))
    a, b = (deg.select(F.col("id").alias(end), F.struct("d", "number").alias(f"{end}_rank")) for end in ("a", "b"))
    oriented = (und.join(a, "a").join(b, "b")
                .select(F.least("a_rank", "b_rank")["number"].alias("u"),
                        F.greatest("a_rank", "b_rank")["number"].alias("w")))
    out = oriented.groupBy("u").agg(F.collect_list("w").alias("nu"))
    out_w = out.select(F.col("u").alias("w"), F.col("nu").alias("nw"))
    closed = (oriented.join(out, "u").join(out_w, "w")
              .select("u", "w", F.array_intersect("nu", "nw").alias("x")))
    credits = closed.select(F.inline(F.concat(
        F.array(F.struct(F.col("u").alias("number"), F.size("x").alias("t")),
                F.struct(F.col("w").alias("number"), F.size("x").alias("t"))),
        F.transform("x", lambda x: F.struct(x.alias("number"), F.lit(1).alias("t"))))))
    per_vertex = (credits.where(F.col("t") > 0)
                  .groupBy("number").agg(F.sum("t").cast("bigint").alias("triangles"))
                  .join(deg, "number").select("id", "triangles"))
    return (vertices.select("id").join(per_vertex, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles")))


class IterationLimitReached(RuntimeError):
    """Raised instead of returning labels that may not have converged."""


def _cut(df: DataFrame) -> DataFrame:
    """Materialize and cut lineage; wrong estimates of sizes would multiply with each round."""
    return written(df, "graph")


def _bypass(edges: DataFrame, number: int) -> tuple[DataFrame, DataFrame] | None:
    """Take out vertices with a single way out and link their predecessors to their successor.

    No two neighbours go in one round: of two linked ones, a hash that changes with ``number``
    keeps one. Returns the remaining edges and the edges into what was taken out, each with its
    successor ``next`` (``src`` is null for a vertex that none leads to). None if there is no such vertex.
    """
    single = (edges.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("next"), F.count("*").alias("ways"))
              .where("ways = 1").select("id", "next", F.struct(F.xxhash64(F.lit(number), "id"), "id").alias("turn")))
    after = single.select(F.col("id").alias("next"), F.col("turn").alias("next_turn"))
    kept = (single.join(after, "next")
            .select(F.when(F.col("turn") > F.col("next_turn"), F.col("id")).otherwise(F.col("next")).alias("id")))
    taken = _cut(single.join(kept, "id", "left_anti").select("id", "next"))
    if taken.isEmpty():
        return None
    into = edges.select("src", F.col("dst").alias("id"))
    left = edges.join(taken.select(F.col("id").alias("src")), "src", "left_anti")
    linked = (left.join(taken.withColumnRenamed("id", "dst"), "dst", "left")
              .select("src", F.coalesce("next", "dst").alias("dst")).where("src <> dst").distinct())
    return _cut(linked), _cut(taken.join(into, "id", "left"))


def strong_components(vertices: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst",
                      max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Label every vertex with the smallest id of its strongly connected component.

    Long chains would cost a step for each of their vertices. So vertices with a single way out are first
    bypassed, round after round, which takes a number of rounds that grows with the logarithm of a chain's length.
    The components of what remains are found by propagating labels. Then the bypassed vertices return in
    reverse order: one belongs to its successor's component if one of its predecessors does, and else is
    alone. The run fails with :class:`IterationLimitReached` after ``max_rounds`` rounds and
    propagation steps rather than return partial labels.
    """
    left = _cut(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src <> dst").distinct())
    bypassed: list[DataFrame] = []
    while (found := _bypass(left, len(bypassed))) is not None:
        left, taken = found
        bypassed.append(taken)
        if len(bypassed) >= max_rounds:
            raise IterationLimitReached(f"chains were not bypassed in {max_rounds} rounds")

    ends = left.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    found = _cut(_propagated_components(ends, left, max_rounds=max_rounds - len(bypassed)))
    for taken in reversed(bypassed):
        # a vertex that no edge reaches any more is alone among those left
        missing = taken.select(F.explode(F.array("src", "next")).alias("id")).where("id IS NOT NULL").distinct()
        found = found.union(missing.join(found, "id", "left_anti").select("id", F.col("id").alias("component")))
        back = (taken.join(found.toDF("next", "after"), "next").join(found.toDF("src", "before"), "src", "left")
                .groupBy("id").agg(F.max(F.when(F.col("before") == F.col("after"), F.col("after"))).alias("component"))
                .select("id", F.coalesce("component", "id").alias("component")))
        found = _cut(found.union(back))
    smallest = found.groupBy("component").agg(F.min("id").alias("smallest"))
    return (vertices.select("id").distinct().join(found.join(smallest, "component"), "id", "left")
            .select("id", F.coalesce("smallest", "id").alias("component")))


def _propagated_components(vertices: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst",
                           max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Strongly connected components by propagation of labels, a hop a step.

    Rounds of (1) trimming vertices without in- or out-edges among the
    remaining ones (each is its own component), (2) forward propagation of
    the minimum id along edges until stable, so a vertex's colour is the
    smallest id that reaches it, and (3) backward confirmation inside each
    colour from the vertex whose id equals the colour. The confirmed
    vertices form that root's component, labelled by the root, which is
    the component's smallest id. They are removed and the rounds repeat.
    Every propagation step cuts lineage with a reliable checkpoint. The
    run fails with :class:`IterationLimitReached` after ``max_rounds``
    propagation steps rather than return partial labels.
    """
    steps = 0

    def step() -> None:
        nonlocal steps
        steps += 1
        if steps > max_rounds:
            raise IterationLimitReached(
                f"strongly connected components did not converge in {max_rounds} steps")

    done: list[DataFrame] = []

    def finish(part: DataFrame) -> None:
        done.append(part)
        if len(done) >= 16:  # keep the final union's plan small
            merged = _cut(_union_all(done))
            done.clear()
            done.append(merged)

    active = _cut(vertices.select("id").distinct())
    e = _cut(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())
    remaining = active.count()

    def restrict(edges_df: DataFrame, keep: DataFrame) -> DataFrame:
        return _cut(edges_df.join(keep.withColumnRenamed("id", "src"), "src", "left_semi")
                    .join(keep.withColumnRenamed("id", "dst"), "dst", "left_semi"))

    while remaining > 0:
        # (1) trim vertices without in- or out-edges, a few passes per round
        for _ in range(3):
            step()
            keep = _cut(active
                        .join(e.select(F.col("src").alias("id")), "id", "left_semi")
                        .join(e.select(F.col("dst").alias("id")), "id", "left_semi"))
            kept = keep.count()
            if kept == remaining:
                break
            finish(active.join(keep, "id", "left_anti")
                   .select("id", F.col("id").alias("component")))
            active, remaining = keep, kept
            e = restrict(e, active)
        if remaining == 0:
            break

        # (2) forward minimum propagation
        color = active.select("id", F.col("id").alias("c"))
        while True:
            step()
            incoming = (e.join(color.withColumnRenamed("id", "src"), "src")
                        .groupBy(F.col("dst").alias("id")).agg(F.min("c").alias("cin")))
            new = _cut(color.join(incoming, "id", "left")
                       .select("id", F.least("c", F.coalesce("cin", "c")).alias("c"),
                               (F.col("cin") < F.col("c")).alias("moved")))
            color = new.select("id", "c")
            if new.where("moved").limit(1).count() == 0:
                break

        # (3) backward confirmation inside each colour, from its root
        inside = _cut(
            e.join(color.withColumnRenamed("id", "src").withColumnRenamed("c", "cs"), "src")
             .join(color.withColumnRenamed("id", "dst").withColumnRenamed("c", "cd"), "dst")
             .where(F.col("cs") == F.col("cd")).select("src", "dst"))
        frontier = _cut(color.where(F.col("id") == F.col("c")))
        found = [frontier]
        while True:
            step()
            reached = _union_all(found)
            nxt = _cut(inside.join(frontier.select(F.col("id").alias("dst")), "dst")
                       .select(F.col("src").alias("id")).distinct()
                       .join(reached, "id", "left_anti")
                       .join(color, "id"))
            if nxt.count() == 0:
                break
            found.append(nxt)
            if len(found) >= 8:  # keep the union's plan small
                found = [_cut(_union_all(found))]
            frontier = nxt
        reached = _cut(_union_all(found))
        n_reached = reached.count()
        finish(reached.select("id", F.col("c").alias("component")))
        active = _cut(active.join(reached, "id", "left_anti"))
        remaining -= n_reached
        e = restrict(e, active)

    if not done:
        return vertices.select("id", F.col("id").alias("component")).limit(0)
    return _union_all(done)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def link_scores(vertices: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 0.01,
                max_rounds: int = 500) -> DataFrame:
    """``score``: the share of steps that a random walk spends at each vertex in the long run.

    ``links`` has distinct ``src``, ``dst`` and the number ``n`` of parallel edges. With probability ``follow`` the
    walker takes one of the edges that leave its place, else, and always where none leaves, it goes to any
    vertex. The scores are computed without the jumps from dead ends and scaled to a sum of 1, which
    gives the same shares. When no score changes by more than ``tolerance`` times what every
    vertex gets from jumps alone, each is within that tolerance of its exact value. The run fails with
    :class:`IterationLimitReached` if that takes more than ``max_rounds`` rounds.
    """
    out = links.groupBy("src").agg(F.sum("n").alias("ways"))
    shares = _cut(links.join(out, "src").select("src", "dst", (follow * F.col("n") / F.col("ways")).alias("share")))
    # every vertex gets 1 from jumps; the walk adds what flows in
    scores = _cut(vertices.select("id", F.lit(1 / (1 - follow)).alias("score")))
    for _ in range(max_rounds):
        flow = (shares.join(scores.withColumnRenamed("id", "src"), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("score")).alias("flow")))
        scores = _cut(scores.join(flow, "id", "left")
                      .select("id", (1 + F.coalesce("flow", F.lit(0.0))).alias("score"), F.col("score").alias("before")))
        change, total = scores.agg(F.max(F.abs(F.col("score") - F.col("before"))), F.sum("score")).first()
        scores = scores.drop("before")
        if change is None or change <= tolerance:
            return scores.select("id", (F.col("score") / F.lit(total)).alias("score"))
    raise IterationLimitReached(f"scores did not settle in {max_rounds} rounds")
