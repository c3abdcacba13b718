"""Hop-bounded path searches from many sources at once.

All searches keep their state keyed by ``(seed, id)``: one row per search
start and reached vertex. Every round is one join of the frontier with the
edge table and one aggregate per key, and the round's result is written with
a reliable checkpoint before the next round reads it.

Tie rules make each search exact while keeping a single row per key:

* fewest hops, then the smallest path compared element-wise;
* least cost, then fewest hops, then the smallest path.

Both orders survive appending (or prepending) one vertex, so the best path
to a vertex always extends a best path to its predecessor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.operators.skew import SaltedSide
from relgraph.runtime import cut_lineage


def _steps(edges: DataFrame, backward: bool, cost: str | None = None) -> DataFrame:
    """One row per usable step ``(_from, _to[, _cost])``; parallel edges collapse."""
    frm, to = ("dst", "src") if backward else ("src", "dst")
    if cost is None:
        return edges.select(F.col(frm).alias("_from"), F.col(to).alias("_to")).distinct()
    return (
        edges.where(F.col(cost).isNotNull())
        .groupBy(F.col(frm).alias("_from"), F.col(to).alias("_to"))
        .agg(F.min(F.col(cost)).cast("double").alias("_cost"))
    )


def _step_table(
    edges: DataFrame,
    backward: bool,
    cost: str | None = None,
    ends: DataFrame | None = None,
    max_hops: int = 6,
    seeds: DataFrame | None = None,
) -> SaltedSide:
    """The step table, with the steps of hubs split by the work they cause.

    A hub can be reached by every search, so its work is its steps times the
    number of ``seeds``. With ``ends`` (ids) each step also carries ``_dto``, the number of steps
    from its ``_to`` vertex to the nearest end; steps into vertices that
    cannot reach an end within ``max_hops`` are dropped.
    """
    steps = _steps(edges, backward, cost)
    if ends is not None:
        toward = steps.select(F.col("_to").alias("src"), F.col("_from").alias("dst"))
        dist = set_levels(toward, ends, max_hops)
        steps = steps.join(dist.select(F.col("id").alias("_to"), F.col("d").alias("_dto")), "_to")
    searches = 1 if seeds is None else _seeds(seeds).select("seed").distinct().count()
    return SaltedSide(cut_lineage(steps), "_from", ["_to"], rows_per_match=searches)


def _within_reach(hops: Column, max_hops: int, ends: DataFrame | None) -> Column:
    """Keep a candidate only if it can still reach an end within the hop bound."""
    if ends is None:
        return F.lit(True)
    return hops + F.col("_dto") <= max_hops


def _extend(path: Column, vertex: Column, backward: bool) -> Column:
    return F.concat(F.array(vertex), path) if backward else F.concat(path, F.array(vertex))


def _seeds(seeds: DataFrame) -> DataFrame:
    if "seed" not in seeds.columns:
        seeds = seeds.select(F.col("id").alias("seed"), "id")
    return seeds.select("seed", "id").where(F.col("id").isNotNull()).distinct()


def hop_paths(
    edges: DataFrame,
    seeds: DataFrame,
    max_hops: int = 6,
    backward: bool = False,
    symmetric: bool = False,
    with_paths: bool = True,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Breadth-first search from every seed; fewest hops, then smallest path.

    ``edges`` has ``src`` and ``dst``; ``seeds`` has ``id`` and optionally a
    ``seed`` label (several start vertices may share one label, which makes a
    search from a set). Returns ``seed, id, hops, path`` for every vertex
    reached within ``max_hops``, the seed itself included at hop 0. With
    ``backward`` the search walks edges in reverse and paths are built by
    prepending, so they still read from the reached vertex to the seed.
    ``symmetric`` declares that every edge has its reverse, which lets each
    level be checked against the last two levels only. With ``ends`` (ids)
    only paths that can still reach an end within ``max_hops`` are followed:
    rows for the ends are exact, rows for other vertices may be missing.
    """
    step = _step_table(edges, backward, ends=ends, max_hops=max_hops, seeds=seeds)
    start = _seeds(seeds).select("seed", "id", F.lit(0).cast("long").alias("hops"))
    # Of two paths that start at a vertex and read towards the seed, the one with
    # the smaller next vertex is smaller. So a backward search only notes that vertex.
    pointers = with_paths and backward and ends is not None
    if pointers:
        start = start.withColumn("_next", F.when(F.lit(False), F.col("id")))
    elif with_paths:
        start = start.withColumn("path", F.array("id"))
    level = cut_lineage(start)
    levels = [level]
    for h in range(1, max_hops + 1):
        cols = [F.col("seed"), F.col("_to").alias("id")]
        if pointers:
            cols.append(F.col("id").alias("_next"))
        elif with_paths:
            cols.append(_extend(F.col("path"), F.col("_to"), backward).alias("path"))
        cand = step.join(level, "id").where(_within_reach(F.lit(h), max_hops, ends)).select(*cols)
        seen_levels = levels[-2:] if symmetric else levels
        seen = reduce(DataFrame.unionByName, [lv.select("seed", "id") for lv in seen_levels])
        cand = cand.join(seen, ["seed", "id"], "left_anti")
        if with_paths:
            way = "_next" if pointers else "path"
            nxt = cand.groupBy("seed", "id").agg(F.min(way).alias(way))
        else:
            nxt = cand.distinct()
        nxt = cut_lineage(nxt.withColumn("hops", F.lit(h).cast("long")).select(*start.columns))
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    return _followed(levels, ends) if pointers else reduce(DataFrame.unionByName, levels)


def _followed(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """``seed, id, hops, path`` for the end vertices, by following each one's next vertex to the seed."""
    found = []
    for hops, level in enumerate(levels):
        rows = level.join(ends.select("id").distinct(), "id", "left_semi").withColumn("path", F.array("id"))
        for before in reversed(levels[:hops]):
            on = before.select("seed", F.col("id").alias("_next"), F.col("_next").alias("_after"))
            rows = rows.join(on, ["seed", "_next"]).select(
                "seed", "id", "hops", F.concat("path", F.array("_next")).alias("path"), F.col("_after").alias("_next")
            )
        found.append(rows.select("seed", "id", "hops", "path"))
    return reduce(DataFrame.unionByName, found)


def cheapest_paths(
    edges: DataFrame,
    seeds: DataFrame,
    cost: str = "cost",
    max_hops: int = 6,
    backward: bool = False,
    with_paths: bool = True,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Least-cost paths of at most ``max_hops`` edges from every seed.

    A hop-bounded Bellman-Ford: round ``h`` extends only the keys whose best
    value changed in round ``h - 1``, and reads only that round, so a cheaper
    path with more hops than the bound is never counted. Costs must be
    non-negative; parallel edges keep their least cost. Returns
    ``seed, id, cost, hops, path`` for every reached vertex, with the seed at
    cost 0. Ties: least cost, then fewest hops, then the smallest path.

    A union with the state plus a ``min`` per key merges new candidates. A flag ordered after the path
    marks rows that came from this round, so an equal candidate never counts
    as an improvement. ``ends`` prunes as in :func:`hop_paths`: exact for the
    ends only.
    """
    step = _step_table(edges, backward, cost, ends=ends, max_hops=max_hops, seeds=seeds)
    fields = [F.lit(0.0).alias("cost"), F.lit(0).cast("long").alias("hops")]
    if with_paths:
        fields.append(F.array("id").alias("path"))
    names = ["cost", "hops"] + (["path"] if with_paths else [])
    best = cut_lineage(
        _seeds(seeds)
        .select("seed", "id", F.struct(*fields, F.lit(0).alias("new")).alias("b")),
    )
    frontier = best
    for _ in range(max_hops):
        c_fields = [
            (F.col("b.cost") + F.col("_cost")).alias("cost"),
            (F.col("b.hops") + 1).alias("hops"),
        ]
        if with_paths:
            c_fields.append(_extend(F.col("b.path"), F.col("_to"), backward).alias("path"))
        cand = (
            step.join(frontier, "id")
            .where(_within_reach(F.col("b.hops") + 1, max_hops, ends))
            .select("seed", F.col("_to").alias("id"), F.struct(*c_fields, F.lit(1).alias("new")).alias("b"))
            .groupBy("seed", "id")
            .agg(F.min("b").alias("b"))
        )
        old = best.select("seed", "id", F.struct(*[F.col("b." + n).alias(n) for n in names],
                                                  F.lit(0).alias("new")).alias("b"))
        best = cut_lineage(
            old.unionByName(cand).groupBy("seed", "id").agg(F.min("b").alias("b")),
        )
        frontier = best.where(F.col("b.new") == 1)
        if frontier.isEmpty():
            break
    out = [F.col("seed"), F.col("id"), F.col("b.cost").alias("cost"), F.col("b.hops").alias("hops")]
    if with_paths:
        out.append(F.col("b.path").alias("path"))
    return best.select(*out)


def cheapest_starts(
    edges: DataFrame, starts: DataFrame, cost: str = "cost", max_hops: int = 6, ends: DataFrame | None = None
) -> DataFrame:
    """``id, cost, hops, start``: the best placed of many start vertices for every vertex.

    That is the one with the least-cost path of at most ``max_hops`` edges, then
    the fewest edges, then the smallest id. All starts share one search as in
    :func:`cheapest_paths`, with one row for each vertex however many starts
    there are. ``ends`` prunes as in :func:`hop_paths`: exact for the ends only.
    """
    step = _step_table(edges, False, cost, ends=ends, max_hops=max_hops)
    names = ["cost", "hops", "start"]
    best = cut_lineage(starts.select("id").where(F.col("id").isNotNull()).distinct().select(
        "id", F.struct(F.lit(0.0).alias("cost"), F.lit(0).cast("long").alias("hops"), F.col("id").alias("start"), F.lit(1).alias("new")).alias("b")
    ))
    for _ in range(max_hops):
        frontier = best.where(F.col("b.new") == 1)
        if frontier.isEmpty():
            break
        cand = step.join(frontier, "id").where(_within_reach(F.col("b.hops") + 1, max_hops, ends)).select(
            F.col("_to").alias("id"),
            F.struct(
                (F.col("b.cost") + F.col("_cost")).alias("cost"), (F.col("b.hops") + 1).alias("hops"), F.col("b.start").alias("start"),
                F.lit(1).alias("new"),
            ).alias("b"),
        )
        old = best.select("id", F.struct(*[F.col("b." + n).alias(n) for n in names], F.lit(0).alias("new")).alias("b"))
        best = cut_lineage(old.unionByName(cand).groupBy("id").agg(F.min("b").alias("b")))
    return best.select("id", *[F.col("b." + n).alias(n) for n in names])


def set_levels(
    edges: DataFrame, start: DataFrame, max_hops: int, stop_at: DataFrame | None = None
) -> DataFrame:
    """Distance ``d`` of every vertex within ``max_hops`` of a vertex set.

    ``start`` has ``id``. When ``stop_at`` (ids) is given, the search ends
    after the first level that contains one of them. Each level costs one
    checkpoint and one small aggregate that answers both "is it empty" and
    "does it touch a stop vertex".
    """
    step = _step_table(edges, False)
    stops = None
    if stop_at is not None:
        stops = stop_at.select("id").distinct().withColumn("_stop", F.lit(True))
    level = cut_lineage(start.select("id").where(F.col("id").isNotNull()).distinct()
                        .withColumn("d", F.lit(0).cast("long")))
    levels = [level]
    for h in range(1, max_hops + 1):
        seen = reduce(DataFrame.unionByName, [lv.select("id") for lv in levels])
        nxt = (
            step.join(level, "id")
            .select(F.col("_to").alias("id")).distinct()
            .join(seen, "id", "left_anti")
            .withColumn("d", F.lit(h).cast("long"))
        )
        if stops is not None:
            nxt = nxt.join(stops, "id", "left")
        nxt = cut_lineage(nxt)
        stats = nxt.agg(
            F.count("*").alias("n"),
            (F.count("_stop") if stops is not None else F.lit(0)).alias("hits"),
        ).first()
        if stats["n"] == 0:
            break
        levels.append(nxt.select("id", "d"))
        level = nxt.select("id", "d")
        if stats["hits"]:
            break
    return reduce(DataFrame.unionByName, levels)


def all_shortest_chains(
    edges: DataFrame,
    from_ids: DataFrame,
    to_ids: DataFrame,
    max_hops: int = 6,
    props: tuple[str, ...] = (),
) -> DataFrame:
    """Every chain of the least length ``L`` from a vertex of one set to the other.

    ``edges`` are directed (``src``, ``dst`` and the ``props`` columns); parallel
    edges give separate chains. ``L`` is found by a breadth-first search from
    ``from_ids`` that stops at the first level touching ``to_ids``; a second
    search from ``to_ids`` over reversed edges marks the edges that lie on a
    shortest chain, and only those are followed, so the work is proportional
    to the chains returned. Returns ``hops, path`` and one array per property.
    """
    frm = from_ids.select("id").where(F.col("id").isNotNull()).distinct()
    to = to_ids.select("id").where(F.col("id").isNotNull()).distinct()
    arrays = [F.array().cast(f"array<{edges.schema[p].dataType.simpleString()}>").alias(p + "s") for p in props]
    spark = edges.sparkSession
    empty = spark.createDataFrame([], "hops long").select(
        "hops", F.array().cast(f"array<{frm.schema['id'].dataType.simpleString()}>").alias("path"), *arrays
    )
    both = frm.join(to, "id", "left_semi")
    if not both.isEmpty():
        return both.select(F.lit(0).cast("long").alias("hops"), F.array("id").alias("path"), *arrays)
    fwd = set_levels(edges, frm, max_hops, stop_at=to)
    reached = fwd.join(to, "id", "left_semi")
    if reached.isEmpty():
        return empty
    length = reached.agg(F.min("d")).first()[0]
    rev_edges = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    bwd = set_levels(rev_edges, to, length)
    # An edge u->v lies on a shortest chain exactly when d(u) + 1 + d_to(v) = L.
    useful = (
        edges.join(fwd.select(F.col("id").alias("src"), "d"), "src")
        .join(bwd.select(F.col("id").alias("dst"), F.col("d").alias("d_to")), "dst")
        .where(F.col("d") + 1 + F.col("d_to") == length)
        .select("src", "dst", "d", *props)
    )
    useful = cut_lineage(useful)
    chains = frm.select(
        F.col("id").alias("_at"), F.array("id").alias("path"),
        *[F.array().cast(f"array<{edges.schema[p].dataType.simpleString()}>").alias(p + "s") for p in props],
    )
    for i in range(length):
        step = useful.where(F.col("d") == i)
        chains = chains.join(step, chains["_at"] == step["src"]).select(
            F.col("dst").alias("_at"),
            F.concat("path", F.array("dst")).alias("path"),
            *[F.concat(p + "s", F.array(p)).alias(p + "s") for p in props],
        )
    return chains.select(F.lit(length).cast("long").alias("hops"), "path", *[p + "s" for p in props])


def hop_and_cheapest_paths(
    edges: DataFrame,
    seeds: DataFrame,
    cost: str = "cost",
    max_hops: int = 6,
    backward: bool = False,
    with_paths: bool = True,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Both searches of :func:`hop_paths` and :func:`cheapest_paths` in one pass.

    Each round joins the frontier with the edges once and carries two bests
    per key: fewest hops (then smallest path) and least cost (then fewest
    hops, then smallest path). A key is in the next frontier when it was
    reached for the first time or its cost improved. The state is merged as in
    :func:`cheapest_paths`. Returns
    ``seed, id, hops, hop_path, cost, cost_hops, cost_path`` (paths only with
    ``with_paths``) for every reached vertex. ``ends`` prunes as in
    :func:`hop_paths`: exact for the ends only.
    """
    step = _step_table(edges, backward, cost, ends=ends, max_hops=max_hops, seeds=seeds)
    h_fields = [F.lit(0).cast("long").alias("hops")]
    c_fields = [F.lit(0.0).alias("cost"), F.lit(0).cast("long").alias("hops")]
    if with_paths:
        h_fields.append(F.array("id").alias("path"))
        c_fields.append(F.array("id").alias("path"))
    h_names = ["hops"] + (["path"] if with_paths else [])
    c_names = ["cost", "hops"] + (["path"] if with_paths else [])
    best = cut_lineage(
        _seeds(seeds).select(
            "seed", "id",
            F.struct(*h_fields, F.lit(1).alias("new")).alias("h"),
            F.struct(*c_fields, F.lit(1).alias("new")).alias("c"),
        ),
    )
    frontier = best
    for _ in range(max_hops):
        hc = [(F.col("h.hops") + 1).alias("hops")]
        cc = [(F.col("c.cost") + F.col("_cost")).alias("cost"), (F.col("c.hops") + 1).alias("hops")]
        if with_paths:
            hc.append(_extend(F.col("h.path"), F.col("_to"), backward).alias("path"))
            cc.append(_extend(F.col("c.path"), F.col("_to"), backward).alias("path"))
        cand = (
            step.join(frontier, "id")
            .select(
                "seed", F.col("_to").alias("id"),
                F.when(
                    (F.col("h.new") == 1) & _within_reach(F.col("h.hops") + 1, max_hops, ends),
                    F.struct(*hc, F.lit(1).alias("new")),
                ).alias("h"),
                F.when(
                    (F.col("c.new") == 1) & _within_reach(F.col("c.hops") + 1, max_hops, ends),
                    F.struct(*cc, F.lit(1).alias("new")),
                ).alias("c"),
            )
            .where(F.col("h").isNotNull() | F.col("c").isNotNull())
            .groupBy("seed", "id")
            .agg(F.min("h").alias("h"), F.min("c").alias("c"))
        )
        old = best.select(
            "seed", "id",
            F.struct(*[F.col("h." + n).alias(n) for n in h_names], F.lit(0).alias("new")).alias("h"),
            F.struct(*[F.col("c." + n).alias(n) for n in c_names], F.lit(0).alias("new")).alias("c"),
        )
        best = cut_lineage(
            old.unionByName(cand).groupBy("seed", "id").agg(F.min("h").alias("h"), F.min("c").alias("c")),
        )
        frontier = best.where((F.col("h.new") == 1) | (F.col("c.new") == 1))
        if frontier.isEmpty():
            break
    out = [
        F.col("seed"), F.col("id"), F.col("h.hops").alias("hops"),
        F.col("c.cost").alias("cost"), F.col("c.hops").alias("cost_hops"),
    ]
    if with_paths:
        out += [F.col("h.path").alias("hop_path"), F.col("c.path").alias("cost_path")]
    return best.select(*out)
