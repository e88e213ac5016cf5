"""A Merkle manifest of a table: one digest for all rows, and a short proof for each.

Rows are the leaves of one tree per group, in the order of their ids, and the
groups' tops are the leaves of a last tree.  No row is sorted into place.  Each
group's ids are merged into bitmaps of 64 ids, of which only filled ones are kept.
Running popcounts over the bitmaps form a directory, so that a leaf's coordinate is
its bitmap's first place plus the set bits below its own.

Leaves then go to slot arrays keyed by group and coordinate.  An array is reduced to
one node in one step, and those nodes fill the next, far smaller arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

# Levels that one slot array covers, so it has 2**LEVELS slots.
LEVELS = 10
# Bits of a bitmap's number, or of a directory entry, that one directory level covers.
_FAN = (10, 16, 16)

_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def digest(text: str) -> str:
    """The lowercase hex SHA-256 of a text."""
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*fields: str | Column) -> Column:
    """A row's digest: each field with its length in bytes, so that no two rows look alike."""
    held = [F.col(f) if isinstance(f, str) else f for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"),
                                                 f.cast("string")), F.lit("-")) for f in held]), 256)


def climb(nodes: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """The node above ``nodes`` after ``levels`` levels, and the nodes of each level below it."""
    below = []
    for _ in range(levels):
        below.append(nodes)
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], below


def steps_above(below: list[list[str]], slot: int) -> list[dict[str, str]]:
    """The sibling to the left or right of a slot's node at each level; empty where there is none."""
    steps = []
    for nodes in below:
        sibling = slot ^ 1
        other = nodes[sibling] if sibling < len(nodes) else ""
        steps.append({"left": other if slot & 1 else "", "right": "" if slot & 1 else other})
        slot >>= 1
    return steps


def fold(node: str, steps: list[dict[str, str]]) -> str:
    """The top of the tree that ``node`` and its siblings lead to."""
    for step in steps:
        node = digest(step["left"] + node + step["right"])
    return node


def _levels(size: int) -> int:
    """Levels that an array of a tree with ``size`` nodes climbs."""
    return min(LEVELS, (size - 1).bit_length())


def _each(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as a slot array is large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _raise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node above each slot array."""
    for row in _each(batches):
        top = climb([slot["node"] for slot in row["slots"]], _levels(row["size"]))[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["tree"]], pa.int32()), pa.array([row["block"]], pa.int64()), pa.array([top])],
            ["tree", "place", "node"])


def _lower(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps from each node of an array to the top of its tree."""
    for row in _each(batches):
        _, below = climb([slot["node"] for slot in row["slots"]], _levels(row["size"]))
        first, count = row["block"] << LEVELS, len(row["slots"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["tree"]] * count, pa.int32()), pa.array(range(first, first + count), pa.int64()),
             pa.array([steps_above(below, i) + row["steps"] for i in range(count)], pa.list_(_STEP))],
            ["tree", "place", "steps"])


def _prove(root: str):
    """Each leaf with its proof, and the root that its claimed digest leads to."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            slots, above = row["slots"], row["steps"]
            _, below = climb([slot["node"] for slot in slots], _levels(row["size"]))
            beyond = "".join(step["left"] + step["right"] for step in above)
            folded: dict[str, str] = {}  # above the array, equal nodes lead to equal roots
            proofs, roots = [], []
            for i, slot in enumerate(slots):
                steps = steps_above(below, i)
                proofs.append(digest("".join(step["left"] + step["right"] for step in steps) + beyond))
                top = fold(slot["claimed"], steps)
                if top not in folded:
                    folded[top] = fold(top, above)
                roots.append(folded[top])
            count = len(slots)
            yield pa.RecordBatch.from_arrays(
                [pa.array([slot["id"] for slot in slots], pa.int64()), pa.array([slot["node"] for slot in slots]),
                 pa.array([row["subroot"]] * count), pa.array([root] * count), pa.array(proofs), pa.array(roots),
                 pa.array([found == root for found in roots])],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return run


def _bitmaps(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """Per tree and run of 64 ids: the bitmap, its rows, and the rows before it in the tree.

    The directory has a level for each part of a bitmap's number.  A level adds up the
    counts below it and places each entry among those with the same parent, so no
    window holds more than 2**16 rows, however many ids a tree has.
    """
    level = scratch.store(
        leaves.groupBy("tree", F.shiftright("id", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits"), F.count("*").alias("n")), "bitmaps")
    key, levels = "word", [level]
    for depth, bits in enumerate(_FAN):
        parent = f"level_{depth}"
        level = level.groupBy("tree", F.shiftright(key, bits).alias(parent)).agg(F.sum("n").alias("n"))
        levels.append(level)
        key = parent
    # The highest level lies in one window per tree; rows without an id come first.
    before = "coalesce(sum(n) over (partition by tree{} order by {} rows between unbounded preceding and 1 preceding), 0)"
    starts = levels[-1].select("tree", key, F.expr(before.format("", key)).alias("first"))
    for depth in range(len(_FAN) - 1, -1, -1):
        child = f"level_{depth - 1}" if depth else "word"
        placed = levels[depth].withColumn(key, F.shiftright(child, _FAN[depth]))
        placed = placed.withColumn("before", F.expr(before.format(f", {key}", child)))
        starts = placed.alias("lower").join(
            starts.alias("upper"), F.expr(f"lower.tree = upper.tree and lower.{key} <=> upper.{key}")).select(
            "lower.tree", child, F.expr("first + before").alias("first"), *(["bits", "n"] if not depth else []))
        key = child
    return scratch.store(starts, "directory")


def _placed(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """``leaves`` with their coordinates in their trees."""
    bitmaps = _bitmaps(leaves, scratch)
    kept = ["tree", "id", "node", "claimed"]
    held = leaves.withColumn("word", F.shiftright("id", 6)).alias("leaf").join(
        bitmaps.alias("map"), F.expr("leaf.tree = map.tree and leaf.word <=> map.word"))
    held = held.select("leaf.*", "first", "bits", "n")
    single = "id is not null and n = bit_count(bits)"
    ranked = held.where(single).select(*kept, F.expr(
        "first + bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))").alias("place"))
    # Some id of these bitmaps repeats or is missing; equal rows are counted, not listed.
    tied = (held.where(f"not ({single})").groupBy(*kept, "word", "first").agg(F.count("*").alias("copies"))
            .withColumn("part", F.substring("node", 1, 4)))
    before = "coalesce(sum({}) over (partition by tree, word{} order by {} rows between unbounded preceding and 1 preceding), 0)"
    parts = (tied.groupBy("tree", "word", "id", "part").agg(F.sum("copies").alias("n"))
             .withColumn("before", F.expr(before.format("n", "", "id, part"))).drop("n"))
    tied = tied.withColumn("among", F.expr(before.format("copies", ", id, part", "node, claimed"))).alias("tied").join(
        parts.alias("parts"), F.expr("tied.tree = parts.tree and tied.word <=> parts.word and tied.id <=> parts.id "
                                     "and tied.part = parts.part"))
    spread = tied.select(*[f"tied.{c}" for c in kept], F.expr(
        "explode(sequence(first + before + among, first + before + among + copies - 1))").alias("place"))
    return ranked.union(spread)


def _arrays(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    """Nodes gathered in slot arrays, with the number of nodes that their tree has."""
    slots = F.array_sort(F.collect_list(F.struct(*[c for c in nodes.columns if c != "tree"])))
    return (nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("block")).agg(slots.alias("slots"))
            .join(sizes, "tree"))


def _grow(nodes: DataFrame, sizes: DataFrame, scratch: Scratch, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The slot arrays of every stage from ``nodes`` up, and the top of each tree.

    ``nodes`` has ``place`` as its first column after ``tree``; ``sizes`` counts each tree's nodes.
    """
    sizes = scratch.store(sizes, f"{name}-sizes")
    largest = sizes.agg(F.max("size")).first()[0] or 0
    stages: list[DataFrame] = []
    while not stages or largest > 1:
        stages.append(scratch.store(_arrays(nodes, sizes), f"{name}-{len(stages)}"))
        nodes = scratch.store(stages[-1].mapInArrow(_raise, "tree int, place long, node string"),
                              f"{name}-{len(stages)}-nodes")
        sizes = sizes.select("tree", F.expr(f"shiftright(size - 1, {LEVELS}) + 1").alias("size"))
        largest = ((largest - 1) >> LEVELS) + 1
    return stages, nodes


def manifest(rows: DataFrame, leaf: Column, claimed: Column | None = None, group: str = "lang",
             id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``rows`` with its place in the manifest proved.

    ``leaf`` is a row's digest, and ``claimed`` a digest to be checked in its place, by
    default the same.  Returns ``doc_id``, ``leaf``, ``subroot`` (top of its group's tree),
    ``root``, ``proof_sha256`` (digest of all siblings on the way up), ``folded_root`` (what
    ``claimed`` and the siblings lead to) and ``verified`` (whether that is the root).

    Leaves ascend by id; rows without an id come first, and rows that repeat an id follow
    one another by digest.  Groups ascend by their UTF-8 bytes, rows without a group first.
    A node without a sibling is hashed alone.  An empty table gives an empty result.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    hashed = scratch.store(rows.select(
        F.col(group).alias("group"), F.col(id_column).cast("long").alias("id"), leaf.alias("node"),
        (leaf if claimed is None else claimed).alias("claimed")), "leaves")
    # One row per group: numbering them takes one small task.
    trees = scratch.store(hashed.select("group").distinct().select(
        F.expr("cast(row_number() over (order by group nulls first) as int) - 1").alias("tree"), "group"), "groups")
    leaves = hashed.join(trees, hashed["group"].eqNullSafe(trees["group"])).select("tree", "id", "node", "claimed")
    size = F.count("*").alias("size")
    stages, tops = _grow(_placed(leaves, scratch).select("tree", "place", "node", "claimed", "id"),
                         leaves.groupBy("tree").agg(size), scratch, "rows")
    subroots = tops.select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"), "node")
    crown, top = _grow(subroots, subroots.groupBy("tree").agg(size), scratch, "subroots")
    root = top.first()

    none = F.lit([]).cast("array<struct<left:string,right:string>>")
    steps = top.select("tree", "place", none.alias("steps"))
    for stage in reversed(crown):
        steps = _descend(stage, steps)
    steps = steps.select(F.col("place").cast("int").alias("tree"), F.lit(0).cast("long").alias("place"), "steps")
    for stage in reversed(stages[1:]):
        steps = _descend(stage, steps)
    last = (stages[0].join(steps.withColumnRenamed("place", "block"), ["tree", "block"])
            .join(tops.select("tree", F.col("node").alias("subroot")), "tree"))
    return last.select("slots", "size", "steps", "subroot").mapInArrow(
        _prove(root.node if root else ""),
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def _descend(stage: DataFrame, steps: DataFrame) -> DataFrame:
    """The steps of every node of a stage, from those of the nodes above its arrays."""
    return (stage.join(steps.withColumnRenamed("place", "block"), ["tree", "block"])
            .select("tree", "block", "slots", "size", "steps")
            .mapInArrow(_lower, "tree int, place long, steps array<struct<left:string,right:string>>"))
