"""Similarity join of word-shingle sets over a token-group matrix.

Similar documents are put into groups of bounded size, and the union of each group's
shingles is stored.  The matrix tells which groups hold a rare shingle, so a document
meets only groups that may hold a similar one.  No member can share more shingles with
it than the group's union does; only groups that reach the limit by that bound are
opened and compared member by member.

Links matter only between documents that are not yet connected.  Each shingle's first
group meets all its documents.  After that, most copies of one text are connected, and
only documents outside their shingle's largest component look at its other groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import shingles
from ledgerline.llm.components import connected_components
from ledgerline.llm.near_duplicates import band_count, banded
from ledgerline.llm.scratch import Scratch

# Shingles that a group of documents has in all, about; a longer document is a group of its own.
GROUP_SHINGLES = 200_000
# Documents that one task compares with a group.
QUERIES = 2048
# Share of pairs exactly at the limit that the first filter may lose.
MISSED = 1e-9


def _least(percent: int, n: int) -> int:
    """Shingles of a set with ``n`` that a similar one must have."""
    return -(-percent * n // 100)


def _whole(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in shingles.shingle_sets(batches, words):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                                              shingles.as_lists(sets)], ["id", "n", "members"])

    return run


class Group:
    """The shingles of a group's members, each with the members that have it."""

    def __init__(self, members: list[np.ndarray]):
        self.sizes = np.array([len(m) for m in members])
        tokens = np.concatenate(members)
        order = np.argsort(tokens, kind="stable")
        self.holders = np.repeat(np.arange(len(members)), self.sizes)[order]
        self.union, first = np.unique(tokens[order], return_index=True)
        self.first = np.append(first, len(tokens))

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members with ``percent`` of the union in common; empty without a look inside if the bound rules them out."""
        at = np.searchsorted(self.union, query)
        at[at == len(self.union)] = 0
        at = at[self.union[at] == query]
        if len(at) < _least(percent, len(query)):
            return at[:0]
        lengths = self.first[at + 1] - self.first[at]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(self.first[at] - ends + lengths, lengths)
        shared = np.bincount(self.holders[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= percent * (self.sizes + len(query) - shared))


def _sets(table: pa.Table) -> list[np.ndarray]:
    column = table.column("members").combine_chunks()
    content, ends = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().to_pylist()])
    return [content[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _open(percent: int):
    """Links that join documents to a group's components, and no more than it takes to join them."""
    def run(key: tuple, queries: pa.Table, members: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if queries.num_rows and members.num_rows:
            members = members.sort_by("id")
            group, ids = Group(_sets(members)), members.column("id").to_numpy()
            label = np.unique(members.column("component").to_numpy(), return_inverse=True)[1]
            for own, query in zip(queries.column("id").to_pylist(), _sets(queries), strict=True):
                similar = group.similar(query, percent)
                labels, first = np.unique(label[similar], return_index=True)
                found += [(own, other) for other in ids[similar[first]].tolist() if other != own]
                if len(labels) > 1:
                    label[np.isin(label, labels)] = labels[0]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def _compare(met: DataFrame, sets: DataFrame, groups: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between the documents and groups of ``met``."""
    slices = met.groupBy("group").agg(F.ceil(F.count("*") / QUERIES).alias("slices"))
    queries = (met.join(slices, "group").join(sets.select("id", "members"), "id")
               .selectExpr("group", "pmod(xxhash64(id), slices) as slice", "id", "members"))
    members = (groups.join(slices, "group").join(sets.select("id", "members"), "id").join(components, "id")
               .selectExpr("group", "explode(sequence(0L, slices - 1)) as slice", "id", "component", "members as members"))
    return (queries.groupBy("group", "slice").cogroup(members.groupBy("group", "slice"))
            .applyInArrow(_open(percent), "a long, b long"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the component of documents that it is similar to.

    Returns ``doc_id``, ``n_shingles`` (its set of ``words``-word shingles) and
    ``component_id`` (the smallest id reachable over links).  Two documents are linked if
    they share ``percent`` of their union or more.  Links are confirmed on full sets; a share
    ``MISSED`` of pairs exactly at the limit may be lost.  Case of A-Z does not count.

    Null texts and texts without words have an empty set and link with nothing.  Rows that
    repeat an id share its component.  Rows without an id have none and link with nothing.
    """
    scratch = Scratch(docs.sparkSession, "token-groups")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    known = scratch.store(texts.mapInArrow(
        banded(words, band_count(percent / 100, MISSED)),
        "id long, n_shingles long, print_a long, print_b long, buckets array<long>"), "banded")
    same = ["print_a", "print_b", "n_shingles"]
    filled = known.where("n_shingles > 0 and id is not null")
    classes = scratch.store(filled.groupBy(same).agg(F.min("id").alias("first_id")), "classes")
    # Most documents agree with no other in any band of minima, and have no similar one.
    heads = filled.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
    spread = heads.select("id", F.explode("buckets").alias("bucket"))
    shared = spread.groupBy("bucket").count().where("count > 1").select("bucket")
    near = scratch.store(spread.join(shared, "bucket", "left_semi").select("id").distinct(), "near")
    # Whichever side is small, texts are shuffled once: the plan is the same at every size.
    sets = scratch.store(texts.join(near.hint("merge"), "id").dropDuplicates(["id"])
                         .mapInArrow(_whole(words), "id long, n long, members array<long>"), "sets")

    keys = scratch.store(shingles.rarest(sets, percent), "keys")
    anchors = keys.groupBy("id", "n").agg(F.min_by("token", F.xxhash64("token")).alias("anchor"))
    parts = anchors.groupBy("anchor").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parts"))
    groups = scratch.store(anchors.join(parts, "anchor").selectExpr(
        "id", "xxhash64(anchor, pmod(xxhash64(id), parts)) as group"), "groups")
    placed = keys.join(groups, "id")
    matrix = scratch.store(placed.groupBy("token", "group").agg(F.min("n").alias("low"), F.max("n").alias("high")), "matrix")
    fits = f"100 * n >= {percent} * low and {percent} * n <= 100 * high"

    first = matrix.groupBy("token").agg(F.min("group").alias("group"), F.count("*").alias("n_groups"))
    met = scratch.store(keys.join(matrix.join(first.select("token", "group"), ["token", "group"]), "token").where(fits)
                        .select("id", "group").distinct(), "met-first")
    alone = sets.select("id", F.col("id").alias("component"))
    links = scratch.store(_compare(met, sets, groups, alone, percent), "links-first")
    joined = connected_components(links, scratch, "components-first")
    components = scratch.store(sets.select("id").join(joined.toDF("id", "joined"), "id", "left")
                               .select("id", F.coalesce("joined", "id").alias("component")), "components")

    # Of two unconnected documents with a shingle in common, one is outside its largest component.
    labelled = keys.join(components, "id")
    largest = (labelled.groupBy("token", "component").agg(F.count("*").alias("size"))
               .groupBy("token").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                     F.count("*").alias("n_components")).where("n_components > 1"))
    rest = labelled.join(largest, "token").where("component <> largest").select("id", "n", "token")
    met = scratch.store(rest.join(matrix, "token").where(fits).select("id", "group").distinct()
                        .join(met, ["id", "group"], "left_anti"), "met-rest")
    more = scratch.store(_compare(met, sets, groups, components, percent), "links-rest")
    joined = connected_components(more.union(joined), scratch, "components-rest")

    found = known.join(classes, same, "left").join(joined, F.col("first_id") == F.col("node"), "left")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.when(
        F.col("id").isNotNull(), F.coalesce("component", "first_id", "id")).alias("component_id"))
