"""Near-duplicate groups from bottom-k sketches and exact verification.

Every document is the set of its distinct word shingles.  One hash function
orders all shingles; the `sketch_size` smallest hashes of a set are its
sketch.  The steps:

1. Documents with equal sets form one class, which goes on as one node.
2. Inverted lists of the retained values generate overlaps.  A value only
   one class holds cannot link anything.  Of the rest, each class enters the
   lists of its rarest values only: two similar sets share so much of their
   sketches that they must also share one of these (`prefix_length`).  Text
   that many unlike documents quote thus opens no long lists.
3. In each list every class is compared with the list's leader, the class
   whose values are held most widely, so a group costs its size and not its
   square.  Lists that still hold several components are searched for the
   links between those, so that none is lost: their classes are compared by
   what sets them apart from a common reference, as edited copies of one text
   differ from each other wherever their edits do (`_shared_differences`).
   Copies with an edit in common are compared with the least edited of them
   first, and with each other only if that leaves them in different components.
4. The union of two sketches estimates the similarity and drops hopeless
   pairs; the full sets decide the others.
5. Connected components of the links are the groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelhouse.llm.components import connected_components
from keelhouse.llm.tables import list_array, map_text, row_key
from keelhouse.llm.words import shingles
from keelhouse.storage import stored

MISS = 1e-7  # chance that sampling hides one pair at the threshold


def _tail(n: int, p: float, miss: float) -> int:
    """Least m such that more than m of n trials succeed with chance below `miss`."""
    left = 1.0
    for m in range(n + 1):
        left -= math.comb(n, m) * p**m * (1 - p) ** (n - m)
        if left < miss:
            return m
    return n


def prefix_length(sketch_size: int, threshold: float) -> int:
    """How many of its rarest values a sketch must post to meet every similar one."""
    return min(sketch_size, _tail(sketch_size, 1 - threshold, MISS) + 1)


def _sketches(size: int, shingle_words: int):
    def make(texts: list[bytes | None]) -> list:
        sets = [shingles(t, shingle_words) for t in texts]
        prints = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        return [prints, [len(s) for s in sets], list_array([s[:size] for s in sets])]

    return make


def _verified(threshold_pct: int, shingle_words: int):
    def check(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, its = None, None
        for part in parts:
            keep = []
            for a, b, text_a, text_b in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if b != leader:
                    leader, its = b, shingles(text_b, shingle_words)
                own = shingles(text_a, shingle_words)
                both = len(np.intersect1d(own, its, assume_unique=True))
                keep.append(100 * both >= threshold_pct * (len(own) + len(its) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return check


def near_duplicates(docs: DataFrame, threshold_pct: int = 80, shingle_words: int = 5, sketch_size: int = 32) -> DataFrame:
    """Group the documents (doc_id, text) whose shingle sets have a Jaccard
    similarity of at least `threshold_pct` percent, directly or by a chain.

    Returns one row per input row: doc_id, row_key, n_shingles, component_id
    (smallest doc_id of the group), kept (doc_id = component_id) and
    fingerprint, group (the row's class of equal sets and its group; both
    null without words).  A null or empty text has no shingles and stays
    alone; repeated rows share their class; a row without doc_id can link
    others but names no group, and is kept only if no row of its group has
    an id.
    """
    threshold = threshold_pct / 100
    source = docs.select("doc_id", "text").withColumn("row_key", row_key())
    sketched = stored(
        map_text(source, "fingerprint binary, n_shingles bigint, sketch array<bigint>", _sketches(sketch_size, shingle_words)),
        "sketches",
    )
    classes = stored(
        sketched.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min("row_key").alias("row_key"),
            F.first("n_shingles").alias("n"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )

    postings = classes.select("node", F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    widely = postings.join(shared, "value").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("held", "value"))).alias("values"))
    alone = F.least("n", F.lit(sketch_size)) - F.size("values")
    post = F.greatest(F.lit(0), F.lit(prefix_length(sketch_size, threshold)) - alone).cast("int")
    heat = F.aggregate("values", F.lit(0).cast("bigint"), lambda total, x: total + x.held)
    lists = stored(
        widely.join(classes.select("node", "n"), "node")
        .select("node", "n", heat.alias("heat"), F.slice("values", F.lit(1), post).getField("value").alias("posted"))
        .select("*", F.explode("posted").alias("value")),
        "lists",
    )
    texts = stored(_texts_of(source, classes, lists), "texts")

    leaders = lists.groupBy("value").agg(F.max(F.struct("heat", "node", "n")).alias("leader"))
    first = lists.join(leaders, "value").where("node <> leader.node").select(
        F.col("node").alias("a"), "n", F.col("leader.node").alias("b"), F.col("leader.n").alias("m")
    )
    links = stored(_links(first, classes, texts, threshold_pct, shingle_words, sketch_size), "links")
    roots = connected_components(links)
    common, near = _shared_differences(lists, roots, texts, threshold_pct, shingle_words)
    for pairs in (lambda: _to_leaders(common, threshold_pct).union(near), lambda: _across(common, roots, threshold_pct)):
        more = stored(_links(pairs(), classes, texts, threshold_pct, shingle_words, sketch_size), "links")
        if not more.isEmpty():
            roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    grouped = classes.join(roots, "node", "left").select(
        "fingerprint", "least_id", F.coalesce("root", "node").alias("group")
    )
    named = grouped.join(grouped.groupBy("group").agg(F.min("least_id").alias("component_id")), "group")
    own = sketched.select("doc_id", "row_key", "n_shingles", "fingerprint")
    out = own.join(named.select("fingerprint", "group", "component_id"), "fingerprint", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.withColumn("component_id", component).select(
        "doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"), "row_key", "fingerprint", "group"
    )


def _texts_of(source: DataFrame, classes: DataFrame, lists: DataFrame) -> DataFrame:
    """One text for each class that stands in a list."""
    wanted = classes.join(lists.select("node").distinct(), "node", "left_semi").select("row_key", "node")
    return source.join(wanted, "row_key").groupBy("node").agg(F.first("text").alias("text"))


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, threshold_pct: int, shingle_words: int, sketch_size: int) -> DataFrame:
    """The pairs (a, b with set sizes n, m) that are similar enough."""
    sized = pairs.where(100 * F.least("n", "m") >= threshold_pct * F.greatest("n", "m")).select("a", "b").distinct()
    sketch = classes.select("node", "sketch")
    known = sized.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, sketch_size)
    in_both = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), F.col("of_both")))
    least = sketch_size - _tail(sketch_size, 1 - threshold_pct / 100, MISS)
    likely = known.withColumn("of_both", union).where(
        F.when(F.size("of_both") < sketch_size, 100 * in_both >= threshold_pct * F.size("of_both")).otherwise(in_both >= least)
    )
    text = texts.select("node", F.col("text").cast("binary"))
    return (
        likely.select("a", "b")
        .join(text.toDF("a", "text_a"), "a")
        .join(text.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_verified(threshold_pct, shingle_words), "a bigint, b bigint")
    )


def _own_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """How many shingles each of `texts` (node, text) shares with no other."""

    def make(batch: list[bytes | None]) -> list:
        return [list_array([shingles(t, shingle_words) for t in batch])]

    rows = map_text(texts, "shingles array<bigint>", make).select("node", F.explode("shingles").alias("shingle"))
    once = rows.groupBy("shingle").agg(F.count("*").alias("held"), F.min("node").alias("node")).where("held = 1")
    return once.groupBy("node").agg(F.count("*").alias("own"))


def _differences(threshold_pct: int, shingle_words: int):
    """Shingles that only one of node and reference has, and whether they are similar."""

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reference, its = None, None
        for part in parts:
            near, apart = [], []
            for ref, text, ref_text in zip(*(part.column(c).to_pylist() for c in ("ref", "text", "ref_text")), strict=True):
                if ref != reference:
                    reference, its = ref, shingles(ref_text, shingle_words)
                own = shingles(text, shingle_words)
                apart.append(np.setxor1d(own, its, assume_unique=True))
                union = (len(own) + len(its) + len(apart[-1])) // 2
                near.append(100 * (union - len(apart[-1])) >= threshold_pct * union)
            columns = [part.column(c) for c in ("ref", "node", "n", "m")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(near, type=pa.bool_()), list_array(apart)], names=["ref", "node", "n", "m", "near", "apart"])

    return compare


def _shared_differences(
    lists: DataFrame, roots: DataFrame, texts: DataFrame, threshold_pct: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Where else members of one list with several components can be similar.

    Members of about the same size get a common reference, one of them.  Two
    sets differ exactly where their differences from the reference do.  So a
    set that is not similar to the reference is similar to another one only if
    these differences overlap, and by how much follows from their sizes.  What
    no other member of the reference has cannot be in an overlap.  Members
    therefore meet in lists of the rarest shared differences only.

    Returns these lists (ref, shingle, node, n, and the numbers of differences
    and of shared ones) and the pairs of a node and its similar reference.
    """
    placed = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    unsettled = stored(placed.join(mixed.select("value"), "value", "left_semi"), "unsettled")
    own = _own_shingles(texts.join(unsettled.select("node").distinct(), "node", "left_semi"), shingle_words)
    able = unsettled.join(own, "node", "left").where(100 * (F.col("n") - F.coalesce("own", F.lit(0))) >= threshold_pct * F.col("n"))

    sizes = F.sequence(F.floor(F.log2("n")), F.floor(F.log2(F.col("n") * 100 / threshold_pct)))
    sized = stored(able.select("value", "node", "n", "heat", "root", F.explode(sizes).alias("size")), "able")
    chosen = sized.groupBy("value", "size").agg(F.max(F.struct("heat", "node", "n")).alias("ref"), F.min("root").alias("low"), F.max("root").alias("high"))
    chosen = chosen.where("low <> high").select("value", "size", F.col("ref.node").alias("ref"), F.col("ref.n").alias("m"))
    members = sized.join(chosen, ["value", "size"]).where("node <> ref").select("ref", "node", "n", "m").distinct()
    text = texts.select("node", F.col("text").cast("binary").alias("text"))
    apart = stored(
        members.join(text, "node")
        .join(text.toDF("ref", "ref_text"), "ref")
        .mapInArrow(_differences(threshold_pct, shingle_words), "ref bigint, node bigint, n bigint, m bigint, near boolean, apart array<bigint>"),
        "apart",
    )

    each = apart.select("ref", "node", F.explode("apart").alias("shingle"))
    held = each.groupBy("ref", "shingle").agg(F.count("*").alias("held")).where("held > 1")
    common = each.join(held, ["ref", "shingle"]).groupBy("ref", "node").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("common"))
    apart_size = F.size("apart")
    least = F.greatest(F.lit(1), F.ceil((threshold_pct * apart_size - (100 - threshold_pct) * F.col("n")) / threshold_pct))
    first = F.slice("common", F.lit(1), F.greatest(F.lit(0), F.size("common") - least + 1).cast("int")).getField("shingle")
    posted = apart.join(common, ["ref", "node"]).select(
        "ref", "node", "n", apart_size.alias("apart"), F.size("common").alias("common"), F.explode(first).alias("shingle")
    )
    return stored(posted, "differences"), apart.where("near").select(F.col("node").alias("a"), "n", F.col("ref").alias("b"), "m")


def _may_be_similar(threshold_pct: int) -> Column:
    """Whether enough differences of a and b can be the same ones."""
    differ = F.col("apart_a") + F.col("apart_b") - 2 * F.least("common_a", "common_b")
    return (100 + threshold_pct) * differ <= (100 - threshold_pct) * (F.col("n") + F.col("m"))


def _to_leaders(common: DataFrame, threshold_pct: int) -> DataFrame:
    """Each member of a list of shared differences with the one that differs least."""
    leader = F.min(F.struct("apart", "node", "n", "common")).alias("leader")
    leaders = common.groupBy("ref", "shingle").agg(leader).select(
        "ref", "shingle", F.col("leader.node").alias("b"), F.col("leader.n").alias("m"), F.col("leader.apart").alias("apart_b"), F.col("leader.common").alias("common_b")
    )
    members = common.withColumnsRenamed({"node": "a", "apart": "apart_a", "common": "common_a"})
    return members.join(leaders, ["ref", "shingle"]).where((F.col("a") != F.col("b")) & _may_be_similar(threshold_pct)).select("a", "n", "b", "m")


def _across(common: DataFrame, roots: DataFrame, threshold_pct: int) -> DataFrame:
    """Pairs of a list of shared differences that are still in different components.

    Members outside the list's largest component meet members of other
    components, so a list with one component gives no pair.
    """
    placed = common.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = placed.groupBy("ref", "shingle", "root").agg(F.count("*").alias("members"))
    mixed = parts.groupBy("ref", "shingle").agg(F.max(F.struct("members", "root")).alias("most"), F.count("*").alias("parts")).where("parts > 1")
    open_lists = stored(placed.join(mixed.select("ref", "shingle", F.col("most.root").alias("main")), ["ref", "shingle"]), "open_lists")
    few = open_lists.where("root <> main").drop("main").toDF("ref", "shingle", "a", "n", "apart_a", "common_a", "root_a")
    every = open_lists.withColumnsRenamed({"node": "b", "n": "m", "apart": "apart_b", "common": "common_b"})
    return few.join(every, ["ref", "shingle"]).where(
        F.expr("root_a <> root and (root = main or a < b)") & _may_be_similar(threshold_pct)
    ).select("a", "n", "b", "m")
