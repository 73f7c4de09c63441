"""Find near-duplicate documents with a chosen-path set similarity join.

A document is the set of its distinct word shingles. Independent trees branch
on minwise tokens: in each tree a document walks to the node named by the
smallest tokens of its set under that tree's hash functions, so similar sets
tend to reach the same node. A node with few documents is compared
exhaustively; in a larger one, sets close to its first document are settled and
the others branch on further tokens. Candidates found in any tree are then
confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from lotprice.llm.components import connected_components
from lotprice.llm.storage import stored
from lotprice.llm.text import CASELESS, mix, slices

TOKENS = 48  # minwise tokens by which two sets are compared
TREES = 32
FIRST_DEPTH, STEP, LAST_DEPTH = 4, 2, 8
SMALL_NODE = 32
GROUP_DOCS, GROUP_SHINGLES = 256, 1_000_000
ANCHORS = 32
# A set that agrees with its node's smallest document on this many tokens needs no
# further branching: by the triangle inequality of the Jaccard distance, whatever is
# similar to it is then close enough to that document to become a candidate too.
SETTLED = 43

_RANDOM = np.random.default_rng(99)
# Each tree has functions of its own, so that trees miss a pair independently.
_MULTIPLIERS = (_RANDOM.integers(1, 2**63, TOKENS + TREES * LAST_DEPTH, dtype=np.uint64) * np.uint64(2)
                + np.uint64(1))


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles of
    ``words`` words (A-Z lower-cased). A text with fewer words is one shingle;
    a text without words has none."""
    for texts in slices(column):
        starts, ends, firsts = texts.words()
        hashes = texts.spans(texts.prefix(CASELESS), starts, ends)
        joined = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k: k + len(joined)] + np.uint64(1))
        for first, last in zip(firsts, firsts[1:]):
            if last - first >= words:
                yield np.unique(joined[first: last - words + 1])
            elif last > first:
                short = np.array([last - first], np.uint64)
                for value in hashes[first:last, None]:
                    short = mix(short * np.uint64(0x9E3779B97F4A7C15) + value)
                yield short
            else:
                yield np.zeros(0, np.uint64)


def _minwise(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The tokens for comparison, and 16 bits of each token on the trees' paths."""
    lowest = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for part in range(0, len(shingles), 1024):
        np.minimum(lowest, (shingles[None, part: part + 1024] * _MULTIPLIERS[:, None]).min(1), out=lowest)
    lowest = mix(lowest)
    return ((lowest[:TOKENS] >> np.uint64(32)).astype(np.uint32).view(np.int32),
            (lowest[TOKENS:] >> np.uint64(48)).astype(np.uint16).tobytes())


def _describe(words: int):
    """Size, two checksums that identify the set, its minwise tokens and its paths."""
    kind = StructType([StructField("n_shingles", LongType()), StructField("sum", LongType()),
                       StructField("mixed_sum", LongType()), StructField("tokens", ArrayType(IntegerType())),
                       StructField("paths", BinaryType())])

    @F.arrow_udf(kind)
    def describe(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            size, sums, mixed, tokens, paths = [], [], [], [], []
            for shingles in shingle_sets(column, words):
                size.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                mixed.append(mix(shingles).sum(dtype=np.uint64))
                own, path = _minwise(shingles)
                tokens.append(own)
                paths.append(path)
            values = np.concatenate(tokens) if tokens else np.zeros(0, np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(size, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                 pa.array(np.array(mixed, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, len(values) + 1, TOKENS, dtype=np.int32), pa.array(values)),
                 pa.array(paths, pa.binary())],
                kind.names)

    return describe


def _labels(linked, n: int, seeds: np.ndarray) -> np.ndarray:
    """Labels of the connected groups among ``n`` items. ``linked(i, rest)``
    marks the items of ``rest`` linked to item ``i``. Every seed meets all items
    but those already in its group, so a group of copies costs few comparisons."""
    labels, waiting = np.arange(n), np.ones(n, bool)
    for item in seeds:
        waiting[item] = False
        rest = np.flatnonzero((labels != labels[item]) & waiting)
        if len(rest):
            hit = rest[linked(item, rest)]
            if len(hit):
                labels[np.isin(labels, labels[hit])] = labels[item]
    return labels


def _similar_in_node(least_equal: int):
    """Links among the documents of a small node whose minwise tokens agree."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            flat = members.flatten()
            ids = np.asarray(flat.field("doc"))
            tokens = np.asarray(flat.field("tokens").flatten()).reshape(len(ids), TOKENS)
            bounds = np.concatenate([[0], np.cumsum([len(m) for m in members])])
            left, right = [], []
            two = np.flatnonzero(np.diff(bounds) == 2)
            a, b = bounds[two], bounds[two] + 1
            near = (tokens[a] == tokens[b]).sum(1) >= least_equal
            left.append(ids[a[near]])
            right.append(ids[b[near]])
            for k in np.flatnonzero(np.diff(bounds) > 2):
                own = tokens[bounds[k]: bounds[k + 1]]
                own_ids = ids[bounds[k]: bounds[k + 1]]
                labels = _labels(lambda i, rest: (own[rest] == own[i]).sum(1) >= least_equal, len(own), range(len(own)))
                left.append(own_ids[labels])
                right.append(own_ids)
            a, b = np.concatenate(left), np.concatenate(right)
            pairs = np.unique(np.stack([a, b], axis=1)[a != b], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return compare


def _candidate_links(sets: DataFrame, least_equal: int) -> DataFrame:
    """Links (``a``, ``b``) between sets that met in a node of some tree and
    look similar there. ``sets``: doc, tokens, paths."""

    def node(depth: int, tree: int):
        return F.xxhash64(F.lit(tree), F.substring("paths", 2 * LAST_DEPTH * tree + 1, 2 * depth))

    def branch(rows: DataFrame, depth: int) -> DataFrame:
        nodes = F.array(*(F.struct(F.lit(tree).alias("tree"), node(depth, tree).alias("node"))
                          for tree in range(TREES)))
        return rows.select("doc", F.explode(nodes).alias("at")).select("doc", "at.*")

    found, large = [], None
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1, STEP):
        walks = branch(sets, depth)
        if large is not None:  # only the documents and trees whose node was too large
            walks = walks.join(large, ["doc", "tree"], "left_semi")
        counts = walks.groupBy("node").agg(F.count("*").alias("size"), F.min("doc").alias("head")).where("size > 1")
        shared = walks.join(counts, "node").checkpoint()
        small = (shared.where(F.col("size") <= SMALL_NODE).join(sets, "doc")
                 .groupBy("node").agg(F.collect_list(F.struct("doc", "tokens")).alias("members"))
                 .select("members").mapInArrow(_similar_in_node(least_equal), "a long, b long"))
        found.append(small)
        crowded = shared.where(F.col("size") > SMALL_NODE)
        if crowded.isEmpty():
            break
        if depth == LAST_DEPTH:  # sets that agree on so many tokens are candidates as they are
            found.append(crowded.select(F.col("head").alias("a"), F.col("doc").alias("b")))
            break
        equal = F.aggregate(F.zip_with("tokens", "head_tokens", lambda a, b: (a == b).cast("int")),
                            F.lit(0), lambda total, one: total + one)
        compared = (crowded.join(sets, "doc")
                    .join(sets.select(F.col("doc").alias("head"), F.col("tokens").alias("head_tokens")), "head")
                    .select("doc", "tree", "head", equal.alias("equal")).checkpoint())
        found.append(compared.where(F.col("equal") >= least_equal).select(F.col("head").alias("a"), F.col("doc").alias("b")))
        large = compared.where(F.col("equal") < SETTLED).select("doc", "tree")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def _confirmed(percent: int):
    """Links among the documents of one group, on their full sets. Two sets are
    linked if ``100 * intersection >= percent * union``."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc").to_numpy()
        lists = table.column("shingles").combine_chunks()
        size = np.diff(np.asarray(lists.offsets))
        values, at = np.unique(np.asarray(lists.flatten()), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(size)])
        flags = np.zeros(len(values), bool)

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            own = at[bounds[i]: bounds[i + 1]]
            flags[own] = True
            close = (100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i]))
            common = np.zeros(len(rest), np.int64)
            for k in np.flatnonzero(close):
                common[k] = np.count_nonzero(flags[at[bounds[rest[k]]: bounds[rest[k] + 1]]])
            flags[own] = False
            return close & (100 * common >= percent * (size[rest] + size[i] - common))

        # A group holds seeds if its other documents meet elsewhere.
        seeds = np.flatnonzero(table.column("seed").to_numpy())
        labels = _labels(linked, len(ids), seeds if len(seeds) else range(len(ids)))
        return pa.table({"a": ids[labels], "b": ids})

    return compare


def _exact_links(clusters: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that give the components under the exact similarity in each cluster.

    A cluster of up to ``GROUP_DOCS`` documents is compared in one task. A
    larger one is dealt over several parts. First some of its documents, the
    anchors, meet every part. Documents then still outside the cluster's largest
    component meet the whole cluster too, in blocks of bounded size. All other
    pairs lie inside one component and need no comparison.
    """

    @F.arrow_udf(ArrayType(LongType()))
    def shingles(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([s.view(np.int64) for s in shingle_sets(column, words)], pa.list_(pa.int64()))

    sizes = clusters.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / GROUP_DOCS), F.ceil(F.sum("n_shingles") / GROUP_SHINGLES)).alias("groups"))
    members = stored(
        clusters.join(sizes, "cluster").join(docs.select(F.col("doc_id").alias("doc"), "text"), "doc")
        .select("doc", "cluster", "groups", F.pmod(F.xxhash64("doc"), "groups").alias("part"),
                shingles("text").alias("shingles")), "shingle-sets")

    confirm = _confirmed(percent)

    def compared(rows: DataFrame) -> DataFrame:
        return (rows.select("cluster", "part", "block", "doc", "shingles", "seed").groupBy("cluster", "part", "block")
                .applyInArrow(confirm, "a long, b long").where("a != b"))

    members = members.withColumns({"block": F.lit(0).cast("long"), "seed": F.lit(False)})
    links = compared(members.where("groups = 1"))
    large = members.where("groups > 1")
    if large.isEmpty():
        return links
    zero = F.lit(0).cast("long")
    sizes = large.groupBy("cluster").agg(F.ceil(F.count("*") / ANCHORS).alias("every"))
    anchors = (large.join(sizes, "cluster").where(F.pmod(F.xxhash64("doc", F.lit(1)), "every") == 0)
               .withColumns({"part": F.explode(F.sequence(zero, F.col("groups") - 1))}).withColumn("seed", F.lit(True)))
    found = compared(large.unionByName(anchors.select(*large.columns))).distinct().checkpoint()

    placed = (large.select("cluster", "doc")
              .join(connected_components(found).withColumnRenamed("node", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    main = (placed.groupBy("cluster", "component").count()
            .groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    outside = placed.join(main, "cluster").where("component != main").select("cluster", "doc").checkpoint()
    blocks = outside.groupBy("cluster").agg(F.ceil(F.count("*") / GROUP_DOCS).alias("blocks"))
    seeds = (large.join(outside, ["cluster", "doc"], "left_semi").join(blocks, "cluster")
             .withColumns({"block": F.pmod(F.xxhash64("doc", F.lit(2)), "blocks"),
                           "part": F.explode(F.sequence(zero, F.col("groups") - 1)), "seed": F.lit(True)}))
    others = large.join(blocks, "cluster").withColumn("block", F.explode(F.sequence(zero, F.col("blocks") - 1)))
    return links.unionByName(found).unionByName(
        compared(others.select(*large.columns).unionByName(seeds.select(*large.columns))))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether
    that is the document itself) for every row of ``docs`` (doc_id, text).
    Equal sets are collapsed first and compared once. Null and empty texts, and
    rows without an id, are linked with nothing. Rows that repeat an id get the
    same verdict.

    A pair at the very threshold is missed by all trees with a probability of
    about 1e-7, or 0.3 % where all its nodes are crowded; more similar pairs
    are safer. What is found is confirmed on full sets.
    """
    least_equal = max(1, round(TOKENS * (percent / 100 - 0.28)))
    described = stored(docs.select("doc_id", _describe(words)("text").alias("set")).select("doc_id", "set.*"),
                       "document-sets")
    same = ["n_shingles", "sum", "mixed_sum"]
    copies = (described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
              .agg(F.min("doc_id").alias("doc")))
    members = (described.join(copies, same, "left")
               .select("doc_id", "n_shingles", "tokens", "paths", F.coalesce("doc", "doc_id").alias("doc")))
    sets = stored(members.where("doc = doc_id AND n_shingles > 0").dropDuplicates(["doc"])
                  .select("doc", "n_shingles", "tokens", "paths"), "distinct-sets")
    clusters = (connected_components(_candidate_links(sets.select("doc", "tokens", "paths"), least_equal))
                .select(F.col("node").alias("doc"), F.col("component").alias("cluster"))
                .join(sets.select("doc", "n_shingles"), "doc"))
    linked = connected_components(_exact_links(clusters, docs, words, percent))
    return (members.join(linked.withColumnRenamed("node", "doc"), "doc", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the
    smallest id. Of rows that repeat an id one stays; rows without an id all stay."""
    groups = stored(near_duplicate_groups(docs, words, percent), "near-duplicates")
    docs = docs.join(groups.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    return (docs.join(repeated, "doc_id", "left_anti")
            .unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns))
