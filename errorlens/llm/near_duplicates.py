"""Near duplicates by a chosen-path set similarity join.

A document is its set of word shingles. Equal sets are one class from the start.
In each of several independent trees the classes branch by minwise shingles, as
long as a node is crowded, so that similar sets tend to stay together; the nodes
left are small enough to compare all their sketches. What looks similar there
only forms candidate groups. Within those, links are decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens.llm.components import connected_components
from errorlens.llm.stages import small_side, stored, whole_groups, without
from errorlens.llm.words import SPACED, hashed_words, mix

SIMILARITY = 80  # percent
#: Two sets just similar enough stay together at each level with a chance of 0.8, so
#: after one or two levels, as is usual, all trees miss them in less than 1 of 100,000
#: cases, and in 2 of 1000 if all their nodes are crowded down to the last level.
TREES = 12
LEVELS = 4
#: Nodes with more classes branch once more.
CROWDED = 200
#: Minwise values in a sketch, and how far below the threshold its estimate may lie.
SKETCH = 64
MARGIN = 0.2
#: Full sets compared in one task; larger candidate groups are split into blocks.
BLOCK_BYTES = 8 << 20
#: Sets of a split group that each of its blocks gets, to connect the blocks.
LEADERS = 4

_FACTORS = (mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
_STEP = np.uint64(0x100000001B3)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of every text.

    A text of fewer than `width` words, but not none, has one shingle: all its words.
    """
    for part in hashed_words(texts, SPACED):
        rolled = part.hashes.copy()
        for i in range(1, width):
            rolled[:-i] = rolled[:-i] * _STEP + part.hashes[i:]
        rolled = mix(rolled)
        for begin, end in zip(part.bounds, part.bounds[1:]):
            n = end - begin
            if n >= width:
                own = np.sort(rolled[begin : end - width + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif n:
                powers = _STEP ** np.arange(n, dtype=np.uint64)
                yield mix((part.hashes[begin:end] * powers).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
            else:
                yield np.empty(0, np.uint64)


def _minima(own: np.ndarray) -> np.ndarray:
    """The least value of a set under each of SKETCH hash functions."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max)
    for at in range(0, len(own), 4096):
        np.minimum(least, (own[at : at + 4096] * _FACTORS).min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _profile(text: Column, width: int) -> Column:
    @F.arrow_udf("struct<n:long,digest:binary,minima:binary,sketch:binary>")
    def profile(texts: pa.Array) -> pa.Array:
        counts, digests, minima, sketches = [], [], [], []
        for own in shingle_sets(texts, width):
            least = _minima(own)
            counts.append(len(own))
            digests.append(np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)]).tobytes())
            minima.append(least[: TREES * LEVELS].tobytes())
            sketches.append(least.astype(np.uint8).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), *[pa.array(x, pa.binary()) for x in (digests, minima, sketches)]],
            ["n", "digest", "minima", "sketch"])

    return profile(text)


def set_shingles(text: Column, width: int) -> Column:
    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([own.tobytes() for own in shingle_sets(texts, width)], pa.binary())

    return sets(text)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest one that the pairs a, b connect it with."""
    root = np.arange(n)
    while True:
        new = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all() and (root[a] == root[b]).all():
            return root
        root = new


def _compare_nodes(similarity: int):
    """Compare all sketches of each node; links every class to one that it is connected with."""
    least = similarity / 100 - MARGIN

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "path", 50_000):
            path, ids, sizes = (rows[c].to_numpy() for c in ("path", "id", "n"))
            sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
            pairs, lag, at = [], 1, np.arange(len(path))
            while True:
                at = at[at + lag < len(path)]
                at = at[path[at] == path[at + lag]]
                if not len(at):
                    break
                small, large = np.minimum(sizes[at], sizes[at + lag]), np.maximum(sizes[at], sizes[at + lag])
                near = at[100 * small >= similarity * large]
                near = near[(sketch[near] == sketch[near + lag]).mean(1) >= least]
                pairs.append(np.stack([near, near + lag]))
                lag += 1
            known, one = np.unique(ids, return_inverse=True)  # a class stands in several nodes
            a, b = one[np.concatenate(pairs, 1)] if pairs else np.empty((2, 0), np.int64)
            root = _roots(a, b, len(known))
            apart = np.flatnonzero(root != np.arange(len(known)))
            yield pa.RecordBatch.from_arrays([pa.array(known[apart]), pa.array(known[root[apart]])], ["a", "b"])

    return compare


def candidate_links(classes: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Pairs a, b of classes that connect all sets which may be similar, and some others.

    `classes` is a stored table of id, n (the set's size), minima and sketch.
    """
    able = classes.filter(F.col("n") * (100 - similarity) >= similarity)  # smaller ones are equal or apart
    paths = [F.xxhash64("tree", F.expr(f"substring(minima, {4 * LEVELS} * tree + 1, {4 * level})")).alias(f"path{level}")
             for level in range(1, LEVELS + 1)]
    rows = (able.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
            .select("id", "n", "sketch", *paths))
    settled, stars = [], None
    for level in range(1, LEVELS + 1):
        on = f"path{level}"
        crowded = stored(rows.groupBy(on).agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("leader"))
                         .filter(F.col("rows") > CROWDED).drop("rows"), "crowded-nodes")
        n = crowded.count()
        crowded = small_side(crowded, n, 16)
        settled.append(rows.join(crowded, on, "left_anti").select(F.col(on).alias("path"), "id", "n", "sketch"))
        if not n:
            break
        if level < LEVELS:
            rows = stored(rows.join(crowded, on, "left_semi").drop(on), "crowded-rows")
        else:  # sets that agree on all minima of a tree are candidates without a comparison
            stars = rows.join(crowded, on).select(F.col("id").alias("a"), F.col("leader").alias("b")).filter("a != b")
    compared = (reduce(DataFrame.unionByName, settled).repartition("path").sortWithinPartitions("path")
                .mapInArrow(_compare_nodes(similarity), "a long, b long"))
    return compared if stars is None else compared.unionByName(stars)


def _linked(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For each set the first one found that links connect it with.

    Searches from one set to the next and compares each only with those not yet
    reached, so a group whose members are all alike costs one comparison each.
    """
    _, words = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    own = [words[e - n : e] for e, n in zip(ends, sizes)]
    root = np.full(len(sets), -1)
    rest, flat = np.arange(len(sets)), words
    marks = np.zeros(int(words.max()) + 1, np.int64)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        while queue:
            x = queue.pop()
            left = root[rest] < 0
            if 2 * left.sum() < len(rest):
                rest = rest[left]
                flat = np.concatenate([own[i] for i in rest]) if len(rest) else flat[:0]
            if not len(rest):
                break
            marks[own[x]] = 1
            starts = np.cumsum(sizes[rest]) - sizes[rest]
            both = np.add.reduceat(marks[flat], starts)
            marks[own[x]] = 0
            near = rest[(100 * both >= similarity * (sizes[rest] + sizes[x] - both)) & (root[rest] < 0)]
            root[near] = seed
            queue.extend(near.tolist())
    return root


def _verify(similarity: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "task", 1):
            task, ids = rows["task"].to_numpy(), rows["id"].to_numpy()
            held = rows["shingles"].to_pylist()
            cuts = np.append(np.flatnonzero(np.append(True, task[1:] != task[:-1])), len(task))
            a, b = [], []
            for begin, end in zip(cuts, cuts[1:]):
                if end - begin > 1:
                    root = _linked([np.frombuffer(x, np.uint64) for x in held[begin:end]], similarity)
                    own = ids[begin:end]
                    moved = np.flatnonzero(root != np.arange(len(root)))
                    a.append(own[moved])
                    b.append(own[root[moved]])
            none = [np.empty(0, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or none)) for x in (a, b)], ["a", "b"])

    return verify


def _true_links(texts: DataFrame, tasks: DataFrame, width: int, similarity: int) -> DataFrame:
    """Pairs a, b that connect what full sets link within each task; tasks has id and task."""
    tasks = stored(tasks, "set-tasks")
    return stored(texts.join(small_side(tasks, tasks.count(), 24), "id")
                  .select("task", "id", set_shingles(F.col("text"), width).alias("shingles"))
                  .repartition("task").sortWithinPartitions("task")
                  .mapInArrow(_verify(similarity), "a long, b long"), "set-links")


def confirmed_links(texts: DataFrame, groups: DataFrame, width: int, similarity: int) -> DataFrame:
    """Pairs a, b that connect exactly the sets which links join within each candidate group.

    `texts` has id and text; `groups` is a stored table of id, n and component. Groups
    beyond BLOCK_BYTES are split: each block also gets some leaders of the group,
    which connect what is alike. Then all sets that the largest connected part of
    the group lacks are compared with the whole group, block by block.
    """
    sizes = groups.groupBy("component").agg(
        F.ceil(F.sum("n") * 8 / BLOCK_BYTES).cast("int").alias("blocks"),
        F.array(*[F.min(F.struct(F.xxhash64("id", F.lit(i)), "id")).getField("id") for i in range(LEADERS)]).alias("first"))
    large = stored(sizes.filter("blocks > 1"), "large-groups")
    count = large.count()
    large = small_side(large, count, 64)
    block = lambda column: F.pmod(F.xxhash64("id"), F.col(column)).cast("int")
    name = lambda *parts: F.xxhash64("component", *parts)
    tasks = groups.join(large, "component", "left").select("id", name(F.coalesce(block("blocks"), F.lit(0))).alias("task"))
    leaders = (large.withColumn("id", F.explode(F.array_distinct("first")))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    tasks = tasks.unionByName(leaders.select("id", name("block").alias("task"))).distinct()
    links = _true_links(texts, tasks, width, similarity)
    if not count:
        return links

    parts = stored(groups.join(large.select("component", "blocks"), "component")
                   .join(connected_components(links).withColumnRenamed("component", "part"), "id", "left")
                   .withColumn("part", F.coalesce("part", "id")), "group-parts")
    main = parts.groupBy("component", "part").count().groupBy("component").agg(
        F.max(F.struct("count", "part")).getField("part").alias("main"))
    rest = parts.join(small_side(main, count, 16), "component").filter("part != main")
    shares = stored(rest.groupBy("component").agg(F.ceil(F.sum("n") * 8 / BLOCK_BYTES).cast("int").alias("shares")),
                    "group-rests")
    if not shares.count():
        return links
    shares = small_side(shares, count, 16)
    every = lambda column: F.explode(F.sequence(F.lit(0), F.col(column) - 1))
    rest = (rest.join(shares, "component").withColumn("share", block("shares")).withColumn("block", every("blocks")))
    whole = parts.join(shares, "component").withColumn("block", block("blocks")).withColumn("share", every("shares"))
    tasks = rest.select("id", name("block", "share").alias("task")).unionByName(
        whole.select("id", name("block", "share").alias("task"))).distinct()
    return links.unionByName(_true_links(texts, tasks, width, similarity))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: int = SIMILARITY,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_shingles, class_id and component_id of every row.

    Rows are linked if their sets of `width`-word shingles (A-Z lower-cased, words
    between white space) are similar by at least `similarity` percent (intersection
    over union). class_id is the least key with an equal set, component_id the
    least key that links reach. Texts that are null or have no words are linked
    with nothing. The key is a long that names one text; rows that repeat it
    repeat the result. An empty table gives no rows.
    """
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    profiles = stored(texts.select("id", _profile(F.col("text"), width).alias("set")).select("id", "set.*"), "text-sets")
    classes = stored(profiles.filter("n > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("rows"), F.first("n").alias("n"),
        F.first("minima").alias("minima"), F.first("sketch").alias("sketch")), "set-classes")
    candidates = connected_components(candidate_links(classes, similarity))
    groups = stored(classes.select("id", "n").join(candidates, "id"), "candidate-groups")
    found = connected_components(confirmed_links(texts, groups, width, similarity))
    named = (classes.select("digest", F.col("id").alias("class_id"), "rows")
             .join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
             .filter("rows > 1 or component is not null").drop("rows"))
    return profiles.select("id", "n", "digest").join(named, "digest", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("component", "class_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of docs with the least key of their component, all columns as they were."""
    groups = near_duplicates(docs, key=key, text=text, **options)
    return without(docs, key, groups.filter(f"`{key}` != component_id"))


def duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on two-word shingles, and whether it is kept."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), width=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
