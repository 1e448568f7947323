"""Near-duplicate documents by tensored MinHash banding, confirmed on full shingle sets.

Classic banding needs a fresh group of minhashes for each table.  Here two
small collections of half keys are computed, and every pair of one half from
each collection is the key of a table: 2 x 16 halves of 3 minhashes give 256
tables of 6 minhashes for 96 minhashes instead of 1,536.  Two documents whose
similarity is exactly 0.75 share a table key with a probability of 99.97 %.

Steps: texts with equal shingle sets are taken together; halves that only one
text has are dropped, as no key with them can be shared; the remaining keys
name groups of candidates; the full sets of each group are compared;
components of the links give the result.

A large group is cut into blocks, and each block is compared within itself and
with a few leaders of the group.  In a group of copies this links nearly all
members to one component.  Only members outside the group's largest component
then meet all others, so that no link between components is lost, and the work
grows with the size of the group, not with its square.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.batches import add_text_columns, mix
from thermowatch.llm.components import connected_components, local_roots
from thermowatch.llm.shingles import shingle_sets
from thermowatch.llm.tables import saved, small

#: Half keys in each of the two collections, and minhashes in each half key.
HALVES, MINHASHES = 16, 3
#: Candidates compared at once; larger groups are split into blocks.
BLOCK = 500
#: Members of a large group, about, that every block of it is compared with.
LEADERS = 50
#: Columns of the incidence matrix multiplied at once.
MATRIX_COLUMNS = 4096


def half_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of 2 x HALVES half keys for each text with shingles."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    keys = np.zeros((len(starts), 2 * HALVES), np.uint64)
    if len(starts):
        for i in range(2 * HALVES * MINHASHES):
            factor = mix(np.array([i]))[0] | np.uint64(1)
            lowest = np.minimum.reduceat((hashes ^ factor) * factor, starts)
            keys[:, i // MINHASHES] = mix(keys[:, i // MINHASHES] + lowest + np.uint64(i))
    return keys


def _sketch(width: int, texts: pa.Array) -> list[pa.Array]:
    hashes, counts = shingle_sets(texts, width)
    ends = np.append(0, np.cumsum(counts))
    sums = [np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(seed)))) for seed in (1, 2)]
    set_ids = np.stack([(s[ends[1:]] - s[ends[:-1]]) for s in sums], 1).tobytes()
    keys = half_keys(hashes, counts).astype(np.int64)
    sizes = np.append(0, np.cumsum((counts > 0) * 2 * HALVES))
    return [pa.array(counts, pa.int64()), pa.array([set_ids[i:i + 16] for i in range(0, len(set_ids), 16)], pa.binary()),
            pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(keys.ravel()))]


def _pack(width: int, texts: pa.Array) -> list[pa.Array]:
    hashes, counts = shingle_sets(texts, width)
    ends = np.append(0, np.cumsum(counts))
    return [pa.array([hashes[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())]


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix that says which of the sets overlap by ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(shared.sum()), MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + MATRIX_COLUMNS])
        has = np.zeros((len(sets), min(MATRIX_COLUMNS, int(column[b - 1]) - begin + 1)), np.float32)
        has[owner[a:b], column[a:b] - begin] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    np.fill_diagonal(common, sizes)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _group_links(percent: int, rows: pa.Table) -> pa.Table:
    """Links that join the similar members of each group: at most one per member."""
    rows = rows.sort_by([("part", "ascending"), ("id", "ascending")])
    parts, ids = rows["part"].to_numpy(), rows["id"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
    roots = [a + local_roots(similar(sets[a:b], percent)) for a, b in zip(cuts, cuts[1:])]
    a, b = ids, ids[np.concatenate(roots)]
    return pa.table({"a": a[a != b], "b": b[a != b]})


def candidate_groups(sketches: DataFrame) -> DataFrame:
    """Rows (first, n, id): groups of ``n`` texts that share a table key with another one of the group.

    ``sketches`` has ``id`` and ``halves``.  Tables with the same first half
    are compared together, and groups with the same members only once.
    """
    halves = sketches.select("id", F.posexplode("halves").alias("place", "half"))
    repeated = halves.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    halves = saved(halves.join(repeated.select("half"), "half"), "halves")
    sides = halves.groupBy("id").agg(F.collect_list(F.when(F.col("place") < HALVES, F.col("half"))).alias("first"),
                                     F.collect_list(F.when(F.col("place") >= HALVES, F.col("half"))).alias("second"))
    keys = sides.select("id", F.explode("first").alias("first"), "second").select(
        "id", "first", F.explode("second").alias("second"))
    shared = keys.groupBy("first", "second").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = saved(keys.join(shared.select("first", "second"), ["first", "second"]).select("first", "id").distinct(),
                    "members")
    groups = members.groupBy("first").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    groups = groups.groupBy("n", "x", "y").agg(F.min("first").alias("first"))
    return members.join(groups, "first").select("first", "n", "id")


def _place(count: Column, seed: int) -> Column:
    """One of ``count`` places for a text."""
    return F.pmod(F.xxhash64("id", F.lit(seed)), count)


def _every(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def blocks_with_leaders(groups: DataFrame) -> DataFrame:
    """Rows (part, id): each group whole or, if it is large, in blocks that all hold its leaders."""
    blocks = F.ceil(F.col("n") / BLOCK)
    leader = (blocks > 1) & (_place(F.col("n"), 3) < LEADERS)
    places = F.when(leader, _every(blocks)).otherwise(F.array(_place(blocks, 2)))
    return groups.select("first", "id", F.explode(places).alias("block")).select(
        F.xxhash64("first", "block").alias("part"), "id")


def blocks_of_others(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Rows (part, id) in which members outside a large group's largest component meet all its members."""
    large = groups.where(F.col("n") > BLOCK).join(components.withColumnRenamed("node", "id"), "id", "left")
    large = saved(large.withColumn("component", F.coalesce("component", "id")), "large-groups")
    sizes = large.groupBy("first", "component").agg(F.count("*").alias("size"))
    split = sizes.groupBy("first").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all"))
    split = split.select("first", F.col("main.component").alias("main"), (F.col("all") - F.col("main.size")).alias("others"))
    split = saved(split.where("others > 0"), "split-groups")
    members = large.join(small(split, split.count()), "first")
    blocks, rest = F.ceil(F.col("n") / BLOCK), F.ceil(F.col("others") / BLOCK)
    everyone = members.select("first", "id", _place(blocks, 2).alias("block"), F.explode(_every(rest)).alias("other"))
    others = members.where("component != main").select(
        "first", "id", F.explode(_every(blocks)).alias("block"), _place(rest, 4).alias("other"))
    return everyone.union(others).distinct().select(F.xxhash64("first", "block", "other").alias("part"), "id")


def _links(parts: DataFrame, narrow: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within each part, found on the full shingle sets of its texts."""
    wanted = saved(parts.select("id").distinct(), "candidates")
    texts = narrow.join(small(wanted, wanted.count()), "id").dropDuplicates(["id"])
    shingles = add_text_columns(texts, "text", "shingles binary", lambda: partial(_pack, width)).drop("text")
    bins = max(1, parts.count() // (2 * BLOCK))
    return (parts.join(shingles, "id").groupBy(F.pmod(F.xxhash64("part"), F.lit(bins)))
            .applyInArrow(lambda rows: _group_links(percent, rows), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 75) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  Two documents are linked if their sets of distinct ``width``-word
    shingles have at least ``percent`` % of their union in common; a text with
    fewer words is one shingle.  Returns ``id_col``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (true for
    that document).

    Ids are whole numbers.  Null or wordless texts have no shingles and stay
    alone.  Rows that repeat an id count as one document.  A row without an id
    takes the group of the texts with the same shingles; if they have no id
    either, its group is null and it is kept.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(add_text_columns(narrow, "text", "n_shingles long, set_id binary, halves array<bigint>",
                                      lambda: partial(_sketch, width)).drop("text"), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"))
    sets = saved(sets, "sets")
    groups = saved(candidate_groups(sketches.join(sets, ["set_id", "id"]).dropDuplicates(["id"])), "groups")
    components = connected_components(_links(saved(blocks_with_leaders(groups), "parts"), narrow, width, percent))
    others = saved(blocks_of_others(groups, components), "parts")
    if not others.isEmpty():
        components = connected_components(components.toDF("a", "b").union(_links(others, narrow, width, percent)))
    found = sets.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component_id"))
    alone = F.col("n_shingles") == 0
    result = sketches.drop("halves").join(found, "set_id", "left").withColumn(
        "component_id", F.when(alone, F.col("id")).otherwise(F.col("component_id")))
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
