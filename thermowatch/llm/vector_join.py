"""Near-duplicate embeddings by an exact metric range join over pivot cells.

A sample of the vectors serves as pivots, and every vector belongs to the cell
of its nearest pivot.  The triangle inequality says how far a vector can lie
beyond the border between two cells and still have a partner there: only such
border vectors are copied to the other cell.  Cells are then compared on their
own, large ones in blocks, so that every pair meets in exactly one place.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.components import connected_components, local_roots
from thermowatch.llm.tables import saved

#: Fewest and most pivots, and vectors of a cell compared at once.
FEWEST_PIVOTS, MOST_PIVOTS, BLOCK = 4, 1024, 1000


def unit(packed: pa.Array | list) -> np.ndarray:
    """Unit vectors, a row each, from packed doubles."""
    rows = np.array([np.frombuffer(p) for p in packed])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pack(batches):
    """Packed doubles of usable vectors; null for those that can't link with anything."""
    for batch in batches:
        packed = []
        for vector in batch.column("vector").to_pylist():
            usable = vector is not None and None not in vector
            values = np.array(vector if usable else [], float)
            norm = np.linalg.norm(values)
            packed.append((values + 0.0).tobytes() if 0 < norm < np.inf else None)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())],
                                         ["id", "label", "vector"])


def cells(vectors: np.ndarray, pivots: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (vector, cell, at home): the home cell and each earlier cell that may hold a partner.

    Along the line through two pivots a partner is at most as far away as in
    space, sqrt(2 - 2 * cosine).  Its own nearest pivot bounds where it stands
    on that line, and so how much nearer a vector may be to its home pivot.
    """
    near = vectors @ pivots.T
    home = near.argmax(axis=1)
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    apart = np.linalg.norm(pivots[home][:, None, :] - pivots[None, :, :], axis=2) if len(pivots) < 64 else \
        np.sqrt(np.maximum(0, 2 - 2 * (pivots @ pivots.T)))[home]
    visits = near[np.arange(len(home)), home][:, None] - near <= reach * apart + 1e-9
    visits &= np.arange(len(pivots))[None, :] < home[:, None]
    row, cell = np.nonzero(visits)
    return (np.append(np.arange(len(home)), row), np.append(home, cell),
            np.append(np.ones(len(home), bool), np.zeros(len(row), bool)))


def pivot_count(sample: list[bytes], cosine: float, most: int) -> int:
    """Number of pivots, a power of two, with which the fewest copies of vectors are compared.

    More pivots make smaller cells, but also more borders.  In many dimensions most
    vectors lie near borders, and a few cells are best.  The second half of the
    ``sample`` shows how often a vector is copied with pivots from the first half;
    ``most`` is the number of vectors of the commonest label.
    """
    sizes = [len(p) for p in sample]
    vectors = unit([p for p in sample if len(p) == max(set(sizes), key=sizes.count)]) if sample else np.zeros((0, 1))
    half = len(vectors) // 2
    costs, count = {}, FEWEST_PIVOTS
    while count <= half:
        copies = len(cells(vectors[half:], vectors[:count], cosine)[0]) / (len(vectors) - half)
        costs[count] = copies * max(1, copies * most / count / BLOCK)
        count *= 2
    return min(costs, key=costs.get, default=FEWEST_PIVOTS)


def _assign(pivots: list[bytes], cosine: float, batches):
    centres = {len(p): unit([q for q in pivots if len(q) == len(p)]) for p in pivots}
    for batch in batches:
        packed = batch.column("vector").to_pylist()
        for size in sorted(set(map(len, packed))):
            chosen = [i for i, p in enumerate(packed) if len(p) == size]
            vectors = unit([packed[i] for i in chosen])
            row, cell, home = cells(vectors, centres[size], cosine) if size in centres else (
                np.arange(len(chosen)), np.zeros(len(chosen), int), np.ones(len(chosen), bool))
            part = batch.take(pa.array(np.array(chosen)[row]))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell + size * MOST_PIVOTS), pa.array(home)],
                                             [*batch.schema.names, "cell", "home"])


def _compare(cosine: float, rows: pa.Table) -> pa.Table:
    """Partners of each vector in its parts (copies counted), and one link to its group's first member."""
    rows = rows.sort_by([("part", "ascending"), ("id", "ascending")])
    part, ids, copies = (rows[c].to_numpy() for c in ("part", "id", "copies"))
    home, chunk, across = (rows[c].to_numpy() for c in ("home", "own", "across"))
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    packed, links, roots = rows["vector"].to_pylist(), [], []
    for a, b in zip(cuts, cuts[1:]):
        vectors = unit(packed[a:b])
        linked = vectors @ vectors.T >= cosine
        linked &= home[a:b, None] | home[None, a:b]
        if across[a]:
            linked &= chunk[a:b, None] != chunk[None, a:b]
        np.fill_diagonal(linked, False)
        links.append(linked @ copies[a:b])
        roots.append(a + local_roots(linked))
    links, roots = np.concatenate(links), np.concatenate(roots)
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some], "root": ids[roots][some]})


def link_vectors(embeddings: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", pivots: int | None = None) -> DataFrame:
    """One row per vector with the number of near-duplicates and their group.

    Two vectors of equal, non-null label and equal length are linked if their
    cosine, in double precision, is at least ``cosine``.  Returns ``id_col``,
    ``n_links``, ``component_id`` (smallest id reachable over links) and
    ``kept`` (true for that vector).  Vectors that are null or zero or hold null
    or non-finite components are linked with nothing.  Ids are unique whole
    numbers.  ``pivots`` defaults to :func:`pivot_count` for 2,048 of the vectors.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
    rows = saved(rows.mapInArrow(_pack, "id long, label string, vector binary").withColumn("digest", F.md5("vector")),
                 "vectors")
    usable = rows.where("vector is not null and label is not null")
    # Copies are compared once; equal digests mean equal vectors.
    groups = saved(usable.groupBy("label", "digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "copies")
    distinct = usable.join(groups, ["label", "digest", "id"]).select("id", "label", "vector", "copies")
    most = groups.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(2 * MOST_PIVOTS).select("vector").collect()
    sample = [r["vector"] for r in sample]
    chosen = sample[:min(MOST_PIVOTS, pivots or pivot_count(sample, cosine, most))]
    placed = saved(distinct.mapInArrow(partial(_assign, chosen, cosine),
                                       "id long, label string, vector binary, copies long, cell long, home boolean"),
                   "cells")
    sizes = placed.groupBy("label", "cell").agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    compared = sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    sizes = sizes.drop("n")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    parts = (placed.join(sizes, ["label", "cell"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("across", F.col("own") != F.col("other"))
             .withColumn("part", F.xxhash64("label", "cell", F.least("own", "other"), F.greatest("own", "other"))))
    bins = max(1, compared // (2 * BLOCK))  # a call holds a few pairs of blocks
    found = saved(parts.select("part", "id", "vector", "copies", "home", "own", "across")
                  .groupBy(F.pmod(F.xxhash64("part"), F.lit(bins)))
                  .applyInArrow(lambda part: _compare(cosine, part), "id long, links long, root long"), "links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (groups.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return rows.join(groups, ["label", "digest"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"))
