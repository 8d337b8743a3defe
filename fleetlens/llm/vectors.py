"""Near-duplicate vectors by product quantisation, and nearest neighbours by permutations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import hash_sample, scratch_table, ship_code
from fleetlens.llm.components import connected_components
from fleetlens.llm.near_copies import spanning_links

FIT_ROWS = 10_000  # vectors that an index is fitted on, at most; every vector is indexed

MIN_COSINE = 0.95
LIST_ROWS = 200  # vectors of a list, about, as long as a sample of FIT_ROWS can tell the lists apart
MAX_LISTS = FIT_ROWS // 4
SUBSPACES = 8
CODEWORDS = 64
GROUP_ROWS = 1024  # members of a list that one task compares at a time
QUERY_ROWS = 4096  # and vectors that search them
POSTED_ROWS = 1000  # vectors whose postings are built at a time

NEIGHBOURS = 10
QUERY_EVERY = 100
PIVOTS = 128
CANDIDATE_SHARE = 0.1
QUERY_BLOCK = 10_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Null and zero vectors and those with null or non-finite components stay out.
    """
    return vectors.select("vec_id", "embedding").where(
        "embedding IS NOT NULL AND exists(embedding, x -> x <> 0) AND "
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )


def by_length(usable: DataFrame) -> list[DataFrame]:
    """``usable`` taken apart by the number of components; only vectors of one length compare."""
    lengths = sorted(n for (n,) in usable.select(F.size("embedding")).distinct().collect())
    return [usable.where(F.size("embedding") == n) for n in lengths]


def _sample(vectors: DataFrame, rows: int) -> np.ndarray:
    picked = hash_sample(vectors.select("embedding"), rows, "embedding").toPandas()["embedding"]
    return np.array(picked.tolist(), dtype=np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=-1, keepdims=True)  # keeps tiny and huge vectors in range
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most ``k`` centres of the rows of ``x``, from evenly spaced rows as a start."""
    centres = np.unique(x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = _nearest(x, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)


class ProductQuantiser:
    """Coarse lists, and codes for what remains of a unit vector in each subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        unit = _unit(sample)
        self.lists = k_means(unit, lists)
        self.lists /= np.maximum(np.linalg.norm(self.lists, axis=1, keepdims=True), 1e-12)
        rest = unit - self.lists[self.assign(unit)]
        self.parts = np.array_split(np.arange(unit.shape[1]), min(SUBSPACES, unit.shape[1]))
        self.words = [k_means(rest[:, part], CODEWORDS) for part in self.parts]
        gaps = (self.lists**2).sum(axis=1)
        self.gaps = np.sqrt(np.maximum(gaps[:, None] + gaps - 2 * self.lists @ self.lists.T, 0))

    def assign(self, unit: np.ndarray) -> np.ndarray:
        return np.argmax(unit @ self.lists.T, axis=1)

    def probes(self, unit: np.ndarray, min_cosine: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each row's own list, and the lists near enough to search for links.

        Two linked vectors lie in different lists only if the border between these passes
        between them. Then one of the two vectors is within half of their distance from the
        border, and it's enough that this one searches.
        """
        reach = np.sqrt(2 - 2 * min_cosine) / 2
        near = unit @ self.lists.T
        own = near.argmax(axis=1)
        close = near.max(axis=1, keepdims=True) - near <= reach * self.gaps[own] + 1e-9
        return own, [np.flatnonzero(row) for row in close]

    def encode(self, unit: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of ``unit`` in its ``lists``, and what the codes miss."""
        rest = unit - self.lists[lists]
        codes = np.stack([_nearest(rest[:, p], w) for p, w in zip(self.parts, self.words)], axis=1)
        coded = np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], axis=1)
        return codes, rest - coded

    def links(self, of_list: int, members: np.ndarray, queries: np.ndarray, min_cosine: float) -> np.ndarray:
        """Pairs (query, member) of unit vectors with at least ``min_cosine``.

        Table look-ups estimate each product. A pair is verified exactly unless even the
        largest possible error of the member's code leaves it below the limit.
        """
        codes, missed = self.encode(members, np.full(len(members), of_list))
        estimate = np.repeat((queries @ self.lists[of_list])[:, None], len(members), axis=1)
        for i, (part, words) in enumerate(zip(self.parts, self.words)):
            estimate += (queries[:, part] @ words.T)[:, codes[:, i]]
        error = (members * missed).sum(axis=1) + np.sqrt(2 - 2 * min_cosine) * np.linalg.norm(missed, axis=1)
        found = np.argwhere(estimate + error >= min_cosine - 1e-9)
        exact = np.concatenate([
            np.einsum("ij,ij->i", queries[some[:, 0]], members[some[:, 1]]) for some in np.array_split(found, len(found) // 50_000 + 1)
        ])
        return found[exact >= min_cosine]


def _matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.asarray(pc.list_flatten(embeddings), dtype=np.float64).reshape(len(embeddings), -1)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Every row of ``vectors`` with its links to vectors of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable over
    links) and ``kept``. Equal vectors are searched once and count as links of each other.
    Vectors that can't be compared link with nothing, and vectors of different lengths don't
    link. Repeated rows count as one vector.
    """
    ship_code(vectors.sparkSession)
    known = vectors.select("embedding", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")).limit(0)
    for alike in by_length(usable_vectors(vectors)):
        known = known.unionByName(_linked_vectors(alike, min_cosine))
    usable_only = F.when(F.size("embedding") > 0, F.col("embedding"))
    return (
        vectors.select("vec_id", usable_only.alias("embedding")).join(known, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _linked_vectors(usable: DataFrame, min_cosine: float) -> DataFrame:
    """Each different vector of ``usable``, all of one length, with its ``n_links`` and ``component_id``.

    A list's members are compared with all vectors that search it. Both are dealt into parts of
    bounded size, and each part of the members meets each part of the others in a task of its own.
    How many parts a list needs is counted first, so vectors are copied to where they are needed
    and nowhere else.
    """
    spark = usable.sparkSession
    distinct = scratch_table(
        usable.distinct().groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"))
    )
    lists = min(MAX_LISTS, distinct.count() // LIST_ROWS + 1)
    index = spark.sparkContext.broadcast(ProductQuantiser(_sample(distinct, FIT_ROWS), lists))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[np.ndarray]]]:
        for batch in batches:
            for at in range(0, batch.num_rows, POSTED_ROWS):
                few = batch.slice(at, POSTED_ROWS)
                yield few, *index.value.probes(_unit(_matrix(few["embedding"])), min_cosine)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own, probes in placed(batches):
            members, queries = (np.bincount(x, minlength=len(index.value.lists)) for x in (own, np.concatenate(probes)))
            yield pa.RecordBatch.from_pydict({"list": np.arange(len(members), dtype=np.int32), "members": members, "queries": queries})

    sizes = distinct.mapInArrow(count, "list int, members long, queries long").groupBy("list").agg(
        F.sum("members").alias("members"), F.sum("queries").alias("queries")).orderBy("list").toPandas()
    # Parts of each list's searching vectors and of its members; a list without members needs no search.
    parts = np.stack([-(-sizes["queries"] // QUERY_ROWS), -(-sizes["members"] // GROUP_ROWS)])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few, own, probes in placed(batches):
            searching = np.repeat(np.arange(len(own)), [len(p) for p in probes])
            row, of_list = np.concatenate([searching, np.arange(len(own))]), np.concatenate([*probes, own])
            member = np.arange(len(row)) >= len(searching)
            # Each row goes to one part of its own kind, and there meets every part of the other kind.
            mixed = few["id"].to_numpy().astype(np.uint64)[row] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            part = mixed.astype(np.int64) % parts[member.astype(int), of_list].clip(1)
            meets = parts[1 - member.astype(int), of_list]
            copy = np.repeat(np.arange(len(row)), meets)
            other = np.arange(len(copy)) - np.repeat(np.cumsum(meets) - meets, meets)
            row, of_list, member, part = row[copy], of_list[copy], member[copy], part[copy]
            own_probes = pa.array([*probes, None], pa.list_(pa.int32())).take(pa.array(np.where(member, row, len(probes))))
            posted = few.take(pa.array(row))
            yield pa.RecordBatch.from_pydict({
                **{name: posted[name] for name in ("embedding", "id", "n")},
                "list": pa.array(of_list, pa.int32()), "member": pa.array(member), "own": pa.array(own[row], pa.int32()),
                "probes": own_probes, "pair": pa.array(np.where(member, part << 32 | other, other << 32 | part)),
            })

    kind = distinct.schema["embedding"].dataType.simpleString()
    groups = distinct.mapInArrow(
        post, f"embedding {kind}, id long, n long, list int, member boolean, own int, probes array<int>, pair long")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        of_list = key[0].as_py()
        unit = _unit(_matrix(rows["embedding"]))
        member, ids, n, own = (rows[name].to_numpy() for name in ("member", "id", "n", "own"))
        queries, members = np.flatnonzero(~member), np.flatnonzero(member)
        found = index.value.links(of_list, unit[members], unit[queries], min_cosine)
        query, other = queries[found[:, 0]], members[found[:, 1]]
        apart = ids[query] != ids[other]
        query, other = query[apart], other[apart]
        # The member counts the link itself if it searches the query's list, else it's counted here.
        searched, probes = np.zeros((len(rows), len(index.value.lists)), dtype=bool), rows["probes"].combine_chunks()
        searched[np.asarray(pc.list_parent_indices(probes)), np.asarray(pc.list_flatten(probes))] = True
        silent = ~searched[other, own[query]]
        links = np.bincount(query, n[other], len(rows)) + np.bincount(other[silent], n[query[silent]], len(rows))
        pairs = np.stack([query, other], axis=1)
        roots = np.arange(len(rows))
        joined = spanning_links(len(rows), pairs)
        roots[joined[:, 0]] = joined[:, 1]
        linked = np.unique(pairs)
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[roots[linked]]})

    found = scratch_table(groups.groupBy("list", "pair").applyInArrow(compare, "id long, links long, root long"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return scratch_table(
        distinct.join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("embedding", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )


class PermutationIndex:
    """Vectors as the order of all pivots by distance, posted under each pivot.

    A posting's weight is highest for the nearest pivot. Adding up the smaller weight of
    query and vector over the pivots orders vectors by their footrule distance.
    """

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, self.pivots = vectors, pivots
        order, weights = self.permutations(vectors)
        self.postings = np.zeros((len(pivots), len(vectors)), dtype=np.int16)
        self.postings[order, np.arange(len(vectors))[:, None]] = weights

    def permutations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        away = (self.pivots**2).sum(axis=1) - 2 * x @ self.pivots.T
        return np.argsort(away, axis=1, kind="stable"), np.arange(len(self.pivots), 0, -1, dtype=np.int16)

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query ``k`` or more rows by footrule distance, with exact distances.

        Of rows at the same footrule distance, earlier ones are taken.
        """
        wanted = min(len(self.vectors), max(10 * k, int(CANDIDATE_SHARE * len(self.vectors))))
        for query, pivots in zip(queries, self.permutations(queries)[0]):
            weights = np.arange(len(pivots), 0, -1, dtype=np.int16)[:, None]
            shared = np.minimum(self.postings[pivots], weights).sum(axis=0, dtype=np.int32)
            place = np.arange(len(shared)) - shared.astype(np.int64) * len(shared)
            rows = np.argpartition(place, wanted - 1)[:wanted]
            yield rows, np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of ``queries`` by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller
    id. A vector is never its own neighbour. Queries and vectors that can't be compared
    take no part, vectors of different lengths are no neighbours, and repeated rows count once. Queries are sent to the vectors in blocks
    of about ``QUERY_BLOCK``, so their size is bounded; each partition indexes its vectors
    and returns its own best. Equal vectors are indexed once, so that they don't push others
    out of the candidates.
    """
    ship_code(vectors.sparkSession)
    nothing = vectors.select(
        F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    return reduce(DataFrame.unionByName, [_nearest_alike(alike, queries, k) for alike in by_length(usable_vectors(vectors))], nothing)


def _nearest_alike(usable: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``nearest_vectors`` among ``usable``, all of one length."""
    spark = usable.sparkSession
    pivots = _sample(usable.select("embedding").distinct(), PIVOTS)
    asked = scratch_table(usable.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").distinct())
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def searched(block: int) -> DataFrame:
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist(), dtype=np.float64)))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            query_ids, points = sent.value
            for batch in batches:
                if not len(batch) or not len(points):
                    continue
                batch = batch.sort_values("vec_id", kind="stable")
                rows = np.array(batch["embedding"].tolist(), dtype=np.float64) + 0.0  # no negative zeros
                vector, _ = pd.factorize(np.array([row.tobytes() for row in rows], dtype=object))
                index = PermutationIndex(rows[np.unique(vector, return_index=True)[1]], pivots)
                # Each vector's smallest ids: k, and one more as the query may be among them.
                copies = pd.DataFrame({"vector": vector, "vec_id": batch["vec_id"].to_numpy()}).drop_duplicates()
                copies = copies[copies.groupby("vector").cumcount() <= k].sort_values("vector", kind="stable")
                ids, starts = copies["vec_id"].to_numpy(), np.searchsorted(copies["vector"], np.arange(len(index.vectors) + 1))
                found = []
                for query_id, (near, away) in zip(query_ids, index.search(points, k)):
                    best = np.lexsort((near, away))[: 2 * k]  # vectors are in the order of their smallest ids
                    same = [ids[starts[v] : starts[v + 1]] for v in near[best]]
                    near, away = np.concatenate(same), np.repeat(away[best], [len(some) for some in same])
                    other = near != query_id
                    near, away = near[other], away[other]
                    best = np.lexsort((near, away))[: 2 * k]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": near[best], "score": away[best]}))
                yield pd.concat(found)

        return usable.mapInPandas(search, "query_id long, vec_id long, score double")

    found = searched(0)
    for block in range(1, blocks):
        found = found.unionByName(searched(block))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
