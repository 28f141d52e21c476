"""Nearest neighbours by multiprobe p-stable hashing.

A vector's bucket is its projections on a few random directions, cut into
cells.  Near vectors mostly share a bucket or lie in one next to it, so a query
visits neighbouring buckets too, in the order in which they are likely to hold
neighbours: by how far the query's projections are from the cells' borders.
Candidates of all tables are ranked by their exact distance.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from deskline.llm.tables import broadcast_if_small
from deskline.session import ensure_checkpoint_dir, ship_package

TABLES, DIRECTIONS = 6, 5
SAMPLE = 4_000          # vectors that the cells and the number of probes are fitted on
SOUGHT_RECALL = 0.97    # on the sample; the corpus is denser, so its neighbours are nearer
LARGEST_BUCKET = 10_000  # buckets with more vectors are dealt to several tasks


@dataclass
class ProbeIndex:
    """Random directions, cell width and number of buckets to visit per table."""

    directions: np.ndarray   # tables x directions x dimensions
    offsets: np.ndarray
    width: float
    probes: int = 1

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in cell widths: vectors x tables x directions."""
        return np.einsum("nd,tmd->ntm", vectors, self.directions) / self.width + self.offsets

    def names(self, cells: np.ndarray) -> np.ndarray:
        """One number per bucket; tables differ."""
        mixed = np.arange(cells.shape[1], dtype=np.int64)[None, :].repeat(len(cells), 0)
        for i in range(cells.shape[-1]):
            mixed = mixed * 1_000_003 + cells[..., i].astype(np.int64)
        return mixed

    def probe_cells(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The buckets to visit, likeliest first: vectors x probes x tables x directions."""
        moves = np.array(list(itertools.product((0, -1, 1), repeat=self.directions.shape[1])), np.int8)
        places = self.places(vectors)
        cells = np.floor(places)
        inside = places - cells
        cost = np.stack([np.zeros_like(inside), inside ** 2, (1 - inside) ** 2])   # stay, one down, one up
        total = sum(cost[moves[:, i], :, :, i] for i in range(moves.shape[1]))
        best = np.argsort(total, axis=0, kind="stable")[:probes]
        return cells[:, None] + moves[best].transpose(1, 0, 2, 3)


def fit_index(sample: np.ndarray, k: int = 10, tables: int = TABLES, directions: int = DIRECTIONS,
              recall: float = SOUGHT_RECALL, seed: int = 5) -> ProbeIndex:
    """Set the cell width to 1.5 times the usual neighbour distance, and the probes by the recall on the sample itself."""
    draw = np.random.default_rng(seed)
    shape = (tables, directions)
    asked = sample[:100]
    apart = np.sqrt(np.maximum(((asked ** 2).sum(1)[:, None] + (sample ** 2).sum(1) - 2 * asked @ sample.T), 0))
    near = np.argsort(apart, axis=1)[:, 1:k + 1]
    width = 1.5 * float(np.median(np.take_along_axis(apart, near, 1))) if near.size else 1.0
    index = ProbeIndex(draw.standard_normal((*shape, sample.shape[1])), draw.random(shape), width or 1.0)
    every = 3 ** directions
    names = index.names(np.floor(index.places(sample)))
    visits = index.probe_cells(asked, every)
    first = np.full(near.shape, every)
    for q in range(len(asked)):
        visited = index.names(visits[q])                       # probes x tables
        hit = (visited[:, None, :] == names[near[q]][None]).any(-1)
        first[q] = np.where(hit.any(0), hit.argmax(0), every)
    reached = np.sort(first.ravel())
    index.probes = int(min(every, reached[int(recall * (len(reached) - 1))] + 1)) if len(reached) else 1
    return index


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) without null ids, and vectors that are null, zero, of an odd length or not finite."""
    rows = table.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite
                      & F.exists("vector", lambda x: x != 0))
    usual = rows.agg(F.mode(F.size("vector"))).first()[0]
    return rows.where(F.size("vector") == F.lit(usual or 0))


def _nearest_in_buckets(k: int):
    def search(items: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(items) and len(queries):
            items = items.sort_values("bucket", kind="stable")
            buckets, ids = items["bucket"].to_numpy(), items["vec_id"].to_numpy()
            vectors = np.stack(items["vector"].to_numpy())
            starts = np.searchsorted(buckets, queries["bucket"].to_numpy())
            ends = np.searchsorted(buckets, queries["bucket"].to_numpy(), side="right")
            for query, vector, start, end in zip(queries["vec_id"], queries["vector"], starts, ends):
                apart = vectors[start:end] - vector
                apart = np.sqrt(np.einsum("nd,nd->n", apart, apart))
                apart[ids[start:end] == query] = np.inf
                best = np.lexsort((ids[start:end], apart))[:k]
                found += [(query, ids[start + i], apart[i]) for i in best if apart[i] < np.inf]
        out = pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).drop_duplicates(["query_id", "vec_id"])
        return out.sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(k)

    return search


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors of ``table``: query_id, rank (from 1), vec_id and Euclidean distance.

    Rows with a query's own id are not its neighbours.  Ties go to the smaller
    id, and a repeated id counts once.  Unusable vectors (see
    :func:`usable_vectors`) are neither queries nor neighbours.  A query whose
    buckets hold fewer than ``k`` vectors is compared with the whole table.
    """
    spark = table.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    items = usable_vectors(table, vec_id, vector)
    asked = usable_vectors(queries, vec_id, vector).dropDuplicates(["vec_id"])
    sample = items.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_index(np.array([r["vector"] for r in sample]), k)

    @F.pandas_udf("array<long>")
    def buckets_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(index.names(np.floor(index.places(np.stack(vectors.to_numpy()))))), dtype=object)

    @F.pandas_udf("array<long>")
    def visits_of(vectors: pd.Series) -> pd.Series:
        cells = [index.probe_cells(v[None], index.probes)[0] for v in vectors]
        return pd.Series([index.names(c).ravel() for c in cells], dtype=object)

    count = items.count()
    groups = max(1, count * TABLES // LARGEST_BUCKET, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = items.withColumn("bucket", F.explode(buckets_of("vector")))
    visits = asked.withColumn("bucket", F.explode(visits_of("vector")))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # At most one bucket in LARGEST_BUCKET vectors is large, mostly none.
    large = broadcast_if_small(sizes.where(F.col("n") > LARGEST_BUCKET)
                               .select("bucket", F.ceil(F.col("n") / LARGEST_BUCKET).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    task = F.pmod(F.xxhash64("bucket", "part"), F.lit(groups))
    placed = (placed.join(large, "bucket", "left").withColumn("part", F.pmod(F.hash("vec_id"), parts))
              .withColumn("task", task).drop("parts"))
    visits = (visits.join(sizes.select("bucket"), "bucket", "left_semi").join(large, "bucket", "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn("task", task).drop("parts"))
    result = "query_id long, vec_id long, score double"
    found = _best(placed.groupBy("task").cogroup(visits.groupBy("task"))
                  .applyInPandas(_nearest_in_buckets(k), result), k).checkpoint()
    counts = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    short = asked.join(counts, "vec_id", "left_anti").checkpoint()
    if short.isEmpty():
        return found
    everywhere = short.withColumns({"bucket": F.lit(0), "task": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    whole = (items.withColumns({"bucket": F.lit(0), "task": F.pmod(F.hash("vec_id"), F.lit(groups))})
             .groupBy("task").cogroup(everywhere.groupBy("task")).applyInPandas(_nearest_in_buckets(k), result))
    rest = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
    return rest.unionByName(_best(whole, k))


def _best(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
