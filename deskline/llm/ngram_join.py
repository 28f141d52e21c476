"""Jaccard join of documents on word shingles, and the groups that its links form.

1. Texts with equal shingle sets form a class; one member stands for it.
2. Similar sets must share one of each other's rarest shingles.  Shingles are
   ranked by rarity: those that many texts of a batch hold come last, longer
   ones come first.  The ranking steers only the cost, never the result.
3. Within the texts that share a rare shingle, counts of each set's elements by
   bucket bound the overlap from above and part those that cannot be similar.
   What remains connected is a block; every link lies inside one block.
4. In each block, inverted lists find the sets that overlap enough
   (:mod:`deskline.llm.similar_sets`).  Large blocks are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.llm.components import connected_components
from deskline.llm.similar_sets import enough, linking_pairs
from deskline.llm.tables import broadcast_if_small
from deskline.session import ensure_checkpoint_dir, ship_package

# At most this many frequent shingles are remembered for the ranking.
RANKED_SHINGLES = 200_000
# A shingle held by so many texts of one batch counts as frequent.
FREQUENT_IN_BATCH = 4
# Longer lists of texts sharing a shingle make one block without a closer look.
LONGEST_LIST = 2_000
# Buckets that set elements are counted in; sets of over LONG_SET elements also
# get finer counts, since coarse ones level out.
BUCKETS, FINE_BUCKETS, LONG_SET = 128, 1024, 2_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def shingles(text: bytes | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of a text's word shingles, and the letters in each.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer than ``width`` words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(words) < width:
        # Marked, so that it differs from any full shingle.
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64), np.array([0])
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    count = len(words) - width + 1
    mixed, letters = np.zeros(count, np.uint64), np.zeros(count, np.int64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:i + count]) * _ODD[i % 4]
        mixed ^= mixed >> np.uint64(31)
        letters += lengths[i:i + count]
    found, first = np.unique(mixed, return_index=True)
    return found, letters[first]


def class_of(found: np.ndarray) -> int:
    """A signed 64-bit name for a set of shingles."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64))


def bucket_counts(found: np.ndarray) -> bytes:
    """How many elements fall into each bucket, modulo 256; finer counts follow for a long set.

    Changing one element changes one count by one, so the counts of two sets
    differ by no more in total than the sets have elements apart.
    """
    places = (found >> np.uint64(20)).astype(np.int64)
    kinds = (BUCKETS, FINE_BUCKETS) if len(found) > LONG_SET else (BUCKETS,)
    return b"".join(np.bincount(places % n, minlength=n).astype(np.uint8).tobytes() for n in kinds)


def _frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that several texts of a batch share, the most frequent ones first; a bounded number."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.empty(0, np.uint64), *(shingles(t.as_py(), width)[0] for t in batch["text"])])
            # A quarter at a time, so that sorting needs less room.
            for quarter in range(4):
                values, n = np.unique(found[found >> np.uint64(62) == quarter], return_counts=True)
                often = n >= FREQUENT_IN_BATCH
                yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    top = (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count_batches, "shingle long, n long").groupBy("shingle")
           .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(RANKED_SHINGLES))
    return np.sort(top.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _sketch_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs``: set size, the set's class (node), its rarest shingles, and its bucket counts."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(docs, width))

    def sketch(text: bytes | None) -> tuple:
        found, letters = shingles(text, width)
        size = len(found)
        if not size:
            return 0, 0, [], None
        common = frequent.value
        often = np.zeros(size, bool)
        if len(common):
            often = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
        rarest = np.lexsort((found, -letters, often))[:size - -(-percent * size // 100) + 1]
        return size, class_of(found), found[rarest].view(np.int64), bucket_counts(found)

    kind = pa.struct([("size", pa.int64()), ("node", pa.int64()), ("rarest", pa.list_(pa.int64())), ("counts", pa.binary())])

    @F.arrow_udf("size long, node long, rarest array<long>, counts binary")
    def sketches(texts: pa.Array) -> pa.Array:
        columns = zip(*(sketch(t.as_py()) for t in texts))
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind)) if len(texts) else pa.array([], kind)

    return docs.select("doc_id", sketches(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")


def _connect_lists(percent: int):
    """Per list of texts sharing a shingle: pairs that join whatever may be similar, by the bucket counts."""

    def may_link(counts_a, size_a, counts_b, size_b):
        apart = np.minimum(counts_a - counts_b, counts_b - counts_a).sum(axis=-1, dtype=np.int64)
        return enough((size_a + size_b - apart) // 2, size_a, size_b, percent)

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = rows["node"].to_numpy(), rows["size"].to_numpy()
        counts = np.frombuffer(b"".join(c[:BUCKETS] for c in rows["counts"]), np.uint8).reshape(len(rows), BUCKETS)
        long = np.flatnonzero(sizes > LONG_SET)
        fine = np.frombuffer(b"".join(c[BUCKETS:] for c in rows["counts"]), np.uint8).reshape(len(long), FINE_BUCKETS)
        fine_row = np.full(len(rows), -1)
        fine_row[long] = np.arange(len(long))

        def near(a, b):
            """Which of rows ``b`` may link with ``a``: one row, or one for each of them."""
            ok = may_link(counts[a], sizes[a], counts[b], sizes[b])
            a = np.broadcast_to(a, b.shape)
            both = np.flatnonzero(ok & (fine_row[a] >= 0) & (fine_row[b] >= 0))
            ok[both] = may_link(fine[fine_row[a[both]]], sizes[a[both]], fine[fine_row[b[both]]], sizes[b[both]])
            return ok

        starts = np.flatnonzero(np.diff(rows["shingle"].to_numpy(), prepend=rows["shingle"].iloc[0] - 1))
        ends = np.r_[starts[1:], len(rows)]
        two = starts[ends - starts == 2]
        two = two[near(two, two + 1)]
        edges = [np.c_[ids[two], ids[two + 1]]]
        for start, end in zip(starts, ends):
            if end - start <= 2:
                continue
            left, reached = np.arange(start, end), []
            while len(left):
                if reached:
                    here = reached.pop()
                else:
                    here, left = left[0], left[1:]
                ok = near(here, left)
                edges.append(np.c_[np.full(ok.sum(), ids[here]), ids[left[ok]]])
                reached.extend(left[ok])
                left = left[~ok]
        return pd.DataFrame(np.concatenate(edges), columns=["a", "b"])

    def connect_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by shingle; the last list of a batch may go on in the next."""
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = rows["shingle"] == rows["shingle"].iloc[-1]
            held = rows[last]
            if not last.all():
                yield connect(rows[~last].reset_index(drop=True))
        if held is not None:
            yield connect(held.reset_index(drop=True))

    return connect_batches


def _blocks(texts: DataFrame, percent: int) -> DataFrame:
    """(node, component): groups of classes with possible links; classes without any are absent."""
    entries = texts.select("node", F.explode("rarest").alias("shingle"))
    lists = (entries.groupBy("shingle")
             .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"), F.max("node").alias("last"),
                  F.bit_xor("node").alias("mixed")).where("n > 1"))
    # Copies share dozens of shingles; of lists with the same texts one will do.
    lists = lists.groupBy("n", "first", "last", "mixed").agg(F.min("shingle").alias("shingle"))
    shared = entries.join(lists, "shingle").select("shingle", "node", "n", "first").checkpoint()
    long = shared.where(F.col("n") > LONGEST_LIST).select(F.col("node").alias("a"), F.col("first").alias("b"))
    short = (shared.where(F.col("n") <= LONGEST_LIST).select("shingle", "node")
             .join(texts.select("node", "size", "counts"), "node")
             .repartition("shingle").sortWithinPartitions("shingle", "node")
             .mapInPandas(_connect_lists(percent), "a long, b long"))
    return connected_components(long.union(short))


def _search_blocks(members: DataFrame, percent: int, largest: int) -> DataFrame:
    """Links (a, b) within blocks; ``members`` has node, block, block_size and shingles.

    A block of over ``largest`` sets is dealt to parts that all see some fifty
    of its sets, which joins most of what belongs together.  Sets outside the
    block's largest group then meet every part, so no link is missed.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node").drop_duplicates("node")
        ids = rows["node"].to_numpy()
        sets = [np.asarray(s, np.int64) for s in rows["shingles"]]
        pairs = linking_pairs(sets, percent, rows["label"].to_numpy())
        return pd.DataFrame([(ids[a], ids[b]) for a, b in pairs], columns=["a", "b"])

    spot = F.pmod(F.xxhash64("node"), F.col("block_size"))
    parts = F.ceil(F.col("block_size") / largest).cast("int")
    everywhere = (F.col("block_size") > largest) & (spot < 50)
    dealt = members.withColumns({
        "label": F.col("node"),
        "part": F.explode(F.when(everywhere, F.sequence(F.lit(0), parts - 1))
                          .otherwise(F.array((spot % parts).cast("int"))))})
    links = dealt.groupBy("block", "part").applyInPandas(search, "a long, b long").checkpoint()
    large = members.where(F.col("block_size") > largest)
    if large.isEmpty():
        return links
    named = (large.join(connected_components(links), "node", "left")
             .withColumn("label", F.coalesce("component", "node")).drop("component").checkpoint())
    groups = named.groupBy("block", "label").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("block").agg(F.max_by("label", F.struct("n", "label")).alias("main"),
                                       (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    named = named.join(main, "block")
    rest = F.ceil(F.col("others") / largest).cast("int")
    mine = F.pmod(F.xxhash64("node", F.lit(1)), parts).cast("int")
    turn = F.pmod(F.xxhash64("node", F.lit(2)), rest).cast("int")
    indexed = named.withColumns({"part": mine, "turn": F.explode(F.sequence(F.lit(0), rest - 1))})
    asking = (named.where("label <> main")
              .withColumns({"part": F.explode(F.sequence(F.lit(0), parts - 1)), "turn": turn}))
    more = indexed.unionByName(asking).groupBy("block", "part", "turn").applyInPandas(search, "a long, b long")
    return links.union(more)


def join_similar_texts(docs: DataFrame, width: int = 4, percent: int = 85, largest_block: int = 2_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles and component_id.

    Two texts link when 100 * intersection >= percent * union of their distinct
    ``width``-word shingles; component_id is the smallest doc_id that links
    reach.  Null, empty and blank texts have no shingles, link with nothing and
    keep their own id.  Every row is a document of its own: repeated rows are
    copies of each other, and rows that share only their doc_id are not linked
    by it.  Rows without a doc_id count shingles but take no part in links.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    sketches = _sketch_texts(docs, width, percent).checkpoint()
    # Texts with the same set are one node, known by the smallest id among them.
    classes = (sketches.where(F.col("doc_id").isNotNull() & (F.col("size") > 0)).groupBy("node")
               .agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
                    F.first("rarest").alias("rarest"), F.first("counts").alias("counts"))).checkpoint()
    blocks = _blocks(classes, percent)
    sizes = blocks.groupBy("component").agg(F.count(F.lit(1)).alias("block_size"))
    members = (blocks.join(sizes, "component").join(classes.select("node", "doc_id"), "node")
               .select("node", "doc_id", F.col("component").alias("block"), "block_size").checkpoint())

    @F.arrow_udf("array<long>")
    def full_sets(texts: pa.Array, nodes: pa.Array) -> pa.Array:
        """Each text's shingles; null where a text of another class bears the member's id."""
        sets = (shingles(t.as_py(), width)[0] for t in texts)
        return pa.array([s.view(np.int64) if class_of(s) == node else None for s, node in zip(sets, nodes.to_pylist())],
                        pa.list_(pa.int64()))

    # A bounded list of members goes to the texts; a longer one is joined by shuffling.  The sets depend on both
    # sides and are filtered when stored, so that they are made once and for members only.
    sets = (docs.join(broadcast_if_small(members, 500_000), "doc_id")
            .select("node", "block", "block_size", full_sets(F.col("text").cast("binary"), "node").alias("shingles"))
            .checkpoint().where("shingles is not null"))
    groups = connected_components(_search_blocks(sets, percent, largest_block))
    named = classes.select("node", "doc_id").join(groups, "node", "left").withColumn("component",
                                                                                    F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    linked = sketches.where("doc_id is not null and size > 0").select("doc_id", "size", "node").join(named, "node")
    alone = sketches.where("doc_id is null or size = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", F.col("size").alias("n_shingles"), "component_id"]
    return linked.select(*columns).union(alone.select(*columns))
