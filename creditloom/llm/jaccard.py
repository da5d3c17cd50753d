"""Self-join of documents on the Jaccard similarity of their word shingles.

Two documents are linked if their similarity meets the threshold.

1. Documents with identical shingle sets are deduplicated to one representative, the smallest id.
2. An LSH forest finds the nodes that contain each representative's candidates.
3. Texts are partitioned into blocks of bounded size by their largest node.
4. When a node spans several blocks, each block computes its centre: the shingles present in most of its texts. Jaccard
   distance is a metric, so the texts within half the maximum distance of one centre form a clique, called a core. Its
   links are counted without pairwise comparison, so a huge group of near-duplicates takes linear time.
5. Every other pair of blocks that share a node forms a tile, where exact similarities are computed. A tile emits each
   text's link count and the smallest id connected to it within the tile, rather than the pairs.

Throughout this module, null or blank texts have no shingles and no links, and rows with a null ``doc_id`` are excluded
from the join. Rows that share an id are one document; if their texts differ, the one with the smallest hash is used.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from creditloom.llm.components import connected_components
from creditloom.llm.forest import LSHForest
from creditloom.llm.shingles import majority_set, intersection_sizes, shingle_sets
from creditloom.llm.texts import temp_column_name, iter_batch_slices, text_of
from creditloom.runtime.small import narrow_to_keys
from creditloom.runtime.workspace import materialize, ship_package

TEXTS_PER_BLOCK = 512

# When sizing blocks, a long text counts as one text per this many shingles.
_SHINGLES_PER_TEXT = 1024

_SKETCH_SCHEMA = "doc_id long, version long, digest binary, n_shingles long, roots array<long>, paths array<long>"
_NEAR_CENTRE_SCHEMA = "doc_id long, copies long, load long, centre binary"
_LINK_SUMMARY_SCHEMA = "representative long, least long, n_links long"


class JaccardJoin:
    """Jaccard similarity self-join. The constructor eagerly reads and sketches all texts."""

    def __init__(
        self,
        docs: DataFrame,
        forest: LSHForest = LSHForest(),
        block_texts: int = TEXTS_PER_BLOCK,
    ):
        ship_package(docs.sparkSession)
        self._forest = forest
        self._block_texts = block_texts
        self._texts = docs.select(
            col("doc_id").cast("long"),
            _text_hash().alias("version"),
            text_of().alias("text"),
        )
        self._sketches = materialize(
            _compute_sketches(self._texts.dropna(subset="doc_id"), forest)
        )
        deduplicated = self._sketches.groupBy("doc_id").agg(
            F.min(struct("version", "digest", "n_shingles")).alias("text")
        )
        self._documents = materialize(deduplicated.select("doc_id", "text.*"))
        by_digest = self._documents.filter(col("n_shingles") > 0).groupBy(
            "digest", "n_shingles"
        )
        representative_aggs = [
            F.min("doc_id").alias("doc_id"),
            min_by("version", "doc_id").alias("version"),
        ]
        self._representatives = materialize(
            by_digest.agg(*representative_aggs, count("*").alias("copies"))
        )

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with its ``representative`` and the size of its duplicate group as ``copies``."""
        groups = self._representatives.select(
            "digest", col("doc_id").alias("representative"), "copies"
        )
        return self._documents.join(groups, "digest", "left").select(
            "doc_id",
            coalesce("representative", "doc_id").alias("representative"),
            coalesce("copies", lit(1)).alias("copies"),
        )

    def pairs(self) -> DataFrame:
        """Return linked pairs of representatives: ``doc_id``, the larger ``other_id`` and the exact ``jaccard``."""
        return self._verify(
            self._housed(),
            _build_pair_table,
            "doc_id long, other_id long, jaccard double",
        )

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id`` (smallest connected id) and ``n_links``, counting duplicates."""
        summaries = materialize(self._findings())
        link_counts = summaries.groupBy("representative").agg(
            F.sum("n_links").alias("n_links")
        )
        components = connected_components(summaries.select("representative", "least"))
        linked = materialize(
            link_counts.join(
                components.toDF("representative", "class_id"), "representative", "left"
            )
        )
        return (
            self.membership()
            .join(linked, "representative", "left")
            .select(
                "doc_id",
                coalesce("class_id", "representative").alias("class_id"),
                (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )

    def _findings(self) -> DataFrame:
        """Summarise each representative's links within its core, if any, and within each of its tiles."""
        assigned = self._housed()
        oversized = assigned.filter("crowded")
        if oversized.isEmpty():
            return self._verify(assigned, _summarise_links, _LINK_SUMMARY_SCHEMA)
        cores = self._cores(oversized)
        in_core = col("least").isNotNull()
        bucket = when(in_core, _leader_assignment("least", is_core=True)).otherwise(
            col("home")
        )
        reassigned = materialize(
            assigned.join(cores, "doc_id", "left").withColumn("home", bucket)
        )
        return self._verify(reassigned, _summarise_links, _LINK_SUMMARY_SCHEMA).union(
            cores
        )

    def _candidates(self) -> DataFrame:
        """Return the representatives that have candidates, with the forest ``nodes`` containing those candidates."""
        labels = self._sketches.select("digest", "roots", "paths").dropDuplicates(
            ["digest"]
        )
        nodes = self._forest.shared_nodes(
            labels.join(self._representatives.select("digest", "doc_id"), "digest")
        )
        load = ceil(col("n_shingles") / _SHINGLES_PER_TEXT).alias("load")
        return materialize(
            self._representatives.select("doc_id", "version", "copies", load).join(
                nodes, "doc_id"
            )
        )

    def _housed(self) -> DataFrame:
        """Assign each text with shared ``nodes`` to a bucket (``home``) based on its largest node.

        ``crowded`` is true if that node exceeds one block.
        """
        postings = self._candidates().withColumn("node", explode("nodes")).drop("nodes")
        node_stats = struct(
            F.sum("load").alias("load"), F.min("doc_id").alias("leader")
        )
        nodes = postings.groupBy("node").agg(
            count("*").alias("size"), node_stats.alias("filling")
        )
        shared_postings = postings.join(
            materialize(nodes.filter(col("size") > 1)), "node"
        )
        by_doc = shared_postings.groupBy("doc_id", "version", "copies", "load")
        doc_nodes = by_doc.agg(
            F.max("filling").alias("fullest"), collect_set("node").alias("nodes")
        )
        bucket_cols = {
            "home": _leader_assignment("fullest.leader"),
            "crowded": col("fullest.load") > self._block_texts,
        }
        return materialize(doc_nodes.withColumns(bucket_cols).drop("fullest"))

    def _in_blocks(self, assigned: DataFrame) -> DataFrame:
        """Compute the number of ``blocks`` each bucket needs, and hash each text to a ``block``."""
        block_counts = assigned.groupBy("home").agg(
            ceil(F.sum("load") / self._block_texts).alias("blocks")
        )
        with_counts = assigned.join(materialize(block_counts), "home")
        with_counts = with_counts.withColumn(
            "home", col("home").withField("blocks", col("blocks"))
        )
        return materialize(
            with_counts.withColumn(
                "block", xxhash64("home", pmod(xxhash64("doc_id"), "blocks"))
            )
        )

    def _cores(self, oversized: DataFrame) -> DataFrame:
        """Return the members of cores larger than one block.

        The columns are ``doc_id``, ``least`` (the core's smallest id) and ``n_links`` (links within the core).
        """
        forest = self._forest
        block_rows = self._with_texts(self._in_blocks(oversized.drop("nodes")))
        blocks = block_rows.select("block", "doc_id", "copies", "load", "text").groupBy(
            "block"
        )
        near_centre = materialize(
            blocks.applyInArrow(
                lambda block: _filter_near_centre(block, forest), _NEAR_CENTRE_SCHEMA
            )
        )
        core_aggs = [
            F.min("doc_id").alias("least"),
            F.sum("copies").alias("members"),
            F.sum("load").alias("filling"),
        ]
        cores = materialize(
            near_centre.groupBy("centre")
            .agg(*core_aggs)
            .filter(col("filling") > self._block_texts)
        )
        return materialize(
            near_centre.join(cores, "centre").selectExpr(
                "doc_id", "least", "members - copies AS n_links"
            )
        )

    def _routes(self, assigned: DataFrame) -> DataFrame:
        """Return each text that needs comparison, with its ``block`` and the blocks to compare it to (``partners``)."""
        block_rows = self._in_blocks(assigned)
        # Each text is assigned to a large core or to its largest node, so a node's texts span few buckets.
        postings = block_rows.withColumn("node", explode("nodes"))
        node_buckets = materialize(
            postings.groupBy("node").agg(collect_set("home").alias("homes"))
        )
        by_doc = postings.join(node_buckets, "node").groupBy(
            "doc_id", "version", "copies", "home", "block"
        )
        doc_buckets = by_doc.agg(
            array_distinct(flatten(collect_set("homes"))).alias("homes")
        )

        def get_block_ids(bucket: Column) -> Column:
            return transform(
                sequence(lit(0), bucket.blocks - 1), lambda salt: xxhash64(bucket, salt)
            )

        buckets_to_compare = F.filter(
            "homes", lambda bucket: ~(bucket.is_core & (bucket == col("home")))
        )
        routes = doc_buckets.withColumn(
            "partners", flatten(transform(buckets_to_compare, get_block_ids))
        )
        return materialize(routes.drop("home", "homes").filter(size("partners") > 0))

    def _with_texts(self, df: DataFrame) -> DataFrame:
        texts = narrow_to_keys(self._texts, df.select("doc_id")).dropDuplicates(
            ["doc_id", "version"]
        )
        return texts.join(df, ["doc_id", "version"])

    def _verify(
        self, assigned: DataFrame, build_output: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Group texts by tile, compute each tile's exact links, and convert them to rows with ``build_output``."""
        forest = self._forest
        exploded = self._with_texts(self._routes(assigned)).withColumn(
            "partner", explode("partners")
        )
        tile_keys = [
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        ]
        tiles = exploded.select(
            *tile_keys, "block", "doc_id", "copies", "text"
        ).groupBy("low", "high")
        return tiles.applyInArrow(
            lambda tile: build_output(*_find_exact_links(tile, forest)), schema
        )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep one full row per near-duplicate cluster, the one with the smallest id. Rows with a null id are preserved."""
    canonical_docs = (
        JaccardJoin(docs, forest).classes().filter(col("doc_id") == col("class_id"))
    )
    rank_col = temp_column_name()
    doc_window = Window.partitionBy("doc_id").orderBy(_text_hash())
    ranked = docs.join(canonical_docs, "doc_id", "left_semi").withColumn(
        rank_col, row_number().over(doc_window)
    )
    return docs.filter(col("doc_id").isNull()).unionByName(
        ranked.filter(col(rank_col) == 1).drop(rank_col)
    )


def _text_hash() -> Column:
    return xxhash64(text_of())


def _leader_assignment(leader_col: str, is_core: bool = False) -> Column:
    return struct(col(leader_col).alias("leader"), lit(is_core).alias("is_core"))


def _compute_sketches(texts: DataFrame, forest: LSHForest) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["text"])
        ):
            sets = shingle_sets(rows["text"], forest.shingle_words)
            roots, paths = forest.labels(sets)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "version": rows["version"],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "roots": list(roots),
                    "paths": list(paths),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _build_shingle_sets(rows: pa.Table, forest: LSHForest) -> list[np.ndarray]:
    texts = rows["text"].combine_chunks()
    return [
        shingles
        for part in iter_batch_slices(texts)
        for shingles in shingle_sets(texts[part], forest.shingle_words)
    ]


def _filter_near_centre(block: pa.Table, forest: LSHForest) -> pa.Table:
    """Keep the texts within half the maximum distance of the block's centre, and add its digest as ``centre``."""
    centre, similarity = majority_set(_build_shingle_sets(block, forest))
    near_centre = block.select(["doc_id", "copies", "load"]).filter(
        similarity > (1 + forest.threshold) / 2
    )
    return near_centre.append_column(
        "centre", pa.repeat(xxhash.xxh3_128_digest(centre), len(near_centre))
    )


def _find_exact_links(
    tile: pa.Table, forest: LSHForest
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile, plus both row indices and the similarity of each link between its two blocks."""
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    sets = _build_shingle_sets(tile, forest)
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = intersection_sizes(sets, left, right)
    similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
    is_linked = similarity >= forest.threshold
    rows, columns = np.nonzero(
        np.triu(is_linked, 1) if tile["low"][0] == tile["high"][0] else is_linked
    )
    return tile, left[rows], right[columns], similarity[rows, columns]


def _build_pair_table(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    lower_ids, higher_ids = np.sort(tile["doc_id"].to_numpy()[[one, other]], axis=0)
    return pa.table(
        {"doc_id": lower_ids, "other_id": higher_ids, "jaccard": similarity}
    )


def _summarise_links(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([one, other])
    dst = np.concatenate([other, one])
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, copies[dst])
    component_ids = ids.copy()
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    return pa.table(
        {"representative": ids, "least": component_ids, "n_links": n_links}
    ).filter(n_links > 0)
