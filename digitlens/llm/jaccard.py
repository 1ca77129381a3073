"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Given the document-shingle incidence matrix A, the pairwise overlaps are the product of A and its
transpose. Nearly all entries fall below the minimum overlap required for the two set sizes, so only
the blocks that can reach that minimum are multiplied:

1. Build a sketch of each document: a bounded prefix of its shingles, rare ones first. Identical
   sets are deduplicated into one row of A.
2. Count sketches by shingle. A shingle's block ID is the smallest row ID that contains it. Prefix
   filtering assigns each row to the blocks of its rarest shared shingles, using just enough blocks
   for its size to cover every possible match. Most rows are assigned to none.
3. Split large blocks into strips (hash buckets of bounded size). Each pair of strips forms a tile,
   in which a task computes the overlaps of the full sets and drops pairs below their minimum.
4. Emit a spanning forest and link (match) counts for each tile, never the pairs themselves. Merge
   the forests into connected components.

Exact duplicates take linear work. So do near-duplicates that are close enough to their common text
to guarantee that they all match, since their links are counted without pairwise comparison. Every
other row in their block is compared with the whole block, tile by tile. Grouping without counting
links is cheaper still, because rows that are already connected need not be compared. Shingles are
identified by 64-bit hashes, and sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    count,
    explode,
    expr,
    first,
)

from digitlens.llm.arrays import KeyIndex, from_list_array, row_sums, to_list_array
from digitlens.llm.components import connected_components, find_local_roots
from digitlens.llm.counts import DEFAULT_HEAD_SIZE, most_frequent
from digitlens.llm.incidence import (
    fingerprints,
    pairwise_overlaps,
    shingle_sets,
    transpose,
)
from digitlens.llm.texts import map_texts, apply_text_udf
from digitlens.operators.joins import Lookup
from digitlens.sources.folders import materialize

# A shingle is common if it occurs in at least this many texts within one batch.
_COMMON_SHINGLE_THRESHOLD = 3
# Extend each sketch by one shingle per this many in the set, to filter out chance overlaps.
_MARGIN_INTERVAL = 12
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, need long, rare array<long>,"
    " common_blocks array<long>"
)
# Strips of its block that a row is compared with: its own, its two ring neighbours, or all.
_OWN_STRIP = "array(strip)"
_ADJACENT_STRIPS = (
    "array_distinct(array(pmod(strip - 1, strips), pmod(strip + 1, strips)))"
)
_ALL_STRIPS = "sequence(0L, strips - 1)"
# A block is large if it has more strips than this. Up to this size, all strips are adjacent.
_FEW_STRIPS = 3


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    The other fields affect only the execution plan, not the result. A strip is limited to roughly
    ``strip_rows`` rows or ``strip_shingles`` shingles. Up to ``max_common`` common shingles are
    broadcast.
    """

    width: int = 5
    threshold: float = 0.8
    strip_rows: int = 512
    strip_shingles: int = 1 << 19
    max_common: int = DEFAULT_HEAD_SIZE

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

        Words are compared after ASCII lowercasing. ``component_id`` is the smallest ID in the
        document's connected component, including its own, and ``n_links`` counts the other rows
        that match it directly. The threshold is inclusive.

        Null texts and texts without words match nothing. Rows with a null ID are dropped. A
        duplicate row counts as another copy of its text. IDs should otherwise be unique: different
        sets with the same smallest ID share their component and their links to other sets. Other
        columns are ignored, and empty input gives an empty result. Texts are scanned three times,
        or four if there is a large block.
        """
        docs = _select_docs_with_id(docs)
        sketches = materialize(self._outlines(docs))
        rows, members = self._rows_and_members(sketches)
        matches = materialize(self._count_links(docs, members))
        return _propagate_matches(
            sketches, rows, matches, connected_components(_to_forest_edges(matches))
        ).drop("linked")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the result of ``components`` with a boolean ``linked`` instead of ``n_links``.

        The first pass compares only adjacent strips of a block, which connects a cluster of
        near-duplicates in linear work. Rows left outside the block's largest component are then
        compared with the whole block, so no link between components is missed. If any such rows
        exist, the texts are scanned a fourth time.
        """
        docs = _select_docs_with_id(docs)
        sketches = materialize(self._outlines(docs))
        rows, members = self._rows_and_members(sketches)
        matches = materialize(self._multiply(docs, members, _ADJACENT_STRIPS))
        roots = connected_components(_to_forest_edges(matches))

        remaining = _explode_block_memberships(members).filter(
            f"strips > {_FEW_STRIPS}"
        )
        if not remaining.isEmpty():
            with_roots = remaining.join(
                roots.withColumnRenamed("node", "row"), "row", "left"
            )
            clustered = materialize(
                with_roots.withColumn("party", coalesce("parent", "row"))
            )
            remaining = self._strips(_with_settled_flag(clustered))
        if not remaining.isEmpty():
            new_matches = materialize(self._multiply(docs, remaining, _ALL_STRIPS))
            matches = matches.union(new_matches)
            roots = connected_components(roots.union(_to_forest_edges(new_matches)))
        return _propagate_matches(sketches, rows, matches, roots).drop("n_links")

    @cached_property
    def _fraction(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, so that all bounds are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _outline_bounds(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's sketch length and the sketch overlap required for a match.

        A matching set shares, and therefore contains, at least ``min_overlap`` shingles. Under any
        global ordering, the first m shared shingles lie within the set's first
        ``size - min_overlap + m``. Each sketch is a prefix of that length, with m growing with set
        size, so two matching sketches share at least the m of the smallest possible matching set
        (Wang, Li and Feng, 2012).
        """
        numerator, denominator = self._fraction
        min_overlap = -(-sizes * numerator // denominator)
        length = np.minimum(sizes, sizes - min_overlap + 1 + sizes // _MARGIN_INTERVAL)
        return length, 1 + min_overlap // _MARGIN_INTERVAL

    def _common_shingles(self, docs: DataFrame) -> pa.Table:
        """Return the common shingles and their block IDs in ascending order of frequency.

        These are excluded from the count by shingle, where they would be hot keys. Their selection
        and order do not affect the matches, so approximate per-batch counts are sufficient.
        """

        def count_common_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shingles, rows, offsets = transpose(
                    *shingle_sets(batch["text"], self.width)
                )
                min_doc_ids = np.minimum.reduceat(
                    batch["doc_id"].to_numpy()[rows], offsets[:-1]
                )
                columns = {
                    "shingle": shingles,
                    "count": np.diff(offsets),
                    "block": min_doc_ids,
                }
                yield pa.record_batch(columns).filter(
                    columns["count"] >= _COMMON_SHINGLE_THRESHOLD
                )

        counts = materialize(
            map_texts(
                docs,
                count_common_shingles,
                "shingle long, count long, block long",
                "doc_id",
            )
            .groupBy("shingle")
            .agg(F.sum("count").alias("count"), F.min("block").alias("block"))
        )
        sort_keys = [(name, "ascending") for name in ("count", "block", "shingle")]
        return most_frequent(counts, self.max_common).toArrow().sort_by(sort_keys)

    def _outlines(self, docs: DataFrame) -> DataFrame:
        """Build each text's sketch: ``rare`` shingles by hash, then common shingles' block IDs."""
        common = self._common_shingles(docs)
        common_bc = docs.sparkSession.sparkContext.broadcast(
            (KeyIndex(common["shingle"].to_numpy()), common["block"].to_numpy())
        )

        def build_sketches(batch: pa.RecordBatch) -> pa.RecordBatch:
            index, blocks = common_bc.value
            shingles, offsets = shingle_sets(batch["text"], self.width)
            ranks = index.find(shingles)
            lengths, required_overlaps = self._outline_bounds(np.diff(offsets))
            rare, common_blocks = [], []
            for (start, end), length in zip(
                pairwise(offsets.tolist()), lengths.tolist()
            ):
                doc_shingles = shingles[start:end]
                doc_ranks = ranks[start:end]
                rare.append(doc_shingles[doc_ranks < 0][:length])
                common_blocks.append(
                    blocks[np.sort(doc_ranks[doc_ranks >= 0])[: length - len(rare[-1])]]
                )
            return pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": fingerprints(shingles, offsets),
                    "need": required_overlaps,
                    "rare": pa.array(rare, pa.list_(pa.int64())),
                    "common_blocks": pa.array(common_blocks, pa.list_(pa.int64())),
                }
            )

        return map_texts(
            docs, lambda batches: map(build_sketches, batches), _SKETCH_SCHEMA, "doc_id"
        )

    def _rows_and_members(self, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return one row per distinct set, and strip assignments for rows with match candidates."""
        distinct_sets = (
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("row"),
                count("*").alias("copies"),
                *(
                    first(c).alias(c)
                    for c in ("n_shingles", "need", "rare", "common_blocks")
                ),
            )
        )
        rows = materialize(distinct_sets.drop("rare"))
        members = _block_members(distinct_sets.select("row", "rare"), rows)
        singletons = members.selectExpr("*", "fingerprint AS party", "false AS settled")
        return rows, self._strips(singletons)

    def _strips(self, members: DataFrame) -> DataFrame:
        """Assign each ``row`` that has match candidates to a strip in each of its ``blocks``.

        Each entry also records how many strips the row is compared with. Rows in the same cluster
        (``party``) need not be compared. A block's ``settled`` rows all belong to one cluster, so
        they go in dedicated trailing strips and are compared only with the unsettled strips.
        """

        def count_strips(predicate: str) -> Column:
            row_count = f"count_if({predicate})"
            shingle_count = f"sum(IF({predicate}, n_shingles, 0))"
            load = f"greatest({row_count} / {self.strip_rows}, {shingle_count} / {self.strip_shingles})"
            return expr(f"least(ceil({load}), {row_count})")

        members = materialize(members)
        block_sizes = members.groupBy("block").agg(
            count("*").alias("rows"),
            count_strips("NOT settled").alias("open"),
            count_strips("settled").alias("closed"),
        )
        blocks = materialize(block_sizes.filter("rows > 1 AND open > 0").drop("rows"))
        strip_expr = (
            "IF(settled, open + pmod(xxhash64(row), closed), pmod(xxhash64(row), open))"
        )
        assignment_expr = f"(IF(settled, open, open + closed) AS strips, block, {strip_expr} AS strip)"
        return materialize(
            Lookup(blocks, ["block"])
            .join(members)
            .groupBy("row", "fingerprint", "copies", "n_shingles", "party")
            .agg(expr(f"collect_list({assignment_expr}) AS blocks"))
        )

    def _count_links(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Count links across all tiles, first clustering guaranteed matches in large blocks.

        Rows near the same centroid form a cluster (``party``) in which every pair matches.
        """
        in_largest_block = members.withColumn("blocks", array(array_max("blocks")))
        large_block_members = in_largest_block.filter(
            f"blocks[0].strips > {_FEW_STRIPS}"
        )
        if large_block_members.isEmpty():
            return self._multiply(docs, members, _ALL_STRIPS)
        centroids = self._tiles(docs, large_block_members, _OWN_STRIP).applyInArrow(
            lambda strip: self._near_centre(strip), "party binary, centre binary"
        )
        with_centroids = members.join(centroids, "party", "left")
        members = materialize(
            with_centroids.selectExpr(
                "* EXCEPT (party, centre)", "coalesce(centre, party) AS party"
            )
        )
        clusters = members.groupBy("party").agg(
            F.min("row").alias("root"),
            F.sum("copies").alias("total"),
            count("*").alias("rows"),
        )
        intra_cluster = Lookup(
            materialize(clusters.filter("rows > 1")), ["party"]
        ).join(members)
        remaining = self._strips(
            _with_settled_flag(_explode_block_memberships(members))
        )
        inter_cluster = self._multiply(docs, remaining, _ALL_STRIPS)
        return inter_cluster.union(
            intra_cluster.selectExpr("row", "root", "total - copies AS links")
        )

    def _near_centre(self, strip: pa.Table) -> pa.Table:
        """Return rows near the strip's centroid (``centre``), the shingles in most of its rows.

        Two sets containing a and b of the centroid's c shingles share at least a + b - c. A row is
        near the centroid if it contributes its half of the overlap required for a match. Any
        centroid gives correct results, but random strips of one text's near-duplicates all produce
        the same one.
        """
        shingles, offsets = from_list_array(strip["shingles"].combine_chunks())
        distinct, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        in_centroid = 2 * counts > len(strip)
        centroid_size, (numerator, denominator) = in_centroid.sum(), self._fraction
        overlaps = row_sums(in_centroid[inverse], offsets).astype(np.int64)
        is_near = (2 * overlaps - centroid_size) * (
            numerator + denominator
        ) >= 2 * numerator * np.diff(offsets)
        centroid = pa.repeat(
            fingerprints(distinct[in_centroid], np.array([0, centroid_size]))[0],
            len(strip),
        )
        return pa.table({"party": strip["party"], "centre": centroid}).filter(is_near)

    def _multiply(
        self, docs: DataFrame, members: DataFrame, strips_expr: str
    ) -> DataFrame:
        """Compare each strip of ``members`` with the strips selected by ``strips_expr``."""
        return self._tiles(docs, members, strips_expr).applyInArrow(
            lambda tile: self._link_tile(tile), "row long, root long, links long"
        )

    def _tiles(
        self, docs: DataFrame, members: DataFrame, strips_expr: str
    ) -> GroupedData:
        """Attach the full shingle sets to ``members`` and group them by tile."""

        def build_shingle_sets(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.width)
            columns = {
                "fingerprint": fingerprints(*sets),
                "shingles": to_list_array(*sets),
            }
            return pa.record_batch(columns).to_struct_array()

        shingle_set_col = apply_text_udf(
            docs.sparkSession,
            build_shingle_sets,
            "fingerprint binary, shingles array<long>",
        )
        return (
            Lookup(members, ["row"])
            .join(docs.withColumnRenamed("doc_id", "row"))
            .withColumn("whole", shingle_set_col)
            .filter("whole.fingerprint = fingerprint")
            .select(*members.columns, "whole.shingles")
            .dropDuplicates(["fingerprint"])
            .selectExpr("*", "inline(blocks)")
            .selectExpr("*", f"explode({strips_expr}) AS other")
            .selectExpr(
                "block",
                "least(strip, other) AS low",
                "greatest(strip, other) AS high",
                "filter(blocks.block, earlier -> earlier < block) AS earlier_blocks",
                *("strip", "row", "party", "copies", "shingles"),
            )
            .groupBy("block", "low", "high")
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Return each matched row's smallest connected row ID in the tile and its ``links`` count.

        A pair of rows can appear in several tiles. Its link is counted only in the first block the
        rows share, in the tile for their two strips. Links within a cluster (``party``) are not
        counted here.
        """
        tile = tile.sort_by("row")
        ids = tile["row"].to_numpy()
        shingles, offsets = from_list_array(tile["shingles"].combine_chunks())
        sizes, (numerator, denominator) = np.diff(offsets), self._fraction
        min_overlap = -(
            -numerator * np.add.outer(sizes, sizes) // (numerator + denominator)
        )
        is_linked = pairwise_overlaps(shingles, offsets) >= min_overlap
        np.fill_diagonal(is_linked, False)

        count_mask = is_linked & (
            pairwise_overlaps(*from_list_array(tile["earlier_blocks"].combine_chunks()))
            == 0
        )
        cluster_ids = (
            tile["party"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        count_mask &= cluster_ids[:, None] != cluster_ids
        if tile["low"][0] != tile["high"][0]:
            strips = tile["strip"].to_numpy()
            count_mask &= strips[:, None] != strips
        roots = ids[find_local_roots(len(ids), *np.nonzero(is_linked))]
        columns = {
            "row": ids,
            "root": roots,
            "links": count_mask @ tile["copies"].to_numpy(),
        }
        return pa.table(columns).filter(is_linked.any(axis=1))


def _select_docs_with_id(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )


def _to_forest_edges(matches: DataFrame) -> DataFrame:
    return matches.filter("root < row").selectExpr("row AS node", "root AS parent")


def _explode_block_memberships(members: DataFrame) -> DataFrame:
    return members.selectExpr("* EXCEPT (blocks)", "inline(blocks)")


def _with_settled_flag(memberships: DataFrame) -> DataFrame:
    """Flag the rows in each block's largest cluster (``party``) as ``settled``."""
    cluster_sizes = memberships.groupBy("block", "party").count()
    largest = cluster_sizes.groupBy("block").agg(
        expr("max((count, party)).party AS largest")
    )
    joined = Lookup(materialize(largest), ["block"]).join(memberships)
    return joined.selectExpr(
        "* EXCEPT (strip, strips, largest)", "party = largest AS settled"
    )


def _propagate_matches(
    sketches: DataFrame, rows: DataFrame, matches: DataFrame, roots: DataFrame
) -> DataFrame:
    """Join the ``matches`` and ``roots`` of the deduplicated ``rows`` back to every document."""
    row_results = (
        matches.select("row", "links")
        .unionByName(
            roots.selectExpr("node AS row", "parent AS root"), allowMissingColumns=True
        )
        .groupBy("row")
        .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    )
    linked_sets = (
        rows.join(row_results, "row", "left")
        .filter("copies > 1 OR links IS NOT NULL")
        .selectExpr(
            "fingerprint",
            "coalesce(root, row) AS component_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    return (
        Lookup(materialize(linked_sets), ["fingerprint"])
        .join(sketches.select("doc_id", "n_shingles", "fingerprint"), "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "component_id IS NOT NULL AS linked",
        )
    )


def _block_members(sketches: DataFrame, rows: DataFrame) -> DataFrame:
    """Assign ``rows`` to candidate blocks, given the ``rare`` shingles of their sketches.

    Each sketch is ordered by shingle frequency. A matching sketch shares at least ``need``
    shingles, so the first shared shingle cannot be among the last ``need - 1`` of either. Shingles
    unique to one sketch are also excluded, which leaves most rows with no blocks.
    """
    shingle_window = Window.partitionBy("shingle")
    shared_blocks = (
        sketches.select("row", explode("rare").alias("shingle"))
        .select(
            "row",
            count("*").over(shingle_window).alias("count"),
            F.min("row").over(shingle_window).alias("block"),
        )
        .filter("count > 1")
        .repartition("row")
        .groupBy("row")
        .agg(expr("sort_array(collect_list((count, block))).block AS shared_blocks"))
    )
    with_blocks = rows.join(shared_blocks, "row", "left").withColumn(
        "blocks", expr("concat(coalesce(shared_blocks, array()), common_blocks)")
    )
    prefix_expr = (
        "array_distinct(slice(blocks, 1, int(greatest(0, size(blocks) - need + 1))))"
    )
    return with_blocks.selectExpr(
        "row", "fingerprint", "copies", "n_shingles", f"explode({prefix_expr}) AS block"
    )
