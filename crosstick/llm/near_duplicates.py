"""Cluster near-duplicates using bottom-k MinHash sketches, verifying every match on the full shingle sets.

1. Texts with identical shingle sets are linked to a single representative.
2. Each retained hash value has a posting list. Two sketches that overlap enough must share one of
   their rarest values, so only those lists are probed (prefix filtering); boilerplate is frequent and
   sorts last. Lists that start with the same text are merged into one candidate group (``family``).
3. Within a group, overlaps generate candidates, the union sketch filters them and exact Jaccard verifies them.
4. Members of groups too large for one block are re-indexed on all their shingles. This needs no margin
   for sampling error, so it separates the many texts that share a template but are below the threshold.
5. Groups that are still oversized are hash-partitioned into blocks that all include the group's most
   typical text (``hub``). This connects near-identical texts in linear time. Only texts outside the hub's
   cluster are then compared with all others, block by block. Posting lists are never truncated, and
   candidate pairs are never materialized as rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    monotonically_increasing_id,
    xxhash64,
)

from crosstick.frames import derive, aggregate_by
from crosstick.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from crosstick.llm.batches import (
    rebatch_by_bytes,
    select_id_and_text,
    map_batches,
    map_groups,
    sanitize_text,
)
from crosstick.llm.bottom_k import SimilarityConfig
from crosstick.llm.components import connected_components
from crosstick.llm.scratch import Stage, materialize, scratch
from crosstick.llm.words import Words

DEFAULT_SIMILARITY = SimilarityConfig()

# A block has ``block_size`` slots of this many bytes. Each text takes one or more, counted in ``seats``.
_BYTES_PER_SLOT = 4096
# Composite key of a text. ``version`` is a text hash that distinguishes rows with the same id.
_TEXT_KEYS = ["doc_id", "version"]
_MEMBER_COLUMNS = [*_TEXT_KEYS, "seats", "family", "family_seats", "hub"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_size: int = 400,
) -> DataFrame:
    """Assign documents to near-duplicate clusters, returning ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id in the cluster, and ``kept`` is true if it equals ``doc_id``.

    Texts are ASCII-lower-cased and shingled without truncation. A text shorter than the shingle width
    is a single shingle; one that is null or has no words matches nothing. The similarity threshold
    is inclusive. Rows with the same id each produce an output row and share a cluster. A row with
    a null id has no cluster and is not kept. Empty input returns no rows.
    """
    return _cluster_documents(docs, similarity, block_size).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_size: int = 400,
) -> DataFrame:
    """Keep a single row with the smallest id per ``find_near_duplicates`` cluster, even if that id is duplicated."""
    clusters = _cluster_documents(docs, similarity, block_size)
    canonical = aggregate_by(
        clusters.filter("kept"), ["doc_id"], version="min(version)"
    )
    # The inequality keeps version out of the join key, so deduplicating by id needs no second shuffle.
    join_condition = (docs["doc_id"] == canonical["doc_id"]) & (
        xxhash64(sanitize_text(docs["text"])) <= canonical["version"]
    )
    return docs.join(canonical, join_condition, "left_semi").dropDuplicates(["doc_id"])


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    texts = select_id_and_text(docs).withColumn("version", xxhash64("text"))
    with scratch(docs.sparkSession, "near-duplicates") as stage:
        all_sketches = stage(_compute_sketches(texts, similarity, similarity.k))
        sketches = all_sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        first_expr = "min(struct(doc_id, version, row, seats))"
        representatives = stage(
            aggregate_by(sketches, ["content"], first=first_expr).select(
                "content", "first.*"
            )
        )
        exact_edges = sketches.selectExpr("content", "doc_id AS a").join(
            representatives, "content"
        )
        exact_edges = exact_edges.filter("a != doc_id").selectExpr("a", "doc_id AS b")

        members = _assign_candidate_groups(
            sketches,
            representatives,
            similarity.sketch_overlap("own", "list.shortest"),
            stage,
        )
        # Members grow with the corpus, so they are not broadcast; a shuffle hash join avoids sorting the texts.
        candidates = texts.join(
            members.select(_TEXT_KEYS).hint("shuffle_hash"), _TEXT_KEYS, "left_semi"
        )
        matcher = _BlockMatcher(
            stage(candidates.dropDuplicates(_TEXT_KEYS)), similarity, block_size
        )
        labels = connected_components(
            exact_edges.union(matcher.links(matcher.thin_out(members, stage), stage)),
            stage,
        )
        clusters = all_sketches.join(
            labels.toDF("doc_id", "smallest"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(smallest, doc_id) AS component_id",
            "doc_id IS NOT NULL AND doc_id = coalesce(smallest, doc_id) AS kept",
            "version",
        )
        return materialize(clusters, "classes")


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, k: int | None
) -> DataFrame:
    """Return each text's ``k`` smallest shingle hashes (all of them if ``k`` is None), with a unique row id."""

    def sketch_batch(batch: pa.RecordBatch):
        words = Words(batch["text"], lower=True)
        hash_sets = similarity.hashed_sets(words)
        sketches = [hashes[:k] for hashes in hash_sets]
        yield from (batch["doc_id"], batch["version"], list(map(len, hash_sets)))
        yield np.diff(words.text_bounds) // _BYTES_PER_SLOT + 1
        yield list(map(xxhash.xxh3_128_digest, hash_sets))
        yield to_list_array(
            np.concatenate(sketches), lengths_to_offsets(list(map(len, sketches)))
        )

    schema = "doc_id long, version long, n_shingles long, seats long, content binary, sketch array<long>"
    return map_batches(texts, sketch_batch, schema, rebatch_by_bytes()).withColumn(
        "row", monotonically_increasing_id()
    )


def _assign_candidate_groups(
    sketches: DataFrame, representatives: DataFrame, min_overlap: str, stage: Stage
) -> DataFrame:
    """Assign ``representatives`` to candidate groups so that any two that reach ``min_overlap`` share a group.

    Returns one row per text and group. ``min_overlap`` is a SQL expression over the sketch size ``own``
    and ``list.shortest``. A text needs a posting list only if enough of its values are at least as
    frequent, since only then can that value be the rarest one it shares with a match. Values that occur
    once have no list, so most texts belong to no group. A group's ``hub`` is the id of the text whose
    values have the highest mean frequency.
    """
    postings = sketches.selectExpr(
        "row", "size(sketch) AS own", "explode(sketch) AS value"
    )
    posting_stats = aggregate_by(
        postings, ["value"], length="count(*)", family="min(row)", shortest="min(own)"
    )
    lists_by_text = aggregate_by(
        postings.join(stage(posting_stats.filter("length > 1")), "value"),
        ["row"],
        own="max(own)",
        frequency="sum(length) / max(own)",
        lists="collect_list(struct(length, value, family, shortest))",
    )
    prefix_filter = f"size(lists) - rarer >= {min_overlap}"
    group_expr = f"explode(array_distinct(filter(sort_array(lists), (list, rarer) -> {prefix_filter}).family)) AS family"
    members = stage(
        lists_by_text.join(representatives, "row").selectExpr(
            *_TEXT_KEYS, "seats", "frequency", group_expr
        )
    )
    hub_expr = "max_by(doc_id, struct(frequency, doc_id))"
    groups = aggregate_by(
        members, ["family"], family_seats="sum(seats)", hub=hub_expr, n="count(*)"
    )
    return stage(
        members.join(stage(groups.filter("n > 1")), "family").select(_MEMBER_COLUMNS)
    )


@dataclass(frozen=True)
class _BlockMatcher:
    """Compares candidate group members in tiles: within one block, or between two blocks (sides 0 and 1)."""

    texts: DataFrame
    similarity: SimilarityConfig
    size: int

    @property
    def is_crowd(self) -> Column:
        return col("family_seats") > self.size

    def thin_out(self, members: DataFrame, stage: Stage) -> DataFrame:
        """Regroup the members of oversized groups using their full shingle sets."""
        oversized = members.filter(self.is_crowd)
        if oversized.isEmpty():
            return members
        hash_sets = stage(
            _compute_sketches(
                self.texts.join(oversized, _TEXT_KEYS, "left_semi"),
                self.similarity,
                None,
            )
        )
        regrouped = _assign_candidate_groups(
            hash_sets,
            hash_sets,
            self.similarity.set_overlap("own", "list.shortest"),
            stage,
        )
        return members.filter(~self.is_crowd).union(
            regrouped.withColumn("family", bitwise_not("family"))
        )

    def links(self, members: DataFrame, stage: Stage) -> DataFrame:
        """Return enough edges between document ids to connect all similar members of each group."""
        compared = stage(self._compare(self._first_tiles(members)))
        if not compared.filter(self.is_crowd).filter("merged != hub").isEmpty():
            compared = compared.union(
                self._compare(
                    self._remaining_tiles(compared.filter(self.is_crowd), stage)
                )
            )
        return compared.filter("class != merged").select("class", "merged")

    def _first_tiles(self, members: DataFrame) -> DataFrame:
        """Build one tile per block, replicating each group's hub to all of its blocks."""
        own_block = self._block("family_seats")
        block_expr = f"explode(if(doc_id = hub, sequence(0, {self._n_blocks('family_seats')} - 1), array({own_block}))) AS block"
        assignments = members.selectExpr("*", block_expr)
        return derive(
            assignments,
            tile="xxhash64(family, block)",
            side="int(NULL)",
            own=f"block = {own_block}",
            merged="doc_id",
        )

    def _remaining_tiles(self, oversized: DataFrame, stage: Stage) -> DataFrame:
        """Number the blocks of texts outside the hub's cluster first, and pair each with itself and all later blocks."""
        oversized = oversized.filter("own")
        unmatched_slots = stage(
            aggregate_by(
                oversized.filter("merged != hub"), ["family"], outside="sum(seats)"
            )
        )
        matched_slots = "family_seats - outside"
        n_unmatched_blocks = self._n_blocks("outside")
        assignments = oversized.join(unmatched_slots, "family").selectExpr(
            "*",
            f"if(merged = hub, {n_unmatched_blocks} + {self._block(matched_slots)}, {self._block('outside')}) AS block",
            f"explode(sequence(0, {n_unmatched_blocks} + if(merged = hub, 0, {self._n_blocks(matched_slots)}) - 1)) AS other",
        )
        tile_expr = "xxhash64(family, least(block, other), greatest(block, other))"
        return derive(
            assignments,
            tile=tile_expr,
            side="CASE WHEN block < other THEN 0 WHEN block > other THEN 1 END",
        )

    def _n_blocks(self, slots_expr: str) -> str:
        return f"ceil(({slots_expr}) / {self.size})"

    def _block(self, slots_expr: str) -> str:
        return f"pmod(xxhash64(doc_id, version), {self._n_blocks(slots_expr)})"

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Merge clusters within each tile, returning members with the old label in ``class`` and the new in ``merged``."""
        similarity = self.similarity
        passthrough_cols = [*_MEMBER_COLUMNS, "own"]

        def compare_tiles(batch: pa.RecordBatch):
            words = Words(batch["text"], lower=True)
            sketches = [
                hashes[: similarity.k] for hashes in similarity.hashed_sets(words)
            ]
            shingle_sets = similarity.sets(words, words.window_ids(similarity.width))
            hubs, labels, tiles = (
                batch[name].to_numpy() for name in ("hub", "merged", "tile")
            )
            sides = batch["side"].fill_null(-1).to_numpy()
            tile_offsets = run_offsets(tiles)
            merged = []
            for tile in map(slice, tile_offsets[:-1], tile_offsets[1:]):
                order = (
                    sides[tile]
                    if sides[tile.start] >= 0
                    else np.arange(tile.stop - tile.start)
                )
                new_labels = similarity.merge(
                    sketches[tile],
                    shingle_sets[tile],
                    labels[tile],
                    np.less.outer(order, order),
                )
                merged.append(
                    np.where(
                        np.isin(new_labels, new_labels[labels[tile] == hubs[tile]][:1]),
                        hubs[tile],
                        new_labels,
                    )
                )
            return (
                *(batch[name] for name in passthrough_cols),
                labels,
                np.concatenate(merged),
            )

        tiled_texts = assignments.join(self.texts, _TEXT_KEYS).select(
            *passthrough_cols, "tile", "side", "merged", "text"
        )
        schema = tiled_texts.selectExpr(
            *passthrough_cols, "merged AS class", "merged"
        ).schema.toNullable()
        return map_groups(
            tiled_texts, "tile", compare_tiles, schema, limit=1 << 19, weigh="text"
        )
