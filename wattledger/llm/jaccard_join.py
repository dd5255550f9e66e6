"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Implements GroupJoin from Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (VLDB 2012).
Shingles are ordered by document frequency. Two similar sets must share one of their first few
shingles in that order, their *prefix*. Shingles unique to one document sort first and can't match,
so only their count is needed; most documents have only unique shingles in their prefix and are
pruned immediately. Among the rest, identical sets are deduplicated into one *member*, and members
with the same prefix and size form a *group*. Group pairs are filtered by prefix, size and position,
expanded into member pairs, and verified.

Shingles are represented by 64-bit hashes. Documents are only compared pairwise, so the probability
that a hash collision changes a pair's overlap doesn't grow with the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import with_column_no_pushdown
from wattledger.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges
from wattledger.llm.cluster import checkpoint_to_storage
from wattledger.llm.shards import SHARD_BYTES, DuplicateKeyLookup, Shards
from wattledger.llm.texts import TextBatch, hash_windows
from wattledger.operators.components import connected_components
from wattledger.operators.joins import broadcast_if_small, join_summary

_PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, n_shared bigint, typicality double, set_key binary, group binary, "
    "prefix array<bigint>, shared array<bigint>"
)


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words produces a single shingle of all its words. Null or blank texts have no
    shingles and never match; rows with a null id never match either. Rows that share an id are treated
    as versions of one document, which gets the links of every version. Other columns are ignored.
    Empty input produces empty results, and texts are never truncated.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold lies in (0, 1], and a shingle has at least one word."
            )
        self._docs = docs
        self._id_column = id_column
        self._text_column = text_column
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        shingler = _Shingler(shingle_words, self._threshold)
        shards = Shards(docs, id_column, text_column, shard_bytes)
        self._profiles = checkpoint_to_storage(
            shards.after_census(shingler.shingles, shingler.profiles, _PROFILE_SCHEMA)
        )
        self._linkable = self._profiles.filter(F.col("set_key").isNotNull())
        set_aggs = [
            F.first(name).alias(name)
            for name in ("size", "n_shared", "typicality", "group", "prefix")
        ]
        self._members = checkpoint_to_storage(
            self._linkable.groupBy("set_key").agg(
                F.min("doc_id").alias("member"), *set_aggs
            )
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``representative``.

        The representative is the smallest id with the same non-empty shingle set.
        """
        linkable = self._copies().select("doc_id", "size", "member")
        unlinkable = self._profiles.filter(F.col("set_key").isNull()).select(
            "doc_id", "size", "doc_id"
        )
        return linkable.union(unlinkable).toDF("doc_id", "n_shingles", "representative")

    def links(self) -> DataFrame:
        """Return all links between representatives (``left_id`` < ``right_id``), with ``n_common`` and ``n_union``."""
        members = self._members.withColumn("component", F.col("member"))
        return self._verified(self._pairs_across_components(members)).distinct()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

        To avoid an all-pairs comparison in large near-duplicate clusters, each member is first compared with
        a few likely matches. This connects almost all of them, and the full join skips already connected pairs.
        """
        duplicate_edges = self._copies().select(
            F.col("doc_id").alias("node"), F.col("member").alias("neighbour")
        )
        roots = connected_components(
            duplicate_edges.union(
                self._verified(self._likely_pairs()).select("left_id", "right_id")
            )
        )
        members = _with_root(self._members, "member", roots, "component")
        new_edges = checkpoint_to_storage(
            self._verified(self._pairs_across_components(members)).select(
                "left_id", "right_id"
            )
        )
        if not new_edges.isEmpty():
            roots = connected_components(
                roots.union(new_edges).toDF("node", "neighbour")
            )
        shingle_counts = self._profiles.select(
            "doc_id", F.col("size").alias("n_shingles")
        )
        return _with_root(shingle_counts, "doc_id", roots, "component_id")

    def deduplicated(self) -> DataFrame:
        """Return one input row per component, choosing the smallest id and then the text that sorts first.

        All rows with a null id are kept.
        """
        root_ids = (
            self.components()
            .filter(F.col("doc_id") == F.col("component_id"))
            .select(F.col("doc_id").alias("id"))
        )
        doc_id = self._docs[self._id_column]
        keyed_docs = self._docs.select(
            doc_id.cast("bigint").alias("id"), F.struct("*").alias("row")
        )
        version = F.row_number().over(
            Window.partitionBy("id").orderBy(F.col("row")[self._text_column])
        )
        deduped = (
            keyed_docs.join(root_ids, "id", "left_semi")
            .withColumn("version", version)
            .filter(F.col("version") == 1)
        )
        return deduped.select("row.*").union(self._docs.filter(doc_id.isNull()))

    def _copies(self) -> DataFrame:
        members = self._members.select("set_key", "member")
        return self._linkable.select("doc_id", "size", "set_key").join(
            members, "set_key"
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each member with the pivot leaders of the shingles in its group's prefix."""
        postings = _with_pivot(
            _build_prefix_postings(
                self._members.withColumn("component", F.col("member"))
            )
        )
        can_link = self._reaches(
            F.least("room", "pivot.room"), F.col("size"), F.col("pivot.size")
        )
        candidates = (
            postings.filter(can_link).select("group", "pivot.leader").distinct()
        )
        return candidates.join(self._members, "group").select("leader", "member")

    def _pairs_across_components(self, members: DataFrame) -> DataFrame:
        """Return all pairs of members in different components whose groups pass the filters.

        For each shingle, ``insider`` flags the groups in the same component as the pivot. The flag is part
        of the join key, so these groups are never joined to each other, however many there are. The smaller
        group of each pair is the indexed side, which only needs a shorter prefix.
        """
        in_pivot_component = F.coalesce(
            F.col("component") == F.col("pivot.component"), F.lit(False)
        )
        postings = _with_pivot(_build_prefix_postings(members)).select(
            "shingle",
            in_pivot_component.alias("insider"),
            F.struct("group", "size", "room", "component").alias("large"),
        )
        join_flags = F.when(F.col("insider"), F.array(F.lit(False))).otherwise(
            F.array(F.lit(False), F.lit(True))
        )
        small, large = F.col("small"), F.col("large")
        indexed = postings.filter(
            self._reaches(large["room"], large["size"], large["size"])
        ).select(
            "shingle", F.explode(join_flags).alias("insider"), large.alias("small")
        )
        is_ordered = (small["size"] < large["size"]) | (
            small["size"] == large["size"]
        ) & (small.group <= large.group)
        group_pairs = (
            indexed.join(postings, ["shingle", "insider"])
            .filter(
                is_ordered
                & self._reaches(
                    F.least(small.room, large.room), small["size"], large["size"]
                )
            )
            .filter(F.coalesce(small.component != large.component, F.lit(True)))
            .select(small.group.alias("left_group"), large.group.alias("right_group"))
            .distinct()
        )
        for side in ("left", "right"):
            side_members = members.select("group", "member", "component").toDF(
                f"{side}_group", side, f"{side}_component"
            )
            group_pairs = group_pairs.join(side_members, f"{side}_group")
        return group_pairs.filter(
            F.col("left_component") != F.col("right_component")
        ).select("left", "right")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, fetching shingle sets only for their members."""
        pairs = pairs.toDF("one", "other").filter(F.col("one") != F.col("other"))
        ordered_pairs = pairs.select(
            F.least("one", "other"), F.greatest("one", "other")
        ).toDF("left_id", "right_id")
        pairs = checkpoint_to_storage(ordered_pairs.distinct())
        candidate_ids = pairs.select(
            F.explode(F.array("left_id", "right_id")).alias("doc_id")
        ).distinct()
        shingle_sets = self._linkable.select("doc_id", "size", "shared").join(
            broadcast_if_small(candidate_ids), "doc_id", "semi"
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                shingle_sets.toDF(f"{side}_id", f"{side}_size", f"{side}_set"),
                f"{side}_id",
            )
        n_common = F.col("n_common")
        sizes = (F.col("left_size"), F.col("right_size"))
        return (
            with_column_no_pushdown(
                pairs,
                "n_common",
                F.size(F.array_intersect("left_set", "right_set")).cast("bigint"),
            )
            .filter(self._reaches(n_common, *sizes))
            .select(
                "left_id",
                "right_id",
                n_common,
                (sizes[0] + sizes[1] - n_common).alias("n_union"),
            )
        )

    def _reaches(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the threshold, using integer arithmetic."""
        union_size = size + other_size - overlap
        return (
            overlap.cast("bigint") * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )


@dataclass(frozen=True)
class _Shingler:
    n_words: int
    threshold: Fraction

    def shingles(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = self._sets(shard)
        return hashes, np.ones(len(hashes), np.uint16)

    def profiles(
        self, shard: pa.Table, duplicate_lookup: DuplicateKeyLookup
    ) -> pa.Table:
        """Compute each row's set size, plus its keys, prefix and shared shingles if it shares enough to match."""
        hashes, offsets = self._sets(shard)
        frequencies = duplicate_lookup.tally(hashes).counts
        sizes = np.diff(offsets)
        n_shared = np.diff(lengths_to_offsets(frequencies > 0)[offsets])
        min_overlaps = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        can_link = (
            (sizes > 0)
            & (n_shared >= min_overlaps)
            & shard["doc_id"].is_valid().to_numpy()
        )
        is_shared = (frequencies > 0) & np.repeat(can_link, sizes)
        shared = hashes[is_shared]
        frequencies = frequencies[is_shared]
        shared_offsets = lengths_to_offsets(n_shared * can_link)
        prefix_offsets = lengths_to_offsets((n_shared - min_overlaps + 1) * can_link)

        prefixes = np.empty(prefix_offsets[-1], np.uint64)
        set_keys = [None] * len(sizes)
        group_keys = [None] * len(sizes)
        typicality = np.zeros(len(sizes))
        for row in np.flatnonzero(can_link).tolist():
            row_slice = slice(*shared_offsets[row : row + 2])
            prefix = prefixes[slice(*prefix_offsets[row : row + 2])]
            prefix[:] = shared[row_slice][
                np.argsort(frequencies[row_slice], kind="stable")[: len(prefix)]
            ]
            set_keys[row] = xxhash.xxh3_128_digest(
                hashes[offsets[row] : offsets[row + 1]]
            )
            group_keys[row] = xxhash.xxh3_128_digest(prefix, seed=int(sizes[row]))
            typicality[row] = np.log(frequencies[row_slice]).sum() / sizes[row]
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "size": sizes,
                "n_shared": n_shared,
                "typicality": typicality,
                "set_key": pa.array(set_keys, pa.binary()),
                "group": pa.array(group_keys, pa.binary()),
                "prefix": pa.ListArray.from_arrays(
                    prefix_offsets, prefixes.view(np.int64)
                ),
                "shared": pa.ListArray.from_arrays(
                    shared_offsets, shared.view(np.int64)
                ),
            }
        )

    def _sets(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        texts = TextBatch(pc.ascii_lower(shard["text"]))
        word_counts = np.diff(texts.words.offsets)
        # Zero-pad short texts to the length of one shingle.
        padded_offsets = lengths_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts, self.n_words), 0)
        )
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = (
            texts.word_hashes()
        )
        hashes = hash_windows(word_hashes, range(self.n_words))
        shingle_sets = []
        for start, end in pairwise(padded_offsets.tolist()):
            doc_hashes = np.sort(hashes[start : max(end - self.n_words + 1, start)])
            shingle_sets.append(doc_hashes[run_start_mask(doc_hashes)])
        return np.concatenate(shingle_sets), lengths_to_offsets(
            [len(shingle_set) for shingle_set in shingle_sets]
        )


def _build_prefix_postings(members: DataFrame) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle.

    ``room`` is an upper bound on the group's overlap with another set when this is their first common
    shingle. ``leader`` is the member with the highest ``typicality``, and ``component`` is null unless
    all of the group's members are in the same component.
    """
    groups = members.groupBy("group", "size").agg(
        F.max_by("member", F.struct("typicality", "member")).alias("leader"),
        F.max("typicality").alias("typicality"),
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "component"
        ),
        F.first("n_shared").alias("n_shared"),
        F.first("prefix").alias("prefix"),
    )
    postings = groups.select("*", F.posexplode("prefix").alias("position", "shingle"))
    max_overlap = (F.col("n_shared") - F.col("position")).alias("room")
    return postings.select(
        "shingle", "group", "size", "leader", "typicality", "component", max_overlap
    )


def _with_pivot(postings: DataFrame) -> DataFrame:
    """Add each shingle's ``pivot``: the group with the most frequent shingles, and so the most likely match.

    The ranking depends only on the group, so a near-duplicate cluster gets the same pivot for almost every shingle.
    """
    sort_key = F.struct(
        (-F.col("typicality")).alias("oddness"), "leader", "size", "room", "component"
    )
    return join_summary(
        postings,
        postings.groupBy("shingle").agg(F.min(sort_key).alias("pivot")),
        ["shingle"],
    )


def _with_root(
    df: DataFrame, node_column: str, roots: DataFrame, root_column: str
) -> DataFrame:
    return df.join(
        roots.toDF(node_column, root_column), node_column, "left"
    ).withColumn(root_column, F.coalesce(root_column, node_column))
