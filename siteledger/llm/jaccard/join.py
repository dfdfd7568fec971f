"""The Jaccard similarity join pipeline, and near-duplicate removal built on it."""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.frames import (
    broadcast_if_small,
    materialize_and_count,
    join_on_expression,
    prepare_join_table,
    apply_text_udf,
    temp_column_name,
)
from siteledger.llm.jaccard import verification
from siteledger.llm.jaccard.screening import count_unique_shingles
from siteledger.llm.jaccard.shingles import shingle_set, size_and_digest
from siteledger.llm.jaccard.signatures import build_prefix_signatures
from siteledger.operators.graphs import connected_components
from siteledger.operators.relational import lookup
from siteledger.sources.scratch import materialize
from siteledger.sources.tables import observe_metrics

_ID_BYTES = 16


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Similarity is exact over 64-bit shingle hashes, and texts are never truncated. A text with fewer
    than ``width`` words is a single shingle; a null or blank text has none and never matches. Rows
    are deduplicated on the integer ``doc_id``, keeping the lexicographically greatest text. Rows
    with a null id never match. Other columns are ignored, and empty input gives empty results.

    Each task compares about 2 * ``block_size`` sets at a time, or fewer if the sets are large.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_size: int = 512,
    ) -> None:
        if width < 1 or block_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and block_size must be positive, and threshold in (0, 1]"
            )
        self.docs = docs
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.block_size = block_size

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id``, the lowest id with the same set."""
        return self._with_class(
            self._representatives.selectExpr("digest", "id AS class_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar class pairs: ``class_id``, a higher ``other_id``, and ``similarity``.

        Output is quadratic in the size of a near-duplicate cluster. ``components`` avoids this.
        """
        members, _ = self._candidates
        large_groups = members.filter("n_blocks > 1").withColumn(
            "settled", F.lit(False)
        )
        tiled = verification.assign_intra_block_tiles(
            members.filter("n_blocks = 1")
        ).unionByName(
            verification.assign_cross_block_tiles(large_groups, self.block_size)
        )
        edges = verification.find_all_edges(tiled, self._contenders, self.threshold)
        return edges.selectExpr(
            "low AS class_id", "high AS other_id", "similarity"
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``classes`` plus ``component_id``, the lowest id in each connected component."""
        labelled = self._representatives.join(self._lowest_linked(), "id", "left")
        return self._with_class(
            labelled.selectExpr(
                "digest", "coalesce(low, id) AS component_id", "id AS class_id"
            )
        )

    @cached_property
    def documents(self) -> DataFrame:
        """The input deduplicated by id. Only rows with duplicate ids are shuffled."""
        id_counts = self.docs.groupBy(F.col("doc_id").alias("key")).count()
        duplicate_ids, n_duplicate_ids = materialize_and_count(
            id_counts.filter("count > 1 AND key IS NOT NULL").select("key")
        )
        if not n_duplicate_ids:
            return self.docs
        duplicate_ids = broadcast_if_small(duplicate_ids, n_duplicate_ids * _ID_BYTES)
        row_col = temp_column_name()
        deduplicated = (
            join_on_expression(self.docs, F.col("doc_id"), duplicate_ids, "left_semi")
            .groupBy("doc_id")
            .agg(F.max_by(F.struct("*"), F.struct("text")).alias(row_col))
        )
        non_duplicates = join_on_expression(
            self.docs, F.col("doc_id"), duplicate_ids, "left_anti"
        )
        return non_duplicates.union(deduplicated.select(f"{row_col}.*"))

    @cached_property
    def _texts(self) -> DataFrame:
        return self.documents.select(F.col("doc_id").cast("bigint").alias("id"), "text")

    @cached_property
    def _profiles(self) -> DataFrame:
        summarise = partial(size_and_digest, width=self.width)
        summary = apply_text_udf(
            self._texts, summarise, "struct<size: bigint, digest: binary>"
        )
        return materialize(
            self._texts.select("id", summary.alias("set")).select("id", "set.*")
        )

    @cached_property
    def _representatives(self) -> DataFrame:
        eligible = self._profiles.filter("size > 0 AND id IS NOT NULL")
        return materialize(
            eligible.groupBy("digest", "size").agg(F.min("id").alias("id"))
        )

    def _with_class(self, labels: DataFrame) -> DataFrame:
        """Join class labels onto documents. A document with no class falls back to its own id."""
        doc_id = F.col("id")
        label_cols = [name for name in labels.columns if name != "digest"]
        return lookup(self._profiles, labels, "digest", how="left").select(
            doc_id.alias("doc_id"),
            F.col("size").alias("n_shingles"),
            *(
                F.when(doc_id.isNotNull(), F.coalesce(name, doc_id)).alias(name)
                for name in label_cols
            ),
        )

    @cached_property
    def _contenders(self) -> DataFrame:
        """Shingle sets of representatives with enough shared shingles to reach the threshold."""
        total_shingles = self._profiles.agg(F.sum("size")).first()[0] or 0
        unique_counts = count_unique_shingles(
            self._texts.dropna(subset="id"), self.width, total_shingles
        )
        n_shared = F.col("size") - F.zeroifnull("n_unique")
        eligible = self._representatives.join(unique_counts, "id", "left").filter(
            n_shared * self.threshold.denominator
            >= F.col("size") * self.threshold.numerator
        )
        texts = self._texts.join(
            prepare_join_table(eligible.select("id", "size"), 2 * _ID_BYTES), "id"
        )
        shingles = apply_text_udf(
            texts, partial(shingle_set, width=self.width), "array<bigint>"
        )
        return materialize(texts.select("id", "size", shingles.alias("shingles")))

    @cached_property
    def _candidates(self) -> tuple[DataFrame, bool]:
        """Candidate group memberships, and whether any group spans multiple blocks.

        Any two sets that share a signature also share a group. Each signature's leader is the
        lowest id in its posting list, and lists with the same leader are merged. Two
        near-duplicates therefore form a single group even though they share many signatures.
        """
        signatures = materialize(
            build_prefix_signatures(self._contenders, self.threshold)
        )
        postings = signatures.select(
            "id", "size", F.explode("signatures").alias("signature")
        )
        leaders = (
            postings.groupBy("signature")
            .agg(F.min("id").alias("leader"), F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        members = (
            lookup(postings, leaders, "signature")
            .select("leader", "id", "size")
            .distinct()
        )
        members = materialize(members)
        block_counts = members.groupBy("leader").agg(
            verification.required_block_count(self.block_size).alias("n_blocks")
        )
        observed, metrics = observe_metrics(
            lookup(members, block_counts, "leader"), most=F.max("n_blocks")
        )
        return materialize(observed), (metrics.get["most"] or 0) > 1

    def _lowest_linked(self) -> DataFrame:
        """Map each non-root representative (``id``) to the lowest id in its component (``low``).

        Intra-block comparison takes linear time and connects most of a large near-duplicate group.
        The cross-block pass then skips pairs within the group's largest component, and compares
        the remaining members against the whole group.
        """
        members, has_large_groups = self._candidates
        forest = connected_components(
            self._span(verification.assign_intra_block_tiles(members))
        )
        if has_large_groups:
            large_groups = members.filter("n_blocks > 1")
            large_groups = lookup(
                large_groups, forest.toDF("id", "low"), "id", how="left"
            )
            large_groups = materialize(
                large_groups.withColumn("low", F.coalesce("low", "id"))
            )
            largest_components = (
                large_groups.groupBy("leader", "low")
                .count()
                .groupBy("leader")
                .agg(F.max(F.struct("count", "low"))["low"].alias("main"))
            )
            flagged = lookup(large_groups, largest_components, "leader").withColumn(
                "settled", F.expr("low = main")
            )
            cross_block_edges = self._span(
                verification.assign_cross_block_tiles(flagged, self.block_size)
            )
            forest = connected_components(forest.unionByName(cross_block_edges))
        return forest.toDF("id", "low")

    def _span(self, tiled: DataFrame) -> DataFrame:
        return verification.find_spanning_edges(tiled, self._contenders, self.threshold)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each ``JaccardJoin`` connected component.

    All columns are preserved. Rows with no words or a null id never match, so they are kept.
    """
    join = JaccardJoin(docs, width, threshold)
    duplicate_ids = (
        join.components()
        .filter("doc_id > component_id")
        .select(F.col("doc_id").alias("key"))
    )
    return join_on_expression(
        join.documents,
        F.col("doc_id"),
        prepare_join_table(duplicate_ids, _ID_BYTES),
        "left_anti",
    )
