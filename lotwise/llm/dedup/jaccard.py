"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    count,
    greatest,
    least,
    max_by,
    min_by,
    posexplode,
    shiftleft,
    when,
)

from lotwise.llm.dedup.components import connected_components, relabel
from lotwise.llm.dedup.prefixes import CombinationPrefixes
from lotwise.llm.dedup.shingles import build_shingle_sets
from lotwise.llm.dedup.verification import verify_candidate_pairs
from lotwise.llm.support.tables import (
    Materializer,
    deduplicate_by_key,
    settle,
    workspace,
)


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive words, split on ASCII whitespace with A-Z lowercased;
    shingles are compared by 64-bit hash. A shorter text forms a single shingle. Null or blank text
    has no shingles and never matches. Candidates come from :mod:`lotwise.llm.dedup.prefixes`
    signatures, which have no false negatives for any ``class_limits``. Shingles with a document
    frequency above the first limit are indexed in pairs, and above the second in triples.

    Only ``doc_id`` and ``text`` are read. Rows with a null id are dropped, and duplicate ids keep
    the text that sorts last. Task memory is proportional to the longest text. Empty input gives
    empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        class_limits: tuple[int, ...] = (64, 16_384),
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        prefixes = CombinationPrefixes(self._threshold, tuple(sorted(class_limits)))
        self._sets = build_shingle_sets(documents, width, prefixes)
        row_number = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
        candidate_sets = self._sets.where("digest IS NOT NULL").drop("tokens")
        self._representatives = settle(
            candidate_sets.withColumn("copy", row_number).where("copy = 1").drop("copy")
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` (smallest id with equal shingles)."""
        sets = self._sets.select("doc_id", "n_shingles", "digest")
        class_ids = self._representatives.select(
            "digest", col("doc_id").alias("class_id")
        )
        singletons = sets.where("digest IS NULL").withColumn("class_id", col("doc_id"))
        return singletons.unionByName(sets.join(class_ids, "digest")).drop("digest")

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all matching :meth:`classes`.

        Output is quadratic in cluster size. :meth:`components` avoids computing every pair.
        """
        nodes = self._representatives.withColumn("component", col("doc_id"))
        with workspace(nodes.sparkSession) as materialize_temp:
            postings = _get_cross_component_postings(nodes, materialize_temp)
            links = verify_candidate_pairs(
                postings, self._sets, self._threshold, False, materialize_temp
            )
            id_columns = least("a", "b").alias("left_id"), greatest("a", "b").alias(
                "right_id"
            )
            return settle(links.select(*id_columns, "similarity").distinct())

    def components(self) -> DataFrame:
        """Return :meth:`classes` with ``component_id``, the smallest id in the connected component.

        Candidates are first verified against one hub per signature, which connects a cluster of
        near-duplicates in linear time. Only cross-component candidates then need verifying.
        """
        nodes = self._representatives.withColumn("component", col("doc_id"))
        with workspace(nodes.sparkSession) as materialize_temp:
            labels = connected_components(
                self._hub_links(materialize_temp), materialize_temp
            )
            postings = _get_cross_component_postings(
                relabel(nodes, "component", labels), materialize_temp
            )
            if not postings.isEmpty():
                links = verify_candidate_pairs(
                    postings, self._sets, self._threshold, True, materialize_temp
                )
                links = links.select("a", "b").union(labels)
                labels = connected_components(links, materialize_temp)
            classes = self.classes().withColumn("component_id", col("class_id"))
            return settle(relabel(classes, "component_id", labels))

    def _hub_links(self, materialize: Materializer) -> DataFrame:
        """Return verified matches between documents and the hubs of their signatures.

        The hub is the most typical document: the one with the lowest fraction of unique shingles.
        """
        postings = _build_postings(self._representatives)
        unique_permille = (1000 * (1 - col("n_shared") / col("n_shingles"))).cast(
            "long"
        )
        rank = shiftleft(unique_permille, 32) + F.hash("doc_id")
        hub = min_by("doc_id", when(col("indexed"), rank)).alias("b")
        buckets = postings.groupBy("signature").agg(hub, count("*").alias("n"))
        hubs = materialize(buckets.where("n > 1 AND b IS NOT NULL").drop("n"))
        candidates = postings.join(hubs, "signature").selectExpr("doc_id AS a", "b")

        sets = self._sets.where("digest IS NOT NULL").select(
            "doc_id", "n_shingles", "tokens"
        )
        pairs_with_tokens = (
            candidates.where("a != b")
            .distinct()
            .join(sets.toDF("a", "size_a", "tokens_a"), "a")
            .join(sets.toDF("b", "size_b", "tokens_b"), "b")
        )
        overlap = array_size(array_intersect("tokens_a", "tokens_b")).cast("long")
        numerator, denominator = self._threshold.as_integer_ratio()
        return pairs_with_tokens.where(
            overlap * (denominator + numerator)
            >= (col("size_a") + col("size_b")) * numerator
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return the document with the smallest id in each :class:`JaccardJoin` component, as is."""
    components = JaccardJoin(documents, threshold, width).components()
    duplicate_ids = components.where("component_id != doc_id").select("doc_id")
    documents = deduplicate_by_key(documents)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    exploded = sets.select("*", posexplode("signatures").alias("place", "signature"))
    return exploded.withColumn("indexed", col("place") < col("n_indexed"))


def _get_cross_component_postings(
    sets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return postings for indexed signatures that occur in more than one component."""
    postings = _build_postings(sets).select(
        "signature", "indexed", "doc_id", "n_shared", "component"
    )
    component_stats = postings.groupBy("signature", "component").agg(
        count("*").alias("n"),
        F.max("indexed").alias("indexed"),
        F.min("doc_id").alias("hub"),
    )
    buckets = component_stats.groupBy("signature").agg(
        (F.max("indexed") & (count("*") > 1)).alias("is_open"),
        max_by("component", "n").alias("major"),
        F.min("hub").alias("hub"),
    )
    return materialize(
        postings.join(
            materialize(buckets.where("is_open").drop("is_open")), "signature"
        )
    )
