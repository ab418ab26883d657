"""Find near-duplicate documents with a Jaccard similarity self-join on word n-grams.

1. Deduplicate documents with identical n-gram sets, keeping the smallest id as the representative.
2. Bucket potentially similar sets into LSH forest nodes. Nodes with the same smallest member (their *leader*)
   merge into one *cell*, so each text is shuffled to a few cells rather than to one node per tree.
3. Prune oversized cells in two lossless ways. A *loner* has too many unique n-grams to be linked to any other
   member. Members close to the same leader form a *clique*: by the triangle inequality, they are all linked.
4. Split cells into blocks of bounded size and verify one pair of blocks per task. Each document pair is
   assigned to the first cell that contains both documents, so it is counted once.
5. Return link counts and a spanning forest from each task: one row per member, regardless of the number of links.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from heftbook.llm.batches import annotate, apply_per_group
from heftbook.llm.lsh_forest import LshForest, matched_leaves, neighbourhoods
from heftbook.llm.ngram_sets import NgramSets
from heftbook.operators.components import connected_components
from heftbook.operators.joins import splittable_join
from heftbook.operators.partitioning import repartition_fully, shard_id
from heftbook.session import materialize

# A document with more n-grams than this counts as more than one document when sizing blocks.
_NGRAMS_PER_SLOT = 1_000
_DOCS_PER_STORED_PARTITION = 20_000
_ROUNDING_MARGIN = 1e-9


class JaccardJoin:
    """A self-join that links documents (`doc_id`, `text`) whose Jaccard similarity is at least `threshold`.

    Each text is lowercased, split on ASCII whitespace and converted to a set of word n-grams; a text with
    fewer than `n` words is a single n-gram. Every link is verified on the full sets of 64-bit n-gram hashes,
    and `forest` determines the recall.

    Null and empty texts have no links, and rows with a null id are dropped. Rows that share an id count as
    one document; if their texts differ, one is chosen by hash. Texts are never truncated, other columns
    are ignored, and empty input produces no links.

    `block_size`, the mean number of documents per block, bounds task memory and does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        n: int = 5,
        forest: LshForest = LshForest(),
        block_size: int = 600,
    ):
        if not 0 < threshold <= 1 or n < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and n at least 1"
            )
        self._ngrams = NgramSets(threshold, n, forest)
        self._block_size = block_size
        texts = docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._n_parts = max(
            ceil(texts.count() / _DOCS_PER_STORED_PARTITION), parallelism
        )

        sketches = annotate(
            texts,
            self._ngrams.sketch,
            "digest binary, size long, signature binary",
            "text",
        )
        sketch = F.min(F.struct("version", "digest", "size", "signature")).alias("one")
        self._docs = self._stored(
            sketches.groupBy("doc_id").agg(sketch).select("doc_id", "one.*")
        )

        representative = F.min(
            F.struct("doc_id", "version", "size", "signature")
        ).alias("first")
        sets = (
            self._docs.filter("size > 0")
            .groupBy("digest")
            .agg(representative, F.count("*").alias("n_copies"))
        )
        self._sets = self._stored(sets.select("digest", "n_copies", "first.*"))

        doc_leaders = neighbourhoods(
            forest,
            self._stored(matched_leaves(forest, self._sets, threshold)),
            threshold,
        )
        candidates = doc_leaders.join(self._sets.drop("digest", "signature"), "doc_id")
        with_text = candidates.join(texts, ["doc_id", "version"]).drop("version")
        self._candidates = self._stored(with_text.dropDuplicates(["doc_id"]))

    def membership(self) -> DataFrame:
        """Map each `doc_id` to its `representative`, the smallest id with the same n-gram set."""
        members = self._per_document(
            self._sets.select("digest", F.col("doc_id").alias("representative"))
        )
        return members.select(
            "doc_id", F.coalesce("representative", "doc_id").alias("representative")
        )

    def pairs(self) -> DataFrame:
        """Return the linked pairs of representatives (`doc_a` < `doc_b`) with their `similarity`.

        A cluster of distinct but similar texts has quadratically many pairs; `classes` avoids listing them.
        """
        tiles = self._tiles(self._members(clique_from=float("inf")))
        return apply_per_group(
            tiles, self._ngrams.list_links, "doc_a long, doc_b long, similarity double"
        )

    def classes(self, count_links: bool = True) -> DataFrame:
        """Return each `doc_id` with its `class_id`, the smallest id in its connected component, and `n_links`.

        `n_links` includes links to documents with an identical n-gram set. If `count_links` is false, the column
        is omitted and all documents linked to the same leader are treated as a clique, which prunes much more work.
        """
        threshold = self._ngrams.threshold
        members = self._members(
            clique_from=(
                (1 + threshold) / 2 + _ROUNDING_MARGIN if count_links else threshold
            )
        )
        verified = apply_per_group(
            self._tiles(members),
            self._ngrams.count_links,
            "doc_id long, root long, n_links long",
        )
        links = self._stored(verified).unionByName(_links_within_cliques(members))

        components = connected_components(
            links.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
        )
        self_links = self._sets.selectExpr(
            "doc_id", "doc_id AS root", "n_copies - 1 AS n_links", "digest"
        )
        combined = self_links.unionByName(links, allowMissingColumns=True).unionByName(
            components.selectExpr("node AS doc_id", "component AS root"),
            allowMissingColumns=True,
        )
        set_classes = combined.groupBy("doc_id").agg(
            F.max("digest").alias("digest"),
            F.min("root").alias("class_id"),
            F.sum("n_links").alias("n_links"),
        )
        count_cols = [F.zeroifnull("n_links").alias("n_links")] if count_links else []
        class_id = F.coalesce("class_id", "doc_id").alias("class_id")
        return self._per_document(set_classes.drop("doc_id")).select(
            "doc_id", class_id, *count_cols
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. It is small relative to the corpus, so coalesce to avoid a tiny file per shuffle partition."""
        return materialize(df.coalesce(self._n_parts))

    def _per_document(self, per_set: DataFrame) -> DataFrame:
        return splittable_join(
            self._docs.select("doc_id", "digest"), per_set, ["digest"], "left"
        )

    def _n_blocks(self, padded_size: Column) -> Column:
        return F.ceil(padded_size / (self._block_size * _NGRAMS_PER_SLOT))

    def _members(self, clique_from: float) -> DataFrame:
        """Return one row per candidate and cell after pruning, with the leader of its `clique`, if any."""
        members = _assign_cells(self._candidates)
        cells = members.groupBy("cell").agg(
            self._n_blocks(_total_padded_size()).alias("n_blocks")
        )
        oversized_cells = self._stored(cells.filter("n_blocks > 1"))
        if oversized_cells.isEmpty():
            return members.withColumn("clique", F.lit(None).cast("long"))

        to_prune = self._stored(splittable_join(members, oversized_cells, ["cell"]))
        flags = self._cliques(to_prune, clique_from).unionByName(
            self._loners(to_prune), allowMissingColumns=True
        )
        candidate_flags = flags.groupBy("doc_id").agg(
            F.min("clique").alias("clique"),
            F.when(F.max("is_loner"), F.collect_set("cell")).alias("left"),
        )
        flagged = self._candidates.join(candidate_flags, "doc_id", "left")
        remaining_leaders = F.coalesce(F.array_except("leaders", "left"), "leaders")
        return _assign_cells(
            self._stored(flagged.withColumn("leaders", remaining_leaders).drop("left"))
        )

    def _cliques(self, members: DataFrame, clique_from: float) -> DataFrame:
        """Compare members with their cell's leader, setting `clique` to the cell if similarity reaches `clique_from`."""
        blocks = F.when(
            F.col("doc_id") == F.col("cell"), _index_range(F.col("n_blocks"))
        )
        sharded = members.withColumn(
            "block",
            F.explode(blocks.otherwise(F.array(shard_id("doc_id", "n_blocks")))),
        )
        groups = repartition_fully(
            sharded.select("cell", "block", "doc_id", "text"), "cell", "block"
        ).groupBy("cell", "block")
        scored = apply_per_group(
            groups,
            self._ngrams.compare_with_leader,
            "doc_id long, cell long, similarity double",
        )
        return scored.withColumn(
            "clique", F.when(F.col("similarity") >= clique_from, F.col("cell"))
        )

    def _loners(self, members: DataFrame) -> DataFrame:
        """Return the `doc_id`s that cannot reach the threshold even if all their non-unique n-grams match."""
        docs = members.select("doc_id", "size", "text").dropDuplicates(["doc_id"])
        ngram_counts = (
            annotate(docs, self._ngrams.hashes, "ngrams array<long>", "text")
            .withColumn("ngram", F.explode("ngrams"))
            .groupBy("ngram")
            .agg(
                F.count("*").alias("n"),
                F.min("doc_id").alias("doc_id"),
                F.min("size").alias("size"),
            )
        )
        unique_counts = ngram_counts.filter("n = 1").groupBy("doc_id", "size").count()
        isolated_docs = unique_counts.filter(
            (F.col("size") - F.col("count")) / F.col("size") < self._ngrams.threshold
        )
        return isolated_docs.select("doc_id", F.lit(True).alias("is_loner"))

    def _tiles(self, members: DataFrame) -> GroupedData:
        """Group members by cell and block pair.

        Each cell's largest clique gets dedicated blocks, which are never compared with each other.
        """
        largest_clique = F.max(
            F.when(F.col("clique").isNotNull(), F.struct("room", "clique"))
        )
        cells = (
            members.groupBy("cell", "clique")
            .agg(_total_padded_size().alias("room"))
            .groupBy("cell")
            .agg(
                largest_clique["clique"].alias("core"),
                self._n_blocks(F.zeroifnull(largest_clique["room"])).alias("n_core"),
                self._n_blocks(
                    F.sum("room") - F.zeroifnull(largest_clique["room"])
                ).alias("n_fringe"),
            )
        )
        in_core = F.col("clique") == F.col("core")
        n_fringe = F.col("n_fringe")
        block = F.when(in_core, n_fringe + shard_id("doc_id", "n_core")).otherwise(
            shard_id("doc_id", "n_fringe")
        )
        n_paired_blocks = F.when(in_core, n_fringe).otherwise(
            n_fringe + F.col("n_core")
        )
        sharded = splittable_join(
            members, cells.filter(n_fringe > 0), ["cell"]
        ).withColumn("block", block)
        tiled = sharded.withColumn(
            "other", F.explode(_index_range(n_paired_blocks))
        ).select(
            *["cell", "doc_id", "n_copies", "earlier_cells", "clique", "text", "block"],
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        return repartition_fully(tiled, "cell", "low", "high").groupBy(
            "cell", "low", "high"
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n: int = 5
) -> DataFrame:
    """Keep all rows of the smallest `doc_id` in each `JaccardJoin` class, plus any rows with a null id."""
    classes = JaccardJoin(docs, threshold, n).classes(count_links=False)
    duplicates = materialize(classes.filter("doc_id != class_id").select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _assign_cells(candidates: DataFrame) -> DataFrame:
    members = candidates.select("*", F.posexplode("leaders").alias("n_earlier", "cell"))
    return members.withColumn(
        "earlier_cells", F.slice("leaders", 1, F.col("n_earlier"))
    ).drop("leaders", "n_earlier")


def _links_within_cliques(members: DataFrame) -> DataFrame:
    in_cliques = members.filter(
        "clique IS NOT NULL AND size(earlier_cells) = 0"
    ).select("doc_id", "clique", "n_copies")
    clique_sizes = in_cliques.groupBy("clique").agg(F.sum("n_copies").alias("n_docs"))
    with_sizes = splittable_join(in_cliques, clique_sizes, ["clique"])
    return with_sizes.selectExpr(
        "doc_id", "clique AS root", "n_docs - n_copies AS n_links"
    )


def _total_padded_size() -> Column:
    return F.sum(F.greatest("size", F.lit(_NGRAMS_PER_SLOT)))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
