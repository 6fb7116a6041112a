"""Merkle manifests: a single root digest for a dataset, with a compact inclusion proof for each row.

Each row is a leaf. The leaves of each group, sorted by id, form a tree, and the group roots (subroots) form a
top-level tree whose root identifies the dataset. Digests are lowercase hexadecimal SHA-256 hashes, and a parent is
the hash of its children's concatenated digests.

Only every ``stride``-th level of a tree is stored. A stored node and its descendants on the next stored level form an
aligned subtree of bounded size. To generate proofs, a task recomputes the subtree's intermediate levels, emits the
requested siblings, and discards the rest. No task has to hold a whole group, and everything runs in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.filesystem import HadoopPath
from meterworks.operators.ordering import with_positions_distributed
from meterworks.operators.skew import skew_join
from meterworks.session import briefly_checkpointed, checkpointed, create_scratch_folder

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One step per level, from leaf to root, holding the left and right siblings of the node on the path.
PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"

_SUBTREE_KEY = ["tree", "subtree"]


def hash_digests(digests: Column) -> Column:
    """Concatenate an array of digests and return its SHA-256 hash."""
    return F.sha2(F.array_join(digests, ""), 256)


def hash_leaf(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row. Each field is serialized as ``<UTF-8 byte length>:<string value>``, or as ``-`` if null."""
    values = [F.col(name).cast("string") for name in fields]
    serialized = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*serialized), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from only a leaf and its ``PROOF_SCHEMA`` proof. Return null if either is null."""

    def hash_parent(node: Column, step: Column) -> Column:
        return hash_digests(F.concat(step["left"], F.array(node), step["right"]))

    return F.when(leaf.isNotNull(), F.aggregate(proof, leaf, hash_parent))


def get_proof_siblings(proof: Column) -> Column:
    """Return all sibling digests in a ``PROOF_SCHEMA`` proof, level by level and from left to right."""
    return F.flatten(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    )


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class _Forest:
    """Merkle trees with levels stored in ``folder`` as rows of ``tree``, ``position``, ``width`` and ``node``.

    ``width`` is the tree's node count on that level. At level ``height``, every tree has a single node.
    """

    spark: SparkSession
    folder: str
    fan_out: int
    stride: int
    height: int = 0

    def grown_from(self, nodes: DataFrame, order_by: Sequence[str]) -> _Forest:
        """Write the leaves ``nodes(tree, node, ...)`` and the stored levels above. ``order_by`` must have no ties."""
        positioned = with_positions_distributed(nodes, ["tree"], order_by, F.lit(1))
        positioned.withColumnsRenamed(
            {"n_before": "position", "n_total": "width"}
        ).write.parquet(self._path(0))
        max_width = self.level(0).agg(F.max("width")).first()[0] or 0
        height = 0
        while max_width > self.fan_out**height:
            subtree_roots = self._regenerated(
                self._in_subtrees(self.level(height))
            ).select(
                "tree",
                F.col("subtree").alias("position"),
                (_div(F.col("width") - 1, self._span) + 1).alias("width"),
                F.col(f"level_{self.stride}")[0].alias("node"),
            )
            height += self.stride
            subtree_roots.write.parquet(self._path(height))
        return replace(self, height=height)

    def level(self, height: int) -> DataFrame:
        return self.spark.read.parquet(self._path(height))

    def tops(self) -> DataFrame:
        return self.level(self.height).select("tree", "node")

    def with_proofs(
        self, targets: DataFrame, root_proofs: DataFrame, height: int = 0
    ) -> DataFrame:
        """Add ``proof`` to ``targets(tree, position, ...)``, which must identify distinct nodes on one stored level.

        ``root_proofs(tree, proof, ...)`` holds the proof steps above each tree's root. Its other columns are added too.
        """
        if height == self.height:
            return targets.join(root_proofs, "tree")
        requests = (
            self._in_subtrees(targets)
            .groupBy(_SUBTREE_KEY)
            .agg(F.collect_list(F.struct(*targets.columns)).alias("rows"))
        )
        upper_proofs = self.with_proofs(
            requests.select("tree", F.col("subtree").alias("position")),
            root_proofs,
            height + self.stride,
        )
        upper_proofs = upper_proofs.withColumnRenamed("position", "subtree")
        stored_nodes = self._in_subtrees(self.level(height)).join(
            requests.select(_SUBTREE_KEY), _SUBTREE_KEY, "left_semi"
        )
        subtrees = (
            self._regenerated(stored_nodes)
            .join(requests.hint("merge"), _SUBTREE_KEY)
            .join(upper_proofs.hint("merge"), _SUBTREE_KEY)
        )

        # Proofs are much larger than their inputs, so build them only after the last shuffle.
        rows_with_steps = F.transform(
            "rows", lambda row: row.withField("steps", self._steps(row["position"]))
        )
        exploded = subtrees.select(
            F.inline(rows_with_steps),
            *(name for name in root_proofs.columns if name != "tree"),
        )
        return exploded.withColumn("proof", F.concat("steps", "proof")).drop("steps")

    @property
    def _span(self) -> int:
        return self.fan_out**self.stride

    def _path(self, height: int) -> str:
        return f"{self.folder}/level-{height}"

    def _in_subtrees(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("subtree", _div(F.col("position"), self._span))

    def _has_several(self, level: int) -> Column:
        """Return whether the tree has more than one node ``level`` levels above the stored level."""
        return F.col("width") > self.fan_out**level

    def _regenerated(self, stored_nodes: DataFrame) -> DataFrame:
        """Recompute each aligned subtree as one row, with its nodes in ``level_0`` (stored) to ``level_<stride>``."""
        sorted_nodes = F.array_sort(F.collect_list(F.struct("position", "node")))[
            "node"
        ]
        subtrees = stored_nodes.groupBy(_SUBTREE_KEY).agg(
            F.max("width").alias("width"), sorted_nodes.alias("level_0")
        )
        for level in range(self.stride):
            children = F.col(f"level_{level}")
            parents = F.when(
                self._has_several(level), self._parents(children)
            ).otherwise(children)
            subtrees = subtrees.withColumn(f"level_{level + 1}", parents)
        return subtrees

    def _parents(self, nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(self.fan_out))
        return F.transform(
            starts, lambda start: hash_digests(F.slice(nodes, start, self.fan_out))
        )

    def _steps(self, position: Column) -> Column:
        """Return a stored node's proof steps within its recomputed subtree."""
        steps = []
        for level in range(self.stride):
            nodes = F.col(f"level_{level}")
            index = _div(position % self._span, self.fan_out**level).cast("int")
            n_left = index % self.fan_out
            left = F.slice(nodes, index - n_left + 1, n_left).alias("left")
            right = F.slice(nodes, index + 2, self.fan_out - 1 - n_left).alias("right")
            steps.append(F.when(self._has_several(level), F.struct(left, right)))
        return F.array_compact(F.array(*steps))


class Manifest:
    """A manifest written to a folder by ``build``. It stores ids, group names and digests, but no document text."""

    def __init__(self, spark: SparkSession, folder: str):
        settings = json.loads(HadoopPath(spark, f"{folder}/settings.json").read_text())
        self._fields = settings["fields"]
        tree_params = (settings["fan_out"], settings["stride"])
        self._rows = _Forest(
            spark, f"{folder}/rows", *tree_params, settings["rows_height"]
        )
        self._groups = _Forest(
            spark, f"{folder}/groups", *tree_params, settings["groups_height"]
        )

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        fields: Sequence[str] = LEAF_FIELDS,
        group_col: str = "lang",
        fan_out: int = 8,
        stride: int = 3,
    ) -> Manifest:
        """Write a manifest of the documents' ``fields`` to a new ``folder``, by default under the shared folder.

        Every ``fan_out`` consecutive nodes (possibly fewer at the end of a level) are hashed into a parent until one
        node remains, so a single leaf is its own subroot. Groups are sorted bytewise by the string value of
        ``group_col``. ``stride`` does not affect digests: it trades storage against the ``fan_out ** stride`` nodes
        that a task recomputes at a time.

        Null groups and null ids sort first, and rows with the same id are sorted by leaf digest. Each duplicate row
        gets its own leaf. Null and empty fields hash differently, and text is never truncated. An empty table has no
        root. Other columns are ignored.
        """
        if fan_out < 2 or stride < 1 or "doc_id" not in fields:
            raise ValueError(
                "fan_out must be at least 2, stride at least 1, and doc_id among the fields"
            )
        spark = documents.sparkSession
        folder = folder or str(create_scratch_folder(spark))
        tree = F.coalesce(
            F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit("")
        ).alias("tree")
        # A unique tiebreaker lets the sort spread heavily duplicated rows across many tasks.
        row_id = F.monotonically_increasing_id().alias("serial")
        with briefly_checkpointed(
            documents.select(tree, "doc_id", hash_leaf(fields).alias("node"), row_id)
        ) as leaves:
            row_forest = _Forest(spark, f"{folder}/rows", fan_out, stride).grown_from(
                leaves, ["doc_id", "node", "serial"]
            )
        subroots = row_forest.tops().select(
            F.lit("").alias("tree"), F.col("tree").alias("group"), "node"
        )
        group_forest = _Forest(spark, f"{folder}/groups", fan_out, stride).grown_from(
            subroots, ["group"]
        )
        tree_params = {
            "fan_out": fan_out,
            "stride": stride,
            "rows_height": row_forest.height,
            "groups_height": group_forest.height,
        }
        HadoopPath(spark, f"{folder}/settings.json").write_text(
            json.dumps({"fields": list(fields), **tree_params})
        )
        return cls(spark, folder)

    def root(self) -> str | None:
        """Return the root digest to publish with the dataset."""
        root_row = self._groups.tops().first()
        return root_row and root_row["node"]

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

        If given, ``doc_ids(doc_id)`` filters the leaves, and only the subtrees on their paths are recomputed. Ids that
        are not in the manifest produce no rows.
        """
        leaves = self._leaves()
        if doc_ids is not None:
            leaves = checkpointed(
                skew_join(
                    leaves, doc_ids.select("doc_id").distinct(), ["doc_id"], "left_semi"
                )
            )
        return self._with_proofs(leaves)

    def differences(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``n_listed`` and ``n_found`` for rows whose count differs from the manifest.

        An empty result means ``documents`` matches the dataset, ignoring row order. A modified row appears as one
        missing and one added leaf. Only digests are shuffled, once, after partial aggregation of duplicates. Edge
        cases such as nulls and duplicates are handled as in ``build``.
        """
        expected = self._leaves().select(
            "doc_id", "leaf", F.lit(True).alias("is_listed")
        )
        combined = expected.union(
            documents.select("doc_id", hash_leaf(self._fields), F.lit(False))
        )
        counts = [
            F.count_if("is_listed").alias("n_listed"),
            F.count_if(~F.col("is_listed")).alias("n_found"),
        ]
        return (
            combined.groupBy("doc_id", "leaf")
            .agg(*counts)
            .filter(F.col("n_listed") != F.col("n_found"))
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning ``proofs`` plus ``folded_root``, ``miscounted`` and ``verified``.

        ``folded_root`` is the root computed from the copy's row and the original siblings, or null if the row is
        missing. ``miscounted`` flags a row that is present and unchanged but has the wrong count, for example after a
        duplicate write. A row is ``verified`` if its computed root matches and it is not miscounted.

        An id that is not in the manifest, or that has extra rows alongside all its expected rows, produces one
        unverified row with a null leaf. If an id has several modified rows, the smallest leaf digest is used;
        ``differences`` returns them all.
        """
        mismatches = checkpointed(self.differences(documents))
        is_listed = F.col("n_listed") > 0
        unexpected = checkpointed(
            mismatches.filter(~is_listed)
            .groupBy("doc_id")
            .agg(F.min("leaf").alias("changed"))
        )
        leaves = self._leaves()
        reconciled = skew_join(
            leaves,
            mismatches.filter(is_listed).select("leaf", "n_found"),
            ["leaf"],
            "left",
        )
        reconciled = skew_join(reconciled, unexpected, ["doc_id"], "left").select(
            *leaves.columns,
            F.when(F.col("n_found") == 0, F.col("changed"))
            .otherwise(F.col("leaf"))
            .alias("claimed"),
            (F.col("n_found") > 0).alias("miscounted"),
        )
        reconciled = checkpointed(reconciled)

        with_roots = self._with_proofs(reconciled).withColumn(
            "folded_root", compute_root_from_proof(F.col("claimed"), F.col("proof"))
        )
        modified_ids = (
            reconciled.filter(F.col("claimed") != F.col("leaf"))
            .select("doc_id")
            .distinct()
        )
        added_ids = skew_join(
            unexpected.select("doc_id"), modified_ids, ["doc_id"], "left_anti"
        )
        results = (
            with_roots.drop("claimed")
            .unionByName(added_ids, allowMissingColumns=True)
            .fillna(False, ["miscounted"])
        )
        root_matches = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        return results.withColumn("verified", root_matches & ~F.col("miscounted"))

    def _leaves(self) -> DataFrame:
        return self._rows.level(0).select(
            "tree", "position", "doc_id", F.col("node").alias("leaf")
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        root = self._groups.tops().select(
            "tree",
            F.col("node").alias("root"),
            F.array().cast(PROOF_SCHEMA).alias("proof"),
        )
        subroots = self._groups.with_proofs(self._groups.level(0).drop("width"), root)
        subroot_proofs = subroots.select(
            F.col("group").alias("tree"),
            F.col("node").alias("subroot"),
            "root",
            "proof",
        )
        return self._rows.with_proofs(leaves, checkpointed(subroot_proofs)).drop(
            "tree", "position"
        )
