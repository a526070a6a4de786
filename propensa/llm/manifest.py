"""Merkle manifests: a root digest that commits to a whole corpus, with per-row inclusion proofs.

Each row is a leaf. The leaves in each group (a language by default) are sorted by key to form a
tree, and those trees' ``subroot`` digests form a top-level tree whose ``root`` is published. A row
can be verified against the root using only its proof, and a later copy of the corpus can be
audited row by row. Text is hashed within its input partition and is never shuffled.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
)

from propensa.llm.frames import stage
from propensa.llm.merkle_blocks import MerkleForest
from propensa.operators.ordering import with_preceding_sums
from propensa.sources.files import read_completion_fingerprint, mark_finished
from propensa.sources.schemas import InvalidInputError


@dataclass(frozen=True)
class ManifestLayout:
    """Defines the ``fields`` hashed into each leaf, which must include ``key`` and ``group``.

    Each stored block holds up to ``2 ** block_height`` leaves. Block size does not affect digests.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    block_height: int = 11

    def __post_init__(self) -> None:
        if (
            not {self.key, self.group} <= set(self.fields)
            or not 1 <= self.block_height <= 16
        ):
            raise ValueError(
                f"need key and group as fields and a height from 1 to 16, got {self}"
            )

    def leaf(self) -> Column:
        """Hash a row's fields, each serialized as ``<byte length>:<value>``, or ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value), lit(":"), value) for value in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees for a corpus. ``root`` is None if the corpus is empty.

    ``leaves`` holds each row's ``key`` and ``leaf``, plus its ``tree`` and ``position`` in ``groups``.
    ``subroots`` holds each ``tree`` and its ``position`` in ``top``, whose only tree is ``corpus``.
    """

    layout: ManifestLayout
    root: str | None
    leaves: DataFrame
    groups: MerkleForest
    subroots: DataFrame
    top: MerkleForest

    def prove(self, leaves_df: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to the given rows of ``leaves`` (default: all)."""
        leaves_df = self.leaves if leaves_df is None else leaves_df
        requests_df = self.subroots.selectExpr(
            "tree AS group_tree", "corpus AS tree", "position"
        )
        top_proofs_df = self.top.prove(requests_df).selectExpr(
            "group_tree AS tree", "proof"
        )
        proofs_df = self.groups.prove(leaves_df, top_proofs_df).withColumnRenamed(
            "root", "subroot"
        )
        return proofs_df.drop("tree").withColumn("root", lit(self.root).cast("string"))

    def save(self, path: str) -> None:
        """Write all tables to a new directory. They use about 130 bytes per row and store no text."""
        forests = {"groups": self.groups.tiers, "top": self.top.tiers}
        tables = {"leaves": self.leaves, "subroots": self.subroots} | {
            f"{name}_{index}": tier
            for name, tiers in forests.items()
            for index, tier in enumerate(tiers)
        }
        for name, df in tables.items():
            df.write.parquet(f"{path}/{name}", compression="zstd")
        tier_counts = {name: len(tiers) for name, tiers in forests.items()}
        metadata = {
            "root": self.root,
            "layout": asdict(self.layout),
            "tiers": tier_counts,
        }
        mark_finished(self.leaves.sparkSession, path, json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        if not (metadata_json := read_completion_fingerprint(spark, path)):
            raise InvalidInputError(f"{path} holds no saved manifest")
        metadata = json.loads(metadata_json)
        layout = ManifestLayout(
            tuple(metadata["layout"].pop("fields")), **metadata["layout"]
        )

        def read_table(name: str) -> DataFrame:
            return spark.read.parquet(f"{path}/{name}")

        def read_forest(name: str) -> MerkleForest:
            tiers = [
                read_table(f"{name}_{index}")
                for index in range(metadata["tiers"][name])
            ]
            return MerkleForest(tiers, layout.block_height)

        components = (
            read_table("leaves"),
            read_forest("groups"),
            read_table("subroots"),
            read_forest("top"),
        )
        return cls(layout, metadata["root"], *components)


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Build a Merkle manifest over all rows. Digests are independent of row order and partitioning.

    Any field may be null, which hashes differently from an empty string. Text is hashed in full.
    Groups are sorted in byte order, and null groups and keys sort first. Ties on the key are broken
    by leaf hash, and each duplicate row gets its own leaf. Columns outside the layout are ignored.
    Empty input produces a manifest with no leaves or root.
    """
    tree_id = coalesce(concat(lit("="), col(layout.group).cast("string")), lit(""))
    hashed_df = stage(_hash_leaves(docs, layout, tree_id.alias("tree")))
    leaves_df = _with_row_number(hashed_df, "tree", ["key", "leaf"], "position")
    group_forest = MerkleForest.grow(
        leaves_df.withColumnRenamed("leaf", "digest"), layout.block_height
    )

    group_roots_df = group_forest.roots.withColumn("corpus", lit(""))
    subroots_df = _with_row_number(group_roots_df, "corpus", ["tree"], "position")
    digests_df = subroots_df.selectExpr("corpus AS tree", "position", "root AS digest")
    top_forest = MerkleForest.grow(digests_df, layout.block_height)
    root = top_forest.roots.agg(F.max("root")).first()[0]
    return Manifest(
        layout, root, leaves_df, group_forest, subroots_df.drop("root"), top_forest
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def audit_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a corpus against a manifest, returning one row per input row and per missing leaf.

    Each row's hash, ``presented_leaf``, is combined with the stored ``proof`` for its ``key`` to
    compute ``folded_root``. The row is ``verified`` if that equals ``root``. ``leaf``, ``position``
    and ``subroot`` come from the manifest. ``status`` is 'intact', 'altered', 'missing' (manifest
    only; no root is computed) or 'unlisted' (input only; manifest columns are null).

    Each leaf matches at most one row. Among rows with the same key, including null, unchanged rows
    are matched to their own leaves first. Other columns are ignored, and either side may be empty.
    """
    hashed_df = stage(
        _hash_leaves(docs, manifest.layout).withColumn("presented_leaf", col("leaf"))
    )
    hash_join_df = _full_join_by_occurrence(manifest.leaves, hashed_df, ["key", "leaf"])
    in_manifest = isnotnull("position")
    in_docs = isnotnull("presented_leaf")
    key_join_df = _full_join_by_occurrence(
        hash_join_df.filter(~in_docs).drop("presented_leaf"),
        hash_join_df.filter(~in_manifest).select("key", "presented_leaf"),
        ["key"],
    )
    reconciled_df = hash_join_df.filter(in_manifest & in_docs).unionByName(key_join_df)

    unlisted_df = reconciled_df.filter(~in_manifest).drop("tree")
    proofs_df = manifest.prove(reconciled_df.filter(in_manifest)).unionByName(
        unlisted_df, allowMissingColumns=True
    )
    status_sql = """CASE WHEN verified THEN 'intact' WHEN position IS NULL THEN 'unlisted'
        WHEN presented_leaf IS NULL THEN 'missing' ELSE 'altered' END"""
    return (
        proofs_df.withColumn(
            "folded_root", compute_root_from_proof("presented_leaf", "proof")
        )
        .withColumn("verified", expr("coalesce(folded_root = root, false)"))
        .withColumn("status", expr(status_sql))
    )


def _hash_leaves(
    docs: DataFrame, layout: ManifestLayout, *extra_columns: Column
) -> DataFrame:
    return docs.select(
        col(layout.key).alias("key"), layout.leaf().alias("leaf"), *extra_columns
    )


def _with_row_number(
    df: DataFrame, partition_by: str, order_by: list[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number per group without forcing each group into a single task."""
    return stage(
        with_preceding_sums(df, [partition_by], order_by, {output_column: "1"})
    )


def _full_join_by_occurrence(
    left: DataFrame, right: DataFrame, on: list[str]
) -> DataFrame:
    """Full outer join on the keys and a per-key row number, so duplicate keys do not fan out."""
    # Wrap the join keys in a struct for null-safe equality.
    keyed_dfs = (df.withColumn("joint", struct(*on)).drop(*on) for df in (left, right))
    left_numbered_df, right_numbered_df = (
        with_preceding_sums(df, ["joint"], df.drop("joint").columns, {"copy": "1"})
        for df in keyed_dfs
    )
    joined_df = left_numbered_df.join(right_numbered_df, ["joint", "copy"], "full")
    return stage(joined_df.select("joint.*", *joined_df.drop("joint", "copy").columns))
