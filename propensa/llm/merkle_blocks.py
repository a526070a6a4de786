"""Merkle trees of any size, stored as blocks in van Emde Boas layout.

A block is an aligned subtree of bounded height. Its array stores the top half of its levels
followed by each bottom subtree, with the same layout applied recursively (Prokop,
"Cache-oblivious algorithms"). A leaf-to-root path therefore touches few cache lines or pages of
any size, and a node's address can be computed from its depth and index alone.

The roots of one tier of blocks are the leaves of the next. Spark builds the tiers bottom-up with
one group per block, and propagates proof suffixes top-down with one row per block.

A node is the SHA-256 of its children's concatenated hex digests. A trailing node without a sibling
is hashed alone, and the root of a single-leaf tree is the leaf itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, shiftright

from propensa.llm.arrays import to_lists, to_numpy
from propensa.llm.frames import stage

# One step per level: parent = hash(left + node + right). A missing sibling is an empty string.
PROOF_SCHEMA = "array<struct<left: string, right: string>>"
BLOCK_SCHEMA = (
    "tree string, block long, height int, count int, nodes binary, root string"
)

_DIGEST_DTYPE = np.dtype("V32")


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Return the array offsets of nodes ``index`` at ``depth`` in a tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top_levels = levels // 2
    if depth < top_levels:
        return address(top_levels, depth, index)
    subtree, local_index = np.divmod(index, 2 ** (depth - top_levels))
    subtree_offset = 2**top_levels - 1 + subtree * (2 ** (levels - top_levels) - 1)
    return subtree_offset + address(
        levels - top_levels, depth - top_levels, local_index
    )


class MerkleBlock:
    """A subtree with its first ``count`` leaves populated. Level 0 is the leaf level."""

    def __init__(self, height: int, count: int, nodes: bytes | bytearray) -> None:
        self.height = height
        self.count = count
        self.nodes = np.frombuffer(nodes, _DIGEST_DTYPE)

    @classmethod
    def build(cls, leaves: Sequence[str], height: int) -> MerkleBlock:
        block = cls(
            height,
            len(leaves),
            bytearray(_DIGEST_DTYPE.itemsize * (2 ** (height + 1) - 1)),
        )
        block._write(0, bytes.fromhex("".join(leaves)))
        for level in range(height):
            children = block._read(level, np.arange(block._width(level)))
            pairs = (
                "".join(children[i : i + 2]).encode()
                for i in range(0, len(children), 2)
            )
            block._write(level + 1, b"".join(sha256(pair).digest() for pair in pairs))
        return block

    @property
    def root(self) -> str:
        return self._read(self.height, np.zeros(1, int))[0]

    def proofs(self, leaf_indices: np.ndarray, suffix: list[dict]) -> pa.ListArray:
        """Return each leaf's proof steps up to the block root, followed by the ``suffix`` steps."""
        steps, step_ids = [], []
        for level in range(self.height):
            nodes, inverse = np.unique(leaf_indices >> level, return_inverse=True)
            step_ids.append(len(steps) + inverse)
            for node, sibling in zip(nodes.tolist(), self._read(level, nodes ^ 1)):
                sibling = sibling if node ^ 1 < self._width(level) else ""
                left, right = (sibling, "") if node & 1 else ("", sibling)
                steps.append({"left": left, "right": right})
        step_ids += [
            np.full(len(leaf_indices), len(steps) + i) for i in range(len(suffix))
        ]
        step_array = pa.array(
            steps + suffix, pa.struct({"left": pa.string(), "right": pa.string()})
        )
        ids_by_leaf = np.array(step_ids, np.int64).T.ravel()
        return to_lists(
            step_array.take(ids_by_leaf),
            np.arange(len(leaf_indices) + 1) * len(step_ids),
        )

    def _width(self, level: int) -> int:
        return (self.count - 1 >> level) + 1

    def _places(self, level: int, index: np.ndarray) -> np.ndarray:
        return address(self.height + 1, self.height - level, index)

    def _read(self, level: int, index: np.ndarray) -> list[str]:
        return [node.hex() for node in self.nodes[self._places(level, index)].tolist()]

    def _write(self, level: int, digests: bytes) -> None:
        values = np.frombuffer(digests, _DIGEST_DTYPE)
        self.nodes[self._places(level, np.arange(len(values)))] = values


@dataclass(frozen=True)
class MerkleForest:
    """Named Merkle trees, stored as one ``BLOCK_SCHEMA`` DataFrame per tier.

    Tiers are ordered bottom-up, and the last has one block per tree.
    """

    tiers: Sequence[DataFrame]
    block_height: int

    @classmethod
    def grow(cls, leaves: DataFrame, block_height: int) -> MerkleForest:
        """Build from rows of ``tree``, ``position`` (contiguous from 0) and hex ``digest``."""

        def build_block(group: pa.Table) -> pa.Table:
            key = group.select(["tree", "block"]).slice(0, 1).to_pylist()[0]
            # If block 0 is not full, it is the only block and holds the whole tree.
            height = block_height if key["block"] else (len(group) - 1).bit_length()
            block = MerkleBlock.build(
                group.sort_by("position")["digest"].to_pylist(), height
            )
            shape = {"height": np.int32(height), "count": np.int32(block.count)}
            content = {"nodes": block.nodes.tobytes(), "root": block.root}
            return pa.Table.from_pylist([key | shape | content])

        tiers = []
        max_position = leaves.agg(F.max("position")).first()[0] or 0
        while max_position or not tiers:
            keyed_leaves = _with_block_id(
                leaves.select("tree", "position", "digest"), block_height
            )
            tiers.append(
                stage(
                    keyed_leaves.groupBy("tree", "block").applyInArrow(
                        build_block, BLOCK_SCHEMA
                    )
                )
            )
            leaves = tiers[-1].selectExpr("tree", "block AS position", "root AS digest")
            max_position >>= block_height
        return cls(tiers, block_height)

    @property
    def roots(self) -> DataFrame:
        return self.tiers[-1].select("tree", "root")

    def prove(
        self, requests: DataFrame, root_proofs: DataFrame | None = None
    ) -> DataFrame:
        """Add ``root`` and inclusion ``proof`` columns to rows keyed by ``tree`` and ``position``.

        ``root_proofs`` has one ``proof`` per ``tree`` that continues from its root. Proofs are
        assembled in the final stage, so at most one proof per block is shuffled.
        """
        blocks, *upper_tiers = self.tiers
        keyed_requests = _with_block_id(requests, self.block_height)
        parent_requests = keyed_requests.selectExpr(
            "tree", "block AS position"
        ).distinct()
        if upper_tiers:
            suffixes = MerkleForest(upper_tiers, self.block_height).prove(
                parent_requests, root_proofs
            )
        elif root_proofs is not None:
            suffixes = parent_requests.join(self.roots, "tree").join(
                root_proofs.select("tree", "proof"), "tree"
            )
        else:
            suffixes = parent_requests.join(self.roots, "tree").withColumn(
                "proof", array().cast(PROOF_SCHEMA)
            )
        suffixes = suffixes.selectExpr("tree", "position AS block", "root", "proof")
        matched_blocks = blocks.drop("root").join(suffixes, ["tree", "block"])

        def attach_proofs(request_rows: pa.Table, block_rows: pa.Table) -> pa.Table:
            (row,) = block_rows.to_pylist()
            block = MerkleBlock(row["height"], row["count"], row["nodes"])
            proofs = block.proofs(
                to_numpy(request_rows["position"]) % 2**block.height, row["proof"]
            )
            with_root = request_rows.drop_columns("block").append_column(
                "root", [[row["root"]] * len(request_rows)]
            )
            return with_root.append_column("proof", proofs)

        # Re-alias the columns so that DataFrames with shared lineage can be cogrouped.
        grouped = (
            df.toDF(*df.columns).groupBy("tree", "block")
            for df in (keyed_requests, matched_blocks)
        )
        schema = (
            f"{requests.schema.toNullable().toDDL()}, root string, proof {PROOF_SCHEMA}"
        )
        return next(grouped).cogroup(next(grouped)).applyInArrow(attach_proofs, schema)


def _with_block_id(df: DataFrame, block_height: int) -> DataFrame:
    return df.withColumn("block", shiftright("position", block_height))
