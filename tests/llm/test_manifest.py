"""Tests for Merkle manifests against a list-based reference, using synthetic rows and edits."""

from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit

from propensa.llm.manifest import (
    Manifest,
    ManifestLayout,
    audit_documents,
    build_manifest,
)
from propensa.llm.merkle_blocks import MerkleBlock, address
from propensa.llm.queries import manifest_audit_report
from propensa.sources.schemas import InvalidInputError
from propensa.sources.tables import create_literal_df
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
ROWS_PER_LANGUAGE = {
    "en": 37,
    "de": 16,
    "": 17,
    "é": 1,
    "\U0001f600": 2,
    "￮": 3,
    "-": 4,
    None: 5,
}
REGULAR_ROWS = [
    (i * 7 % 101 - 9, "web", lang, i, generate_text(i, 3))
    for i, lang in enumerate(
        lang for lang, size in ROWS_PER_LANGUAGE.items() for _ in range(size)
    )
]
ROWS = [
    *REGULAR_ROWS,
    *[
        (200, None, "fr", None, text)
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    ],
    *[(None, None, None, None, None)] * 3,
]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(leaves):
    """Return the root hash and each leaf's inclusion proof as (left, right) sibling hashes."""
    level, proofs = list(leaves), [[] for _ in leaves]
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            i = leaf_index >> len(proof)
            proof.append(
                (level[i - 1], "") if i % 2 else ("", "".join(level[i + 1 : i + 2]))
            )
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def reference_manifest(rows):
    """Yield (row, leaf hash, subroot, root, inclusion proof) for each row."""

    def sort_key(row):
        doc_id, _, lang, *_ = row
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            plain_leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [reference_merkle_tree(list(map(plain_leaf, group))) for group in groups]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in trees])
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            yield row, plain_leaf(row), subroot, root, proof + subroot_proof


def table(spark, rows):
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "tree",
        "leaf",
        "position",
        "tie",
        "slice",
        "a.b c",
    ]
    repartitioned_df = create_literal_df(spark, rows, SCHEMA).repartition(3)
    return repartitioned_df.withColumns(dict.fromkeys(extra_columns, lit(1)))


def collect_manifest_entries(proofs_df):
    return sort_rows(
        (row.key, row.leaf, row.subroot, row.root, list(map(tuple, row.proof)))
        for row in proofs_df.collect()
    )


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(table(spark, ROWS), ManifestLayout(block_height=2))


@pytest.mark.parametrize("levels", range(1, 10))
def test_addresses_follow_van_emde_boas_layout(levels):
    def build_layout(depth, index, height):
        if height == 1:
            return [(depth, index)]
        top_height = height // 2
        subtree_roots = range(index << top_height, index + 1 << top_height)
        subtrees = (
            build_layout(depth + top_height, child, height - top_height)
            for child in subtree_roots
        )
        return sum(subtrees, build_layout(depth, index, top_height))

    addresses = [
        address(levels, depth, np.array(index))
        for depth, index in build_layout(0, 0, levels)
    ]
    assert addresses == list(range(2**levels - 1))


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 21, 33, 64])
def test_block_root_and_proofs_match_reference(count):
    leaves = [digest(str(i)) for i in range(count)]
    block = MerkleBlock.build(leaves, (count - 1).bit_length())
    proofs = block.proofs(np.arange(count), []).to_pylist()
    steps = [[(step["left"], step["right"]) for step in proof] for proof in proofs]
    assert (block.root, steps) == reference_merkle_tree(leaves)


def test_multi_tier_proofs_match_reference(manifest):
    assert (len(manifest.groups.tiers), len(manifest.top.tiers)) == (3, 2)
    expected = sort_rows((row[0], *rest) for row, *rest in reference_manifest(ROWS))
    assert collect_manifest_entries(manifest.prove()) == expected


def test_reloaded_manifest_generates_proof_for_single_row(spark, manifest, tmp_path):
    with pytest.raises(InvalidInputError, match="no saved manifest"):
        Manifest.load(spark, str(tmp_path))
    manifest.save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    assert (loaded.root, loaded.layout) == (manifest.root, manifest.layout)
    expected = [
        (row[0], *rest) for row, *rest in reference_manifest(ROWS) if row[0] == 5
    ]
    assert (
        collect_manifest_entries(loaded.prove(loaded.leaves.filter("key = 5")))
        == expected
        != []
    )


def test_audit_detects_altered_missing_and_unlisted_rows(spark, manifest):
    first, second, deleted, *remaining = ROWS
    remaining[remaining.index((200, None, "fr", None, None))] = (
        200,
        None,
        "fr",
        None,
        "new",
    )
    updated = [(*first[:4], first[4] + " "), (*second[:2], "de", *second[3:])]
    inserted = [(999, "web", "en", 0, ""), remaining[0]]
    rows = audit_documents(
        table(spark, updated + remaining + inserted), manifest
    ).collect()

    failures = Counter((row.key, row.status) for row in rows if not row.verified)
    altered = [(key, "altered") for key in (first[0], second[0], 200)]
    unlisted = [(999, "unlisted"), (remaining[0][0], "unlisted")]
    assert failures == Counter([*altered, (deleted[0], "missing"), *unlisted])
    intact = [row for row in rows if row.status == "intact"]
    assert len(intact) == len(ROWS) - 4
    assert {row.folded_root for row in intact} == {manifest.root}


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    single_row_df = table(spark, ROWS[:1])
    leaf = plain_leaf(ROWS[0])
    expected = (ROWS[0][0], leaf, leaf, leaf, digest(), leaf, True, "intact")
    assert manifest_audit_report(single_row_df, single_row_df).collect() == [expected]
    empty_manifest = build_manifest(table(spark, []))
    assert empty_manifest.root is None
    assert audit_documents(table(spark, []), empty_manifest).collect() == []
