"""Tests for word splitting, connected components and intermediate tables."""

import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from propensa.llm.arrays import sort_and_group_hashes
from propensa.llm.components import connected_components, find_local_roots
from propensa.llm.frames import broadcast_model, releasing_shuffles, stage
from propensa.llm.string_kernel import SubsequenceKernel
from propensa.llm.words import split_words
from propensa.sources.tables import create_literal_df
from propensa.sources.workspace import get_checkpoint_dir
from tests.llm.corpora import reference_connected_components, words_of

WORDS = st.sampled_from(
    ["a", "a\x00", "é", "\xa0", " ", "\n", "\x0b", "abcdefgh", "x" * 31]
)


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(WORDS).map("".join)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array([None, *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    pairs = set(zip(expected, words.hashes))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_local_roots_are_the_smallest_reachable_nodes(edges):
    expected = reference_connected_components(edges)
    roots = find_local_roots(31, *np.array(edges, int).reshape(-1, 2).T)
    assert roots.tolist() == [expected.get(node, node) for node in range(31)]


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((5000, node) for node in range(100, 1100)),
        (70, 70),
    ]
    result_df = connected_components(create_literal_df(spark, edges, "x long, y long"))
    expected = {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }
    assert sorted(result_df.collect()) == sorted(expected.items())


def test_stage_writes_to_checkpoint_dir_and_preserves_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    staged_df = stage(spark.range(5).repartition(2))
    assert staged_df.count() == 5
    assert all(
        get_checkpoint_dir(spark).split(":")[-1] in path
        for path in staged_df.inputFiles()
    )
    assert spark.conf.get(config_key) == original_value


def test_broadcast_model_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_model(spark.range(1), SubsequenceKernel(length=7))
    script = "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb')).length)"
    command = [sys.executable, "-E", "-c", script, broadcast._path]
    assert subprocess.check_output(command, cwd=tmp_path, text=True).strip() == "7"


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_sorts_hashes_even_when_only_low_bits_differ(values):
    order, group_offsets = sort_and_group_hashes(hashes := np.array(values, np.uint64))
    assert hashes[order].tolist() == sorted(values)
    assert hashes[order[group_offsets[:-1]]].tolist() == sorted(set(values))


def test_overlapping_contexts_restore_shuffle_cleanup_config(spark):
    original_config = spark.conf.getAll
    first = releasing_shuffles(spark)
    second = releasing_shuffles(spark)
    for context in (first, second):
        context.__enter__()
    ((config_key, _),) = spark.conf.getAll.items() - original_config.items()
    for context, expected in ((first, "true"), (second, "false")):
        context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == expected
