import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallynet.llm import near_duplicates
from tallynet.llm.crowds import centroid_deviation
from tallynet.llm.jobs import near_duplicate_report
from tallynet.llm.minhash import Similarity
from tallynet.llm.near_duplicates import drop_near_duplicates, similarity_join
from tests.llm.samples import (
    with_edge_cases,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal


def shingles(text):
    words = (text or "").lower().encode().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows):
    shingle_sets = [frozenset(map(hash, shingles(text))) for _, text in rows]
    link_counts, cluster_ids = [0] * len(rows), list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and 4 * len(left) <= 5 * len(right)
            and 9 * len(left & right) >= 4 * (len(left) + len(right))
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            if cluster_ids[i] != cluster_ids[j]:
                cluster_ids = [
                    cluster_ids[i] if cluster_id == cluster_ids[j] else cluster_id
                    for cluster_id in cluster_ids
                ]
    min_doc_ids = {
        cluster_id: min(
            row[0]
            for row, row_cluster_id in zip(rows, cluster_ids)
            if row_cluster_id == cluster_id
        )
        for cluster_id in cluster_ids
    }
    return [
        (doc_id, min_doc_ids[cluster_id], count)
        for (doc_id, _), cluster_id, count in zip(rows, cluster_ids, link_counts)
    ]


def make_edge_case_clusters():
    base_text = generate_text("base", 120)
    chain_words = generate_text("drifting", 700).split()
    texts = [
        generate_text("first", 50),
        *(replace_random_words(base_text, i, i % 4) for i in range(120)),
        *(" ".join(chain_words[i : i + 100]) for i in range(590, -1, -10)),
        *(generate_text("at the threshold", num_words) for num_words in (43, 44, 54)),
        *("Few words", "few  WORDS", "few", "", None),
        replace_random_words(generate_text("very long", 60_000), 1, 300),
    ]
    return with_edge_cases([(i * 37 % 211, text) for i, text in enumerate(texts)])


def test_near_duplicate_report_matches_brute_force(spark, corpus_dir, corpus_texts):
    report = near_duplicate_report(spark, corpus_dir).collect()
    assert_rows_equal(
        [row[:3] for row in report], brute_force_near_duplicates(corpus_texts)
    )
    assert all(row.is_representative == (row.doc_id == row.class_id) for row in report)


def test_chains_dense_clusters_and_edge_cases_match_brute_force(spark, any_size):
    rows = make_edge_case_clusters()
    block_size = 7 if any_size == "large" else 256
    joined_df = similarity_join(create_documents_df(spark, rows), block_size=block_size)
    assert_rows_equal(
        joined_df.drop("is_representative"), brute_force_near_duplicates(rows)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    base_text = generate_text("base", 200)
    rows = with_edge_cases(
        [
            (5, base_text),
            (9, replace_random_words(base_text, 1, 1)),
            (7, base_text.upper()),
        ]
    )
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[3:])


def test_loosely_similar_documents_deduplicate_to_one_row_per_cluster(spark, any_size):
    base_text = generate_text("base", 120)
    boilerplate = generate_text("shared passage", 80)
    texts = [
        *(replace_random_words(base_text, i, i % 5) for i in range(100)),
        *(f"{boilerplate} {generate_text(i, 15)}" for i in range(60)),
    ]
    rows = list(enumerate(texts))
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows), block_size=8
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {(cluster_id,) for _, cluster_id, _ in brute_force_near_duplicates(rows)},
    )


def test_documents_sharing_only_boilerplate_match_brute_force(spark):
    rows = [
        (i, f"{generate_text('shared passage', 80)} {generate_text(i, 25)}")
        for i in range(80)
    ]
    assert_rows_equal(
        similarity_join(create_documents_df(spark, rows), block_size=8).drop(
            "is_representative"
        ),
        brute_force_near_duplicates(rows),
    )


def test_tile_assignments_scale_linearly_for_templated_pages(spark, monkeypatch):
    boilerplate = generate_text("shared passage", 80)
    tile_row_counts = []
    original_compared = near_duplicates._compared
    monkeypatch.setattr(
        near_duplicates,
        "_compared",
        lambda *args: tile_row_counts.append(args[0].count())
        or original_compared(*args),
    )
    rows = [
        (i, f"{boilerplate} {generate_text(i, 25 if i % 2 else 13)}")
        for i in range(4000)
    ]
    rows += [
        (4000, f"{boilerplate} {generate_text('short', 3)}"),
        (4001, f"{rows[1][1]} more"),
    ]
    link_counts = dict(
        similarity_join(create_documents_df(spark, rows))
        .select("doc_id", "n_links")
        .collect()
    )
    assert link_counts == {i: 1 - i % 2 for i in range(4000)} | {
        4000: 2000,
        1: 1,
        4001: 1,
    }
    assert tile_row_counts[0] < 10 * len(rows)


def test_templated_page_versions_are_compared_only_within_their_group(
    spark, monkeypatch
):
    boilerplate = generate_text("shared passage", 80)
    tile_row_counts = []
    original_compared = near_duplicates._compared
    monkeypatch.setattr(
        near_duplicates,
        "_compared",
        lambda *args: tile_row_counts.append(args[0].count())
        or original_compared(*args),
    )
    rows = [
        (i, f"{boilerplate} {generate_text(i // 3, 25)} version{i}")
        for i in range(3000)
    ]
    joined_df = similarity_join(create_documents_df(spark, rows), block_size=32)
    assert_rows_equal(
        joined_df.drop("is_representative"), [(i, i - i % 3, 2) for i in range(3000)]
    )
    assert tile_row_counts[0] < 15 * len(rows)


def test_overlapping_groups_count_each_link_exactly_once(spark, any_size, monkeypatch):
    boilerplate = generate_text("shared passage", 80)
    rng = random.Random(3)
    captured_dfs = []
    original_by_family = near_duplicates._by_family
    monkeypatch.setattr(
        near_duplicates,
        "_by_family",
        lambda *args: captured_dfs.append(args[1].frame) or original_by_family(*args),
    )
    suffixes = [
        f"{generate_text(rng.randrange(150), rng.randrange(6, 30))} {generate_text(f'own {i}', rng.choice((0, 1, 2, 5, 12)))}"
        for i in range(450)
    ]
    rows = with_edge_cases(
        [
            (i, f"{boilerplate} {suffix}")
            for i, suffix in enumerate(["", *suffixes, *suffixes[:9], *"abcdef"])
        ]
    )
    assert_rows_equal(
        similarity_join(create_documents_df(spark, rows), block_size=8).drop(
            "is_representative"
        ),
        brute_force_near_duplicates(rows),
    )
    assert_rows_equal(
        captured_dfs[0].where("family IS NOT NULL").select("has_own_prefix").distinct(),
        [(True,), (False,)],
    )


def test_dense_cluster_is_compared_only_with_its_outliers(spark, monkeypatch):
    base_text = generate_text("base", 200)
    max_rows_per_anchor = []
    original_compared = near_duplicates._compared

    def spy_compared(tiles_df, *args):
        max_rows_per_anchor.append(
            tiles_df.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        )
        return original_compared(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_compared", spy_compared)
    rows = [
        (i, replace_random_words(base_text, i, 4 if i < 5 else 1)) for i in range(600)
    ]
    assert_rows_equal(
        similarity_join(create_documents_df(spark, rows), block_size=10).drop(
            "is_representative"
        ),
        brute_force_near_duplicates(rows),
    )
    assert max_rows_per_anchor[0] < 2 * len(rows)


@given(
    st.sets(st.integers(0, 59), max_size=12),
    st.sets(st.integers(0, 59), max_size=12),
    st.floats(0.3, 1),
)
def test_small_centroid_deviations_guarantee_jaccard_threshold(
    left_changes, right_changes, threshold
):
    centroid = set(range(40))
    left = centroid ^ left_changes
    right = centroid ^ right_changes
    total_deviation = sum(
        centroid_deviation(np.array(sorted(shingle_set)), np.arange(40), threshold)
        for shingle_set in (left, right)
    )
    assert (
        total_deviation >= 1 - threshold - 1e-9
        or len(left & right) / len(left | right) >= threshold
    )


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(200_000) + 0.5) / 200_000
    density = grid**17 * (1 - grid) ** 8
    assert Similarity().posterior(25)[17] == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity, num_pairs = Similarity(), 500
    texts = [
        generate_text(seed, num_words)
        for num_words in (104, 84, 44)
        for seed in range(num_pairs)
    ]
    shingle_sets = similarity.shingle_sets(pa.array(texts))
    signatures = similarity.signatures(
        np.concatenate(shingle_sets), np.cumsum([0, *map(len, shingle_sets)])[:-1]
    )
    _, right_indices, equal_bands = similarity.prune(
        signatures,
        np.tile(np.arange(num_pairs), 2),
        np.arange(num_pairs, 3 * num_pairs),
    )
    assert (
        right_indices.tolist() == list(range(num_pairs, 2 * num_pairs))
        and equal_bands.all()
    )
    match_counts = (
        signatures[:num_pairs] == signatures[num_pairs : 2 * num_pairs]
    ).sum(axis=1)
    assert match_counts.mean() == pytest.approx(
        160, abs=1
    ) and match_counts.var() == pytest.approx(32, rel=0.25)


def test_empty_input(spark):
    assert not similarity_join(create_documents_df(spark, [])).collect()
