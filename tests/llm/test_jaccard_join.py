from __future__ import annotations

import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    row_counter,
    make_documents,
    make_paragraph,
    random_words,
    split_words,
)
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicates,
    without_near_duplicates,
)


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in (split_words(text) for _, text in rows)
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        overlap = len(shingles[a] & shingles[b])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    clusters = brute_force_clusters([doc_id for doc_id, _ in rows], is_near_duplicate)
    return [
        (doc_id, cluster_id, n_links, is_kept)
        for doc_id, n_links, cluster_id, is_kept in clusters
    ]


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.95), (0.9, 0.99), (1, 0.99)]
)
def test_lsh_banding_meets_target_recall_within_hash_budget(threshold, recall):
    bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    assert (
        bands * rows_per_band <= 128
        and 1 - (1 - threshold**rows_per_band) ** bands >= recall
    )
    assert (
        1 - (1 - threshold ** (rows_per_band + 1)) ** (128 // (rows_per_band + 1))
        < recall
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, max_hashes=8).banding()


def test_links_and_clusters_match_brute_force_when_group_is_split_into_blocks(spark):
    texts = [random_words(120, seed) for seed in range(60)]
    texts += [
        replace_random_words(texts[seed], 1 + seed % 4, seed) for seed in range(40)
    ]
    texts += [
        replace_random_words(texts[50], 1 + seed % 2, 100 + seed) for seed in range(80)
    ] + [texts[50]] * 30
    for step in range(25):
        texts.append(
            replace_random_words(texts[-1] if step else texts[55], 2, 300 + step)
        )
    # Add one pair exactly at the Jaccard threshold and one just below it.
    texts += [
        random_words(104, "a"),
        random_words(104, "a")[:84],
        random_words(104, "b"),
        random_words(104, "b")[:83],
    ]
    rows = list(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), map(" ".join, texts))
    )

    docs = make_documents(spark, rows)
    config = SimilarityConfig(block_documents=12)
    expected = expected_clusters(rows)
    assert row_counter(find_near_duplicates(docs, config)) == row_counter(expected)
    retained_ids = without_near_duplicates(docs, config).select("doc_id")
    assert row_counter(retained_ids) == row_counter(
        (doc_id,) for doc_id, _, _, is_kept in expected if is_kept
    )


@pytest.mark.parametrize("edits", [1, 2])
def test_close_variants_are_counted_as_clique_and_still_compared_with_neighbors(
    spark, tile_rows, edits
):
    base = random_words(200)
    texts = [replace_random_words(base, edits, seed) for seed in range(300)] + [
        base
    ] * 5
    texts += [
        replace_random_words(base, num_edits, 1000 + num_edits)
        for num_edits in (3, 4, 5)
    ]
    rows = list(enumerate(map(" ".join, texts)))

    actual = find_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(block_documents=10)
    )
    assert row_counter(actual) == row_counter(expected_clusters(rows))
    assert sum(tile_rows) < 5 * len(rows)


def test_deduplicates_distant_variants_without_all_pairs_comparison(spark, tile_rows):
    """Variants match only the base text. One has its own variant; two are below the threshold."""
    base = random_words(200)
    texts = [replace_random_words(base, 4, seed) for seed in range(300)] + [base]
    texts += [
        replace_random_words(texts[7], 4, 1000),
        replace_random_words(base, 7, 1001),
        replace_random_words(base, 7, 1002),
    ]
    rows = list(enumerate(map(" ".join, texts)))

    actual = without_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(block_documents=10)
    )
    expected = [doc_id for doc_id, _, _, is_kept in expected_clusters(rows) if is_kept]
    assert sorted(row.doc_id for row in actual.collect()) == expected == [0, 302, 303]
    assert sum(tile_rows) < 6 * len(rows)


def test_handles_edge_case_documents(spark):
    long_doc = random_words(150_000, "long")
    rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    rows += [
        (20, " ".join(long_doc)),
        (21, "\n".join(long_doc[:130_000])),
        (22, " ".join(long_doc[:100_000])),
    ]
    rows += [(30, make_paragraph(40))] * 3 + [
        (None, make_paragraph(40)),
        (None, "alone"),
        (30, "another"),
    ]
    assert row_counter(
        find_near_duplicates(make_documents(spark, rows))
    ) == row_counter(expected_clusters(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = make_paragraph(200)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (9, None),
        (8, ""),
    ]
    docs = make_documents(spark, rows)
    deduplicated = without_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes and {
        row.Kept for row in deduplicated.collect()
    } == {"mine"}
    assert row_counter(deduplicated.select("doc_id", "text")) == row_counter(
        [rows[1], *rows[-2:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
