import random

import numpy as np
import pytest
import xxhash

from pitwall.llm.queries import simhash_near_dedup
from pitwall.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import values


def plain_fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_close_pairs(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def test_groups_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "ONE two",
        "É b c",
        "é b c",
        "a b c d",
        generate_text(9, 70_000),
    ]
    for seed in range(6):
        words = generate_text(seed, 600).split()
        for edit in range(12):
            words[edit * 40] = "changed"
            texts.append(" ".join(words))
    fingerprints = list(map(plain_fingerprint, texts))
    expected = reference_connected_components(
        range(len(texts)), find_close_pairs(fingerprints, 3)
    )
    assert any(
        (fingerprints[n] ^ fingerprints[component_id]).bit_count() > 3
        for n, component_id in expected.items()
    )
    rows_by_id = collect_by_id(near_duplicate_groups(create_documents_df(spark, texts)))
    assert [
        rows_by_id[n].fingerprint % 2**64 for n in range(len(texts))
    ] == fingerprints
    assert {n: row.component_id for n, row in rows_by_id.items()} == expected
    assert {n for n, row in rows_by_id.items() if row.is_first} == set(
        expected.values()
    )


@pytest.mark.parametrize("distance, max_cell", [(3, 1024), (3, 24), (0, 8), (5, 100)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, max_cell
):
    rng = random.Random(3)
    fingerprints = {rng.getrandbits(64) - 2**63 for _ in range(200)}
    for center in list(fingerprints)[:3]:
        noisy_bits = rng.sample(range(63), 24)
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(1, 7)))
            for _ in range(300)
        }
    fingerprints = sorted(fingerprints)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    edges = link_fingerprints(fingerprints_df, distance, max_cell).collect()
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_close_pairs(fingerprints, distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    pairs = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (9, None),
        (8, ""),
    ]
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, [(*pair, "en", "web", 0) for pair in pairs])
    )
    assert values(deduped_df, "doc_id", "text") == [
        *sorted([(5, text_a), (5, text_b)]),
        (8, ""),
        (None, text_c),
    ]


def test_report_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    texts = [None, *(generate_text(seed, 9) for seed in range(40)), " "]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (n, f"{plain_fingerprint(text):016x}", n % 41) for n, text in enumerate(texts)
    ]
    assert values(simhash_near_dedup(spark, str(tmp_path))) == expected
