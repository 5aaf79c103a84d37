"""Tests for SimHash clustering and Golay hash keys, checked against brute force."""

from __future__ import annotations

import itertools
import random
import re
from unittest import mock

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from leafleague.llm import find_near_duplicates, hamming, simhash
from leafleague.llm.golay import CHANCE_SHARE, GENERATOR_POLYNOMIAL, GolayHasher
from leafleague.llm.hamming import hamming_components
from leafleague.llm.simhash import drop_near_duplicates
from tests.llm.corpus import prose, read_texts, with_clashing_columns
from tests.support import create_df, collect_sorted


def reference_simhash(text, n=4):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    starts = range(max(len(words) - n + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[s : s + n]).encode(), 42) for s in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    """Map each key to its connected component by comparing all pairs by Hamming distance."""
    components = {key: {key} for key in fingerprints}
    for a, b in itertools.combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_distance and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def flip_bits(value, bits):
    return (value ^ sum(1 << bit for bit in bits)) % 2**64 - 2**63


def assert_exact_components(spark, values, max_distance, block_size):
    fingerprints = {value: value for value in values}
    df = create_df(spark, [(value,) for value in fingerprints], "fingerprint bigint")
    actual = {}
    for row in hamming_components(df, max_distance, block_size).collect():
        actual.setdefault(row.component, set()).add(row.fingerprint)
    expected = [
        group
        for group in reference_components(fingerprints, max_distance).values()
        if len(group) > 1
    ]
    assert set(map(frozenset, actual.values())) == set(map(frozenset, expected))


def make_collision_bucket(rng, size):
    """Generate unrelated fingerprints whose two segments are both within four bits of the zero codeword."""
    errors = (
        rng.sample(range(23), 4) + rng.sample(range(23, 46), 4) for _ in range(size)
    )
    return [flip_bits(rng.getrandbits(18) << 46, bits) for bits in errors]


@given(st.text("aB é\n\x0b\x1c\xa0", max_size=60), st.integers(1, 5))
def test_shingles_span_chunk_boundaries(text, shingle_words):
    with mock.patch.object(simhash, "_STRETCH", re.compile(rb"(?s).{1,3}\S*")):
        actual = simhash._simhash(text.encode(), shingle_words)
    assert actual % 2**64 == reference_simhash(text, shingle_words)


def test_decoding_finds_exactly_the_codewords_within_four_bits():
    codewords = np.zeros(4096, np.int64)
    for bit in range(12):
        codewords ^= (np.arange(4096) >> bit & 1) * (GENERATOR_POLYNOMIAL << bit)
    words = np.append(np.random.default_rng(0).integers(2**23, size=500), codewords[:3])
    for word, neighbours in zip(
        words, GolayHasher().near_codewords(words), strict=True
    ):
        assert set(neighbours) - {-1} == set(
            codewords[np.bitwise_count(codewords ^ word) <= 4] >> 11
        )


@pytest.mark.parametrize(
    "fingerprint", [0, -1, 0x1234_5678_9ABC_DEF1, -0x5DEE_CE66_D0B1_7A33]
)
def test_fingerprints_within_four_bits_share_a_key(fingerprint):
    bits = [1 << pos for pos in range(64)]
    error_masks = [
        sum(subset) for n in range(5) for subset in itertools.combinations(bits, n)
    ]
    hasher = GolayHasher()
    original_keys, _ = hasher.keys(np.array([fingerprint]))
    for batch in np.array_split(np.array(error_masks, np.uint64).view(np.int64), 10):
        keys, row_indices = hasher.keys(batch ^ fingerprint)
        assert len(np.unique(row_indices[np.isin(keys, original_keys)])) == len(batch)


def test_components_match_brute_force(spark, any_corpus):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_texts(any_corpus).items()
    }
    components = reference_components(fingerprints)
    result_df = find_near_duplicates(spark, any_corpus)
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert collect_sorted(result_df) == [
        (n, f"{fingerprints[n]:016x}", min(components[n])) for n in sorted(fingerprints)
    ]


@pytest.mark.parametrize(("block_size", "max_distance"), [(2048, 4), (8, 4), (8, 2)])
def test_skewed_buckets_yield_exact_components(spark, block_size, max_distance):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    start = rng.getrandbits(64)
    dense = [flip_bits(centre, rng.sample(range(0, 64, 6), 3)) for _ in range(150)]
    sparse = [flip_bits(centre, rng.sample(range(34, 64), 8)) for _ in range(350)]
    chain = [flip_bits(start, range(length)) for length in range(0, 64, 4)]
    assert_exact_components(spark, dense + sparse + chain, max_distance, block_size)


def test_random_key_probability_matches_constant():
    near_zero_count = sum(
        (GolayHasher().near_codewords(words) == 0).sum()
        for words in np.split(np.arange(2**23), 8)
    )
    assert (near_zero_count / 2**23) ** 2 == CHANCE_SHARE


def test_bucket_of_random_collisions_skips_second_pass(spark, monkeypatch):
    rng = random.Random(2)
    unrelated = make_collision_bucket(rng, 600)
    near_duplicates = [
        flip_bits(value + 2**63, rng.sample(range(46, 64), 4))
        for value in unrelated[:50]
    ]
    monkeypatch.setattr(hamming, "CHANCE_SHARE", 1.0)
    with mock.patch.object(hamming, "_meet_strays", side_effect=AssertionError):
        assert_exact_components(spark, unrelated + near_duplicates, 4, block_size=8)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
@pytest.mark.parametrize("size", [1, 32, 33, 400])
def test_single_group_yields_all_edges(size, max_distance):
    rng = random.Random(size)
    values = make_collision_bucket(rng, size)
    for _ in range(size):
        bits = rng.sample(range(64), max_distance + rng.randrange(2))
        values.append(flip_bits(rng.choice(values) + 2**63, bits))
    edges = hamming._link_groups(
        np.zeros(2 * size, np.int64), np.array(values), max_distance
    )
    components = reference_components({value: value for value in values}, max_distance)
    expected = {
        value: min(group) for value, group in components.items() if value != min(group)
    }
    assert {edge["a"]: edge["b"] for edge in edges.to_pylist()} == expected


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="4 bits"):
        hamming_components(spark.range(1).toDF("fingerprint"), 5)


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark, as_if_large):
    long_text, a, b, c, d = (prose(3000, seed) for seed in range(5))
    expected_rows = [
        (1, long_text + " more"),
        (3, a),
        (3, b),
        (None, c),
        (4, d),
        (8, None),
    ]
    duplicate_rows = [
        (2, long_text),
        (5, long_text.replace("k", "K")),
        (3, a),
        (3, a),
        (None, c),
        (None, d),
        (9, " "),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, duplicate_rows + expected_rows, "doc_id bigint, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(collect_sorted(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        expected_rows, key=str
    )
