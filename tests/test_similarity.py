"""Test that the similarity join matches a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from ledgerloom.operators.similarity import find_similar_pairs
from tests.support.compare import rows


@pytest.mark.parametrize(
    ("threshold", "bucket_rows"), [(0.75, 256), (0.75, 3), (0.4, 8), (1.0, 2)]
)
def test_no_pair_is_missed_when_buckets_are_split(spark, threshold, bucket_rows):
    rng = random.Random(4)
    token_sets = {
        f"s{n:03}": set(rng.sample("abcdefghijkl", rng.randrange(10)))
        for n in range(200)
    }
    jaccard_scores = {
        (a, b): len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b])
        for a, b in combinations(token_sets, 2)
        if token_sets[a] and token_sets[b]
    }
    input_rows = [(name, sorted(tokens)) for name, tokens in token_sets.items()]
    tokens_df = spark.createDataFrame(input_rows, "name string, tokens array<string>")
    assert rows(find_similar_pairs(tokens_df, threshold, bucket_rows)) == [
        (*pair, score) for pair, score in jaccard_scores.items() if score >= threshold
    ]
