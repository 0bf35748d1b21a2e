"""Test that MinHash fingerprints estimate the Jaccard similarity of shingle sets."""

from hashlib import sha256
from itertools import count

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from ledgerloom.llm.fingerprints import MinHash, as_hex, compare_versions
from ledgerloom.llm.shingles import SEED, avalanche_mix
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, split_words, make_texts_df
from tests.support.compare import rows


def jaccard(left_text, right_text):
    left, right = (
        {*zip(*(text.split()[n:] for n in range(5)))}
        for text in (left_text, right_text)
    )
    return len(left & right) / len(left | right)


def reference_bins(text, num_bins=256):
    """Compute the stored byte of each MinHash bin, one shingle and one bin at a time."""

    def mix_hash(value):
        return int(avalanche_mix(np.array([value % 2**64], np.uint64))[0])

    def get_bin(value):
        return (value >> 32) * num_bins >> 32

    words = split_words((text or "").encode().lower().decode())
    min_hashes = {}
    for start in range(max(len(words) - 4, bool(words))):
        value = xxhash.xxh64_intdigest(
            " ".join(words[start : start + 5]).encode(), SEED
        )
        min_hashes[get_bin(value)] = min(value, min_hashes.get(get_bin(value), value))

    def densify(bin_index):
        probes = (
            get_bin(mix_hash(bin_index + 1 << 32 | attempt)) for attempt in count()
        )
        return min_hashes[
            (
                bin_index
                if bin_index in min_hashes
                else next(p for p in probes if p in min_hashes)
            )
        ]

    return bytes(
        mix_hash(densify(n) + n) % 256 if min_hashes else 0 for n in range(num_bins)
    )


def test_fingerprints_and_similarity_match_reference(spark):
    def to_hex(signature):
        return "".join(
            signature[n : n + 8][::-1].hex() for n in range(0, len(signature), 8)
        )

    def expected_similarity(left, right):
        match_rate = np.mean(
            [a == b for a, b in zip(reference_bins(left), reference_bins(right))]
        )
        return pytest.approx(max((match_rate - 1 / 256) / (1 - 1 / 256), 0))

    texts = [
        None,
        "Two  WORDS",
        generate_text(1, 20),
        generate_text(2, 300),
        generate_text(3, 5000),
    ]
    docs = [
        (n, text, f"{text} {generate_text(9, 40)}", generate_text(2, 200))
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        docs, "doc_id long, text string, edited string, next_text string"
    )
    assert rows(compare_versions(df).drop("n_chars")) == [
        (
            n,
            sha256(edited.encode()).hexdigest(),
            *(to_hex(reference_bins(version)) for version in (text, edited)),
            *(expected_similarity(text, other) for other in (edited, control)),
        )
        for n, text, edited, control in docs
    ]


def estimate_similarities(spark, minhash, pairs):
    df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = df.select(
        *(minhash.fingerprint(name).alias(name) for name in df.columns)
    )
    return np.array(
        [
            row[0]
            for row in fingerprints_df.select(
                minhash.likeness("one", "other")
            ).collect()
        ]
    )


# Short texts need densification in nearly all bins, and few bits make hash collisions common.
@pytest.mark.parametrize(("words", "bits"), [(12, 8), (12, 1), (80, 2), (2000, 8)])
def test_estimates_are_unbiased_with_low_variance(spark, words, bits):
    def make_pair(seed):
        shared = generate_text(seed, words * (5 + seed % 5) // 10)
        return tuple(
            f"{shared} {generate_text(f'{side}{seed}', words // 4)}" for side in "ab"
        )

    pairs = [make_pair(seed) for seed in range(200)]
    errors = estimate_similarities(spark, MinHash(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015
    assert errors.std() < (0.08 if bits == 1 else 0.05)


def test_unrelated_texts_have_low_similarity_even_with_single_shingle(spark):
    pairs = [(f"word{n}", f"other{n}") for n in range(300)]
    pairs += [("", "word"), (generate_text(1, 200_000), "")]
    similarities = estimate_similarities(spark, MinHash(), pairs)
    assert similarities.min() == 0 and similarities.max() < 0.03


def test_identical_shingles_have_similarity_one(spark):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("Two\n WORDS", "two words"),
    ]
    assert set(estimate_similarities(spark, MinHash(), pairs)) == {1.0}


def test_fingerprint_depends_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(60))]
    docs = [(doc_id, text) for doc_id in (None, 1, 1) for text in texts]
    df = make_texts_df(spark, docs, ["fingerprint"])
    fingerprints = rows(df.select("text", as_hex(MinHash().fingerprint("text"))))
    assert len(fingerprints) == len(docs) and len(set(fingerprints)) == len(set(texts))
    assert dict(fingerprints)[None] == "0" * 512


def test_null_fingerprints_and_empty_tables(spark):
    null_fingerprint = lit(None).cast("array<long>")
    assert rows(
        spark.range(1).select(MinHash().likeness(null_fingerprint, null_fingerprint))
    ) == [(None,)]
    assert rows(make_texts_df(spark, []).select(MinHash().fingerprint("text"))) == []


def test_rejects_settings_incompatible_with_bit_packing():
    with pytest.raises(ValueError):
        MinHash(bins=10, bits=4)
