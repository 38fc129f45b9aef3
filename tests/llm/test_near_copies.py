import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from branchlens.llm.near_copies import (
    find_hamming_pairs,
    drop_near_duplicates,
    near_copy_report,
    simhash,
)
from tests.llm.corpus import make_docs_df, ascii_lower, prose, split_words
from tests.support import to_multiset, index_by


def plain_simhash(text, width=3):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + width] for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def drifting():
    """Return a chain of one-word edits, shuffled with unrelated, blank and duplicate texts."""
    words, texts = prose(1, 500).split(), []
    for step in range(60):
        words[7 * step] = f"edit{step}"
        texts.append(" ".join(words))
    texts += [prose(seed, 50) for seed in range(2, 12)] + [
        None,
        "",
        " \n",
        texts[0].upper(),
        texts[5],
    ]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [1, 3])
def test_simhash_matches_reference(spark, width):
    texts = [
        None,
        "",
        "\t",
        "One",
        "one  TWO",
        "a b c",
        "a b c d",
        "É\xa0é İ\x1cx y z",
        "a a a a a b",
    ]
    texts.append(prose(3, 33_000))
    docs = make_docs_df(spark, texts)
    actual = [
        value % 2**64 for (value,) in docs.select(simhash(docs.text, width)).collect()
    ]
    assert actual == [plain_simhash(text, width) for text in texts]


@pytest.mark.parametrize("distance, crowd", [(0, 256), (2, 16), (3, 256)])
def test_blocking_finds_all_hamming_pairs_in_skewed_buckets(
    as_if_large, distance, crowd
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(400)
    )
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    expected = {
        pair: 1
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    }
    fingerprints_df = as_if_large.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    assert to_multiset(find_hamming_pairs(fingerprints_df, distance, crowd)) == expected


def test_components_are_transitive_and_labelled_by_min_id(
    as_if_large, drifting, tmp_path
):
    make_docs_df(as_if_large, drifting).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(plain_simhash, drifting))
    labels = reference_components(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[label]).bit_count() > 2
        for doc_id, label in enumerate(labels)
    )
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", label): 1
        for doc_id, label in enumerate(labels)
    }
    assert to_multiset(near_copy_report(as_if_large, str(tmp_path))) == expected


def test_dedup_keeps_one_document_per_component(spark, drifting):
    deduped_rows = index_by(
        "doc_id", drop_near_duplicates(make_docs_df(spark, drifting))
    )
    labels = reference_components(list(map(plain_simhash, drifting)))
    assert {doc_id: row["text"] for doc_id, row in deduped_rows.items()} == {
        label: drifting[label] for label in labels
    }
