import hashlib
import itertools

import numpy as np
import xxhash
from pyspark.sql import functions as F

from relscope.operators.components import connected_components
from relscope.llm.exact_dedup import exact_duplicates, split_buckets
from relscope.llm.golay import probe_indices, store_index
from relscope.llm.simhash import close_pairs, near_duplicates
from tests.llm.rows import ascii_lower, by_id, make_documents


def test_exact_duplicates_match_a_recount(spark):
    docs = make_documents(spark)
    texts = {row["doc_id"]: ascii_lower(row["text"]) for row in docs.collect()}
    found = by_id(exact_duplicates(docs, capacity=10))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        same = [other for other, value in texts.items() if value == text]
        row = found[doc_id]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), doc_id == max(same))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_of_repeated_rows_rows_without_id_and_no_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text_sha256"][:2], r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        ("3e", 0, 0, 1, True),
        ("ca", 0, 1, 3, False),
        ("ca", 1, 1, 3, True),
        ("ca", 1, 1, 3, True),
    ]
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_overfull_buckets_are_split(spark):
    # Nine keys begin with the bit 0, of which eight with 00; one begins with 1.
    keys = [(i << 50,) for i in range(8)] + [(1 << 62,), (-1,)]
    found = split_buckets(spark.createDataFrame(keys, "key long"), capacity=8).collect()
    assert {(row["depth"], row["bucket"]) for row in found} == {(2, 0), (2, 1 << 14), (1, 1 << 15)}


def test_values_one_bit_apart_share_a_golay_key():
    values = np.random.default_rng(3).integers(0, 1 << 23, 3000)
    for change in [0, *(1 << bit for bit in range(23))]:
        assert (probe_indices(values ^ change) == store_index(values)[:, None]).any(axis=1).all()


def test_close_pairs_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 63, 25, dtype=np.uint64) * np.uint64(2)
    near = [int(s) ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for s in seeds for n in (1, 2, 3, 3, 4)]
    prints = sorted({v - (1 << 64) if v >> 63 else v for v in [*map(int, seeds), *near]})
    expected = {(a, b) for a, b in itertools.combinations(prints, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len(expected) > 50


def test_keys_of_a_small_table_are_not_gathered_on_the_driver(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    plan = close_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_fingerprints_of_documents_are_not_gathered_on_the_driver(spark):
    plan = near_duplicates(make_documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_components_of_chains_rings_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 140), (140, 120), (120, 100)] + [(200, i) for i in range(201, 220)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges + [(7, 7), (1, 0)], "a long, b long")).collect()))
    assert found == {i: 0 for i in range(31)} | {100: 100, 120: 100, 140: 100} | {i: 200 for i in range(200, 220)}


def slow_fingerprint(text):
    words = ascii_lower(text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_a_search_over_all_pairs(spark):
    docs = make_documents(spark)
    prints = {row["doc_id"]: slow_fingerprint(row["text"]) for row in docs.collect()}
    found = by_id(near_duplicates(docs))
    component = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a, b in itertools.product(prints, prints):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = min(component[a], component[b])
    assert {i: (row["fingerprint"], row["component_id"]) for i, row in found.items()} == {
        i: (f"{prints[i]:016x}", component[i]) for i in prints
    }
    assert near_duplicates(docs.limit(0)).count() == 0
