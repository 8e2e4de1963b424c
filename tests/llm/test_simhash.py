from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from gustline.llm.components import connected_components
from gustline.llm.jobs import near_copies
from gustline.llm.simhash import find_near_duplicates, find_spanning_edges
from tests.llm.corpus import (
    make_documents_df,
    filter_rows_with_id,
    edge_case_documents,
    generate_text,
)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_near_copies_job_matches_all_pairs_comparison(spark, tmp_path):
    words = generate_text(1, 400).split()
    rows = edge_case_documents() + [(15, "ÉA"), (16, "Éa"), (17, "éa")]
    for step in range(60):
        words[step * 6] = "changed"
        rows.append((200 - step, " ".join(words)))
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in filter_rows_with_id(rows)
    }
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(fingerprints, near_pairs)
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 2
        for i, root in roots.items()
    )
    expected = sorted(
        (i, f"{fingerprints[i]:016x}", roots[i]) for i, _ in filter_rows_with_id(rows)
    )
    assert sorted(map(tuple, near_copies(spark, str(tmp_path)).collect())) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_spanning_edges_preserve_connected_components(spark, distance):
    rng = random.Random(distance)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(48, 64), 6)) for _ in range(120)
    }
    fingerprints |= {value ^ 1 << rng.randrange(64) for value in fingerprints}
    signed = {value - (value >> 63 << 64): value for value in fingerprints}
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    edges = [tuple(edge) for edge in find_spanning_edges(df, distance).collect()]
    pairs = combinations(signed, 2)
    near_pairs = [
        (a, b) for a, b in pairs if (signed[a] ^ signed[b]).bit_count() <= distance
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, near_pairs)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 600)), (700, 700)]
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = {n: 0 for n in range(1, 200)} | {n: 500 for n in (*range(501, 600), 999)}
    assert sorted(map(tuple, result)) == sorted(expected.items())


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
