import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderloom.llm.sharding import plan_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_df


def make_skewed_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [f"{n} " + "é" * int(rng.paretovariate(1.5) * 10) for n in range(400)]
    return [(n, rng.choice(texts)) for n in range(600)]


def compute_optimal_capacity(rows: list[tuple], num_shards: int) -> int:
    """Minimize the largest shard size over all contiguous splits of the groups, using dynamic programming."""
    group_sizes = Counter()
    for _, text, *_ in rows:
        group_sizes[hashlib.sha256((text or "").encode()).hexdigest()] += (
            len((text or "").encode()) + 8
        )
    digests = sorted(
        group_sizes,
        key=lambda digest: (
            group_sizes[digest] <= group_sizes.total() // num_shards,
            digest,
        ),
    )
    min_capacity = prefix_sums = np.cumsum([0, *map(group_sizes.get, digests)])
    for _ in range(num_shards - 1):
        min_capacity = np.array(
            [
                np.maximum(min_capacity[: i + 1], end - prefix_sums[: i + 1]).min()
                for i, end in enumerate(prefix_sums)
            ]
        )
    return min_capacity[-1]


def shard_sizes(manifest: list) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots and offsets are contiguous."""
    sizes = []
    for _, rows in groupby(
        sorted(manifest, key=lambda row: (row.shard, row.slot)), lambda row: row.shard
    ):
        rows = list(rows)
        *offsets, size = accumulate((row.size for row in rows), initial=0)
        assert [(row.slot, row.byte_offset) for row in rows] == list(enumerate(offsets))
        sizes.append(size)
    return sizes


@pytest.mark.parametrize(("shards", "summary_rows"), [(1, 8192), (5, 24), (24, 8192)])
def test_shard_boundaries_minimize_largest_shard(
    spark, as_if_large, shards, summary_rows
):
    rows = make_skewed_rows(shards)
    plan = plan_shards(make_df(spark, rows), shards, summary_rows=summary_rows)
    manifest = plan.manifest().collect()
    sizes = shard_sizes(manifest)
    assert len(sizes) == shards and max(
        sizes
    ) == plan.capacity == compute_optimal_capacity(rows, shards)
    assert len({(rows[row.doc_id][1], row.shard) for row in manifest}) == len(
        {text for _, text in rows}
    )


def test_oversized_group_gets_own_shard_and_others_stay_balanced(spark, as_if_large):
    rows = [(n, "copy" if n % 3 == 0 else f"{n:04}") for n in range(900)]
    assert shard_sizes(plan_shards(make_df(spark, rows), 7).manifest().collect()) == [
        3600,
        *[1200] * 6,
    ]


def test_edge_case_rows_and_more_shards_than_groups(spark):
    manifest = plan_shards(make_df(spark, EDGE_CASE_ROWS), 24).manifest()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows(manifest.select("doc_id", "size", "text_crc32"), expected)
    assert len(shard_sizes(manifest.collect())) == len({text for _, text in encoded})
    assert not re.search(
        "Python|Arrow|RDD", manifest._jdf.queryExecution().executedPlan().toString()
    )


def test_written_files_match_manifest(spark, as_if_large, tmp_path):
    documents = make_df(spark, make_skewed_rows(0))
    plan = plan_shards(documents, 3)
    plan.write(str(tmp_path / "shards"))
    manifest = plan.manifest().orderBy("slot").collect()
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert written_ids == [row.doc_id for row in manifest if row.shard == shard]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard"),
        documents.drop("shard"),
    )


def test_empty_table(spark):
    plan = plan_shards(make_df(spark, []), 24)
    assert plan.capacity == 0 and plan.manifest().isEmpty()
