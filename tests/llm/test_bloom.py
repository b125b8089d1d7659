import numpy as np
import pyarrow as pa
import pytest

from crosswake.llm.bloom import MAX_BYTES, build_filter, probe_filter


def hashes(count, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


@pytest.mark.parametrize("max_bytes, false_share", [(MAX_BYTES, 3e-5), (2**15, 0.2)])
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, max_bytes, false_share
):
    present = hashes(50_000, 0)
    absent = hashes(1_000_000, 1)
    bloom_filter = build_filter(
        spark.createDataFrame(pa.table({"hash": np.tile(present, 2)})), max_bytes
    )
    assert bloom_filter.nbytes <= min(max_bytes, 5 * len(present))
    assert len(probe_filter(bloom_filter, present)) == len(present)
    assert len(probe_filter(bloom_filter, absent)) <= false_share * len(absent)


def test_empty_filter_matches_nothing(spark):
    bloom_filter = build_filter(spark.createDataFrame([], "hash long"))
    assert len(probe_filter(bloom_filter, hashes(100, 0))) == 0
