"""Test that workers release memory between language model shards."""

import sys

from trapline.llm.language_model import _left_cogroup


def test_task_releases_each_shard_after_yielding_it(spark):
    def count_extra_references(rows):
        lists = [next(rows)[1], ["held by nobody else"]]
        next(rows)
        yield sys.getrefcount(lists[0]) - sys.getrefcount(lists[1])

    shards_rdd = spark.sparkContext.parallelize(
        [(shard, "parcel") for shard in range(3)], 1
    )
    assert _left_cogroup(shards_rdd).mapPartitions(
        count_extra_references
    ).collect() == [0]
