from powerloom.llm.sharding import assign_shards


def test_small_groups_stay_whole_beside_a_hot_text(spark):
    rows = [(i, f"text {i % 1500}") for i in range(4500)] + [(5000 + i, "hot") for i in range(4000)] + [(10000 + i, f"alone {i}") for i in range(3500)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 10).toPandas()
    assert got["shard"].value_counts().agg(lambda n: n.max() - n.min()) <= 1
    split = got[got["doc_id"] < 5000].groupby("text_crc32")["shard"].nunique() > 1
    assert split.mean() < 0.01
