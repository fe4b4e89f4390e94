from tillstone.llm.frames import bounded_sample, maybe_among


def test_bitmap_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS path_hash")
    keys_df = df.filter("id % 10 = 0")
    matched_ids = [
        row.id for row in maybe_among(df, keys_df.union(keys_df), "path_hash").collect()
    ]
    assert set(range(0, 20_000, 10)) <= set(matched_ids) and len(matched_ids) < 2010
    assert maybe_among(df, keys_df.limit(0), "path_hash").isEmpty()


def test_bounded_sample_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(
            spark.range(5000).repartition(num_partitions), "id", 100, seed=1
        ).collect()
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 100
    assert bounded_sample(spark.range(30), "id", 100, seed=1).count() == 30
