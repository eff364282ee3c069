from cardflow.llm.lookup import look_up


def test_hot_and_rare_keys_find_their_values(spark):
    keys = [7] * 3000 + list(range(100, 2100)) + [None, 5]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row int, key int").repartition(6)
    values = rows.where("key <> 5").groupBy("key").count().selectExpr("key", "`count` as n", "key * 2 as double")
    found = look_up(rows, values, "key")
    assert found.columns == ["key", "row", "double"]
    assert sorted(tuple(r) for r in found.collect()) == sorted((k, i, 2 * k) for i, k in enumerate(keys) if k not in (None, 5))
    assert look_up(rows.limit(0), values.limit(0), "key").count() == 0
