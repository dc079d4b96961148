from edgeloom.operators.node_numbers import number_nodes, to_names, to_numbers


def test_numbers_follow_the_names_order_and_lead_back(spark):
    pairs = [("b", "é"), ("a", "b"), ("😀", "Z"), ("b", "b")]
    df = spark.createDataFrame([*pairs, ("a", None)], "a string, b string")
    numbers = number_nodes(df)
    assert [r.name for r in numbers.orderBy("number").collect()] == sorted({n for p in pairs for n in p}, key=str.encode)
    back = to_names(to_numbers(df, numbers), numbers, ["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(pairs)
