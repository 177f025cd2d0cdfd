from needledrop.operators import quality


RULES = [
    {"table_name": "t", "column_name": "k", "rule": "unique"},
    {"table_name": "t", "column_name": "title", "rule": "not_null"},
    {"table_name": "child", "column_name": "k", "rule": "relationships", "parent_table": "t", "parent_column": "k"},
    {"table_name": "t", "column_name": "missing", "rule": "not_null"},
    {"table_name": "nope", "column_name": "k", "rule": "unique"},
    {"table_name": "t", "column_name": "k", "rule": "accepted_values"},
]


def test_seeded_violations_are_each_counted_once(spark):
    t = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None), ("c", "z")], "k string, title string")
    child = spark.createDataFrame([("a",), ("b",), ("orphan",), (None,)], "k string")
    report = {
        (r["table_name"], r["column_name"], r["rule"]): (r["violations"], r["passed"])
        for r in quality.audit({"t": t, "child": child}, RULES, spark).collect()
    }
    assert report[("t", "k", "unique")] == (1, False)
    assert report[("t", "title", "not_null")] == (1, False)
    assert report[("child", "k", "relationships")] == (1, False)
    assert report[("t", "missing", "not_null")] == (None, False)
    assert report[("nope", "k", "unique")] == (None, False)
    assert report[("t", "k", "accepted_values")] == (None, False)


def test_clean_table_passes(spark):
    t = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, title string")
    rules = RULES[:2]
    assert all(r["passed"] for r in quality.audit({"t": t}, rules, spark).collect())


def test_key_violations(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", 2), ("b", 3), (None, 4)], "k string, v int")
    r = quality.key_violations(df, "t", ["k"]).first()
    assert (r["duplicate_keys"], r["excess_rows"], r["null_keys"]) == (2, 3, 1)
    r2 = quality.key_violations(df, "t", ["k", "v"]).first()
    assert (r2["duplicate_keys"], r2["excess_rows"], r2["null_keys"]) == (1, 2, 1)


def test_spot_check(spark):
    reviews = spark.createDataFrame([("/r/1/", "One Two\n\nthree")], "review_url string, body string")
    checks = spark.createDataFrame(
        [("/r/1/", 2, ["One", "one"]), ("/r/1x/", None, ["a"]), ("/r/1/", None, [])][:2] + [("/r/2/", 5, [])],
        "url string, paragraphs int, snippets array<string>",
    )
    got = {r["url"]: r for r in quality.spot_check(reviews, checks).collect()}
    assert got["/r/1/"]["found"] and got["/r/1/"]["paragraphs_found"] == 2
    assert got["/r/1/"]["missing_snippets"] == ["one"] and not got["/r/1/"]["passed"]
    assert got["/r/1x/"]["missing_snippets"] == ["a"] and not got["/r/1x/"]["found"]
    assert got["/r/2/"]["paragraphs_ok"] is False


def test_failed_rules_are_signalled(spark, caplog):
    import pytest

    from needledrop.plans.build import AuditFailedError, signal_failures

    t = spark.createDataFrame([("a", "x"), ("a", "y")], "k string, title string")
    report = quality.audit({"t": t}, RULES[:2], spark)
    signal_failures(report, strict=False)
    assert "unique t.k (1)" in caplog.text
    with pytest.raises(AuditFailedError, match="unique t.k"):
        signal_failures(report, strict=True)
    signal_failures(report.where("passed"), strict=True)


def test_unknown_names_only(spark):
    assert [r["violations"] for r in quality.audit({}, RULES[:1], spark).collect()] == [None]
