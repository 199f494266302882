"""What the key checks carry through their shuffles, where every row of every table passes."""

from collections import Counter

from staffline.operators.integrity import check_load_keys, check_unique_keys, repeated_key_rows
from staffline.schema import HR_TABLES


def shuffled_names(spark, check):
    """The shuffles of a check that deal rows by the name of their table or columns."""
    found = check({spec.name: spark.createDataFrame([], spec.struct) for spec in HR_TABLES})
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert shuffles
    return [line for line in shuffles if "table_name" in line or "column_name" in line]


def test_unique_keys_are_shuffled_without_names(spark):
    assert shuffled_names(spark, check_unique_keys) == []


def test_load_keys_are_shuffled_without_names(spark):
    assert shuffled_names(spark, check_load_keys) == []


def test_keys_of_a_large_table_are_counted_by_more_tasks(spark):
    """The rows that a task holds do not grow with the table, and a key in half of the rows is found whole."""
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Made-up keys: one in every other row, one in no two rows, and pairs.
    rows = [(i, 0 if i % 2 else i // 4 if i < 200 else i) for i in range(400)]
    table = spark.createDataFrame(rows, "id bigint, code bigint")
    named = table.selectExpr("id", "concat('N', code) AS name")
    found = repeated_key_rows([("t", ("code",), table), ("t", ("name",), named)], task_rows=400 // (5 * own))
    sizes = Counter(code for _, code in rows)
    expected = {(column, i, sizes[code]) for i, code in rows if sizes[code] > 1 for column in ("code", "name")}
    assert {(r["column_name"], r["row_key"], r["group_size"]) for r in found.collect()} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert f", {400 // (400 // (5 * own))}), REPARTITION_BY_NUM" in plan and "SortMergeJoin" not in plan
