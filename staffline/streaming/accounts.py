"""Link new accounts to their employee while both arrive as streams.

An account can come before the employee it names. It is then held, and linked
when the employee follows in time or given up when the wait is over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.schema import EMPLOYEES, USER_ACCOUNTS
from staffline.sources.store import new_run_folder, write_table
from staffline.sources.tables import table_path
from staffline.streaming.state import run_to_state, table_stream

LONGEST_WAIT_HOURS = 12
# Tasks that share the accounts of one employee; each of them hears of the employee.
SHARES = 2
# Rows may come in any order within this time. Nothing is given up for good before it has passed.
ANY_ORDER = "36500 days"


def link_accounts(spark: SparkSession, accounts_path: str, employees_path: str, run_folder: str, disorder: str = ANY_ORDER) -> DataFrame:
    """Process what has arrived since the last run in ``run_folder``; return every account's outcome so far.

    An account is linked ``at_once``, or has ``waited`` up to
    ``LONGEST_WAIT_HOURS``, or has ``timed_out``; ``waiting`` accounts are
    still held. Rows that come more than ``disorder`` after newer ones of
    either table are lost, and a wait ends for good only after that time.

    The outer join of the two streams keeps the accounts without an employee
    until one comes in time, and gives them up when the wait is over. It keeps
    every employee, as accounts may follow at any time.
    """
    accounts = (
        table_stream(spark, accounts_path, USER_ACCOUNTS)
        .withWatermark("created_at", disorder)
        .filter("employee_id IS NOT NULL")
        .select("id", "employee_id", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int").alias("share"), F.col("created_at").alias("came"))
    )
    employees = (
        table_stream(spark, employees_path, EMPLOYEES)
        .withWatermark("created_at", disorder)
        .select(F.col("id").alias("_employee"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"), F.col("created_at").alias("arrived"))
    )
    in_time = F.expr(f"employee_id = _employee AND share = _share AND arrived <= came + INTERVAL {LONGEST_WAIT_HOURS} HOURS")
    judged = accounts.join(employees, in_time, "left").select("id", "employee_id", "came", "arrived", F.lit(True).alias("settled"))
    held = accounts.select("id", "employee_id", "came", F.lit(None).cast("timestamp").alias("arrived"), F.lit(False).alias("settled"))
    # A settled outcome counts, whichever batch it came in; of several arrivals of an employee the first.
    newest = F.struct("settled", -F.unix_micros("arrived"))
    state = run_to_state(held.unionByName(judged), ["id"], run_folder, newest, mode="append")
    outcome = (
        F.when(~F.col("settled"), "waiting")
        .when(F.col("arrived").isNull(), "timed_out")
        .when(F.col("arrived") <= F.col("came"), "at_once")
        .otherwise("waited")
    )
    linked_at = F.when(F.col("arrived").isNotNull(), F.greatest("arrived", "came"))
    return state.select("id", "employee_id", outcome.alias("outcome"), linked_at.alias("linked_at"))


def link_waiting_accounts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both tables to their end, write the accounts with the links that hold, and return each outcome.

    Nobody else comes after the end, so accounts that still wait have timed out.
    """
    run = new_run_folder(spark, "link_waiting_accounts_stream")
    paths = table_path(folder, "user_accounts"), table_path(folder, "employees")
    found = link_accounts(spark, *paths, run)
    over = F.when(F.col("outcome") == "waiting", "timed_out").otherwise(F.col("outcome"))
    outcomes = write_table(found.withColumn("outcome", over), run, "outcomes")
    given_up = outcomes.filter("outcome = 'timed_out'").select("id", F.lit(True).alias("_given_up"))
    accounts = spark.read.parquet(paths[0])
    linked = accounts.join(given_up, "id", "left").withColumn("employee_id", F.when(F.col("_given_up").isNull(), F.col("employee_id")))
    write_table(linked.select(*accounts.columns), run, "user_accounts")
    return outcomes


LINK_WAITING_ACCOUNTS_SQL = """
SELECT a.id, a.employee_id,
       CASE WHEN e.arrived <= a.created_at THEN 'at_once' WHEN e.arrived <= a.created_at + INTERVAL 12 HOUR THEN 'waited' ELSE 'timed_out' END AS outcome,
       CASE WHEN e.arrived <= a.created_at + INTERVAL 12 HOUR THEN greatest(e.arrived, a.created_at) END AS linked_at
FROM user_accounts a LEFT JOIN (SELECT id, min(created_at) AS arrived FROM employees GROUP BY id) e ON e.id = a.employee_id
WHERE a.employee_id IS NOT NULL
"""
