"""The staff feed and the people tables it drives: employees and login accounts.

Feed messages may be redelivered (identical rows count once), arrive late,
and spell emails and department names differently; text compares ignoring
case and accents with white space significant. Rows apply in ``change_seq``
order. Lookups resolve the feed's distinct values against the dimension
first and join the answers back on the exact stored text, so the collated
comparison runs on few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.text import email_key, folded, normalised_status, same_text, sorted_problems
from staffline.operators.blocks import BLOCK_BITS, in_disorder, with_run_number
from staffline.operators.merge import append_with_ids, insert_if_absent, lookup_by_name
from staffline.operators.ordered import count_later_but_earlier
from staffline.plans.common import AS_OF, NOW, tables
from staffline.schema import SPECS
from staffline.sources.store import Added, checkpointed, new_run_folder, save, write_table

FEED_COLUMNS = SPECS["staff_changes"].column_names


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per distinct message with ``copies``, the number of deliveries."""
    return feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_staff_changes(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_feed(tables(spark, folder, "staff_changes")["staff_changes"])


DEDUPE_STAFF_CHANGES_SQL = """
SELECT change_seq, email, first_name, last_name, department_name, role_name, username, password_hash,
       manager_email, status, hire_date, changed_at, received_at, count(*)::BIGINT AS copies
FROM staff_changes GROUP BY ALL
"""


STATE = ("department_name", "role_name", "manager_email", "status")


def state_periods(feed: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row per period in which a person's department, role, manager and status stayed the same.

    Messages follow ``change_seq``; a state that returns later starts a new
    period, and the last period of a person is open. A person's messages are
    numbered in blocks, so nobody's history has to fit into one task.
    """
    rows = feed.distinct().select(
        email_key("email").alias("email_key"), "change_seq", "changed_at", *[F.lower(F.trim(c)).alias(c) for c in STATE]
    )
    numbered = with_run_number(rows, ["email_key"], "change_seq", list(STATE), "period", "begins", block_bits)
    # The message that begins a period also ends the one before.
    nothing = F.lit(None)
    own = F.struct("period", F.struct("change_seq", "changed_at", *STATE).alias("message"), nothing.cast("timestamp").alias("ended"))
    before = F.struct((F.col("period") - 1).alias("period"), nothing.alias("message"), F.col("changed_at").alias("ended"))
    told = numbered.select("email_key", F.inline(F.when(F.col("begins") & (F.col("period") > 1), F.array(own, before)).otherwise(F.array(own))))
    periods = told.groupBy("email_key", "period").agg(
        F.min("message").alias("first"), F.max("ended").alias("valid_to"), F.count("message").alias("messages")
    )
    return periods.select("email_key", "period", *[f"first.{c}" for c in STATE], F.col("first.changed_at").alias("valid_from"), "valid_to", "messages")


def staff_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history table and return it."""
    history = state_periods(tables(spark, folder, "staff_changes")["staff_changes"])
    return write_table(history, new_run_folder(spark, "staff_history"), "staff_history")


STAFF_HISTORY_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM staff_changes
), texts AS (
  SELECT lower(trim(email)) AS email_key, change_seq, changed_at, lower(trim(department_name)) AS department_name,
         lower(trim(role_name)) AS role_name, lower(trim(manager_email)) AS manager_email, lower(trim(status)) AS status
  FROM rows
), marked AS (
  SELECT *, row_number() OVER w AS n, lag(department_name) OVER w AS d, lag(role_name) OVER w AS r,
         lag(manager_email) OVER w AS m, lag(status) OVER w AS s
  FROM texts WINDOW w AS (PARTITION BY email_key ORDER BY change_seq)
), numbered AS (
  SELECT *, sum(CASE WHEN n = 1 OR d IS DISTINCT FROM department_name OR r IS DISTINCT FROM role_name
                       OR m IS DISTINCT FROM manager_email OR s IS DISTINCT FROM status THEN 1 ELSE 0 END)
            OVER (PARTITION BY email_key ORDER BY change_seq) AS period
  FROM marked
), periods AS (
  SELECT email_key, period, min(department_name) AS department_name, min(role_name) AS role_name,
         min(manager_email) AS manager_email, min(status) AS status, arg_min(changed_at, change_seq) AS valid_from, count(*) AS messages
  FROM numbered GROUP BY email_key, period
)
SELECT email_key, period::BIGINT AS period, department_name, role_name, manager_email, status, valid_from,
       lead(valid_from) OVER (PARTITION BY email_key ORDER BY period) AS valid_to, messages
FROM periods
"""


def late_messages(feed: DataFrame) -> DataFrame:
    """Messages that arrived after a newer change of the same person had arrived.

    ``overtaken_by`` counts the person's messages with a higher
    ``change_seq`` and a strictly earlier ``received_at``; a message is late
    when that count is positive. The count is formed without pairing
    messages and without putting one person into one task, so a person who
    owns much of the feed still spreads over the cluster. Messages that
    neither overtook nor were overtaken are left out before.
    """
    msgs = feed.select("change_seq", email_key("email").alias("email_key"), "received_at").distinct()
    mixed = checkpointed(in_disorder(msgs, ["email_key"], "change_seq", "received_at"))
    counted = count_later_but_earlier(mixed, ["email_key"], "change_seq", "received_at", "overtaken_by")
    return counted.filter(F.col("overtaken_by") > 0).select("change_seq", "email_key", "received_at", "overtaken_by")


def late_staff_changes(spark: SparkSession, folder: str) -> DataFrame:
    return late_messages(tables(spark, folder, "staff_changes")["staff_changes"])


LATE_STAFF_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT change_seq, lower(trim(email)) AS email_key, received_at FROM staff_changes)
SELECT a.change_seq, a.email_key, a.received_at, count(DISTINCT b.change_seq)::BIGINT AS overtaken_by
FROM m a JOIN m b ON a.email_key = b.email_key AND b.change_seq > a.change_seq AND b.received_at < a.received_at
GROUP BY 1, 2, 3
"""


def department_resolution(feed: DataFrame, departments: DataFrame) -> DataFrame:
    """Feed department names matching no department or several."""
    names = feed.filter(F.col("department_name").isNotNull()).groupBy("department_name").agg(
        F.countDistinct("change_seq").alias("messages")
    )
    resolved = lookup_by_name(names, "department_name", departments)
    return (
        names.join(resolved, "department_name")
        .filter(F.col("matches") != 1)
        .select(
            "department_name",
            F.when(F.col("matches") == 0, F.lit("unknown")).otherwise(F.lit("ambiguous")).alias("problem"),
            F.col("matches").cast("bigint"),
            F.col("messages").cast("bigint"),
        )
    )


def feed_department_resolution(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "staff_changes", "departments")
    return department_resolution(t["staff_changes"], t["departments"])


# ---------------------------------------------------------------- employees from the feed


def resolve_feed(feed: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct feed rows with department and employee matches attached.

    Adds ``dept_matches``, ``department_id`` (when exactly one matches),
    ``emp_matches`` and ``employee_id`` (when exactly one matches).
    """
    rows = feed.distinct()
    depts = lookup_by_name(rows, "department_name", departments).select(
        "department_name", F.col("matches").alias("dept_matches"), F.col("match_id").alias("_dept_id")
    )
    emails = lookup_by_name(rows, "email", employees, "email").select(
        "email", F.col("matches").alias("emp_matches"), F.col("match_id").alias("_emp_id")
    )
    j = rows.join(depts, "department_name", "left").join(emails, "email", "left")
    return j.select(
        *FEED_COLUMNS,
        F.coalesce("dept_matches", F.lit(0)).alias("dept_matches"),
        F.when(F.col("dept_matches") == 1, F.col("_dept_id")).alias("department_id"),
        F.coalesce("emp_matches", F.lit(0)).alias("emp_matches"),
        F.when(F.col("emp_matches") == 1, F.col("_emp_id")).alias("employee_id"),
    )


def apply_staff_feed(
    employees: DataFrame, departments: DataFrame, feed: DataFrame, now: dt.datetime = NOW, as_of: dt.date = AS_OF
) -> tuple[DataFrame, DataFrame]:
    """(employees after the feed, set-aside feed rows with ``reason``)."""
    r = resolve_feed(feed, employees, departments)
    reason = F.when(F.col("dept_matches") > 1, F.lit("ambiguous_department")).when(F.col("emp_matches") > 1, F.lit("ambiguous_email"))
    r = checkpointed(r.withColumn("reason", reason))
    aside = r.filter(F.col("reason").isNotNull())
    ok = r.filter(F.col("reason").isNull())

    moves = ok.filter(F.col("emp_matches") == 1).groupBy(F.col("employee_id").alias("_eid")).agg(
        F.max_by("department_id", "change_seq").alias("_new_dept")
    )
    cur = employees.join(moves, employees["id"] == moves["_eid"], "left")
    moved = F.col("_eid").isNotNull()
    new_dept = F.when(moved, F.col("_new_dept")).otherwise(F.col("department_id"))
    changed = moved & ~F.col("department_id").eqNullSafe(F.col("_new_dept"))
    updated = cur.select(
        *[
            new_dept.alias(c) if c == "department_id" else F.when(changed, F.lit(now)).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
            for c in employees.columns
        ]
    )

    hires = ok.filter(F.col("emp_matches") == 0).groupBy(folded("email").alias("_key")).agg(
        F.min_by(F.struct("first_name", "last_name", "email"), "change_seq").alias("_first"),
        F.max_by("department_id", "change_seq").alias("department_id"),
        F.min("change_seq").alias("_first_seq"),
    )
    rows = hires.select(
        "_first_seq",
        F.col("_first.first_name").alias("first_name"),
        F.col("_first.last_name").alias("last_name"),
        F.col("_first.email").alias("email"),
        F.lit(as_of).alias("hire_date"),
        F.col("department_id").cast("bigint"),
        F.lit(None).cast("bigint").alias("manager_id"),
        F.lit("ACTIVE").alias("status"),
        F.lit(now).alias("created_at"),
        F.lit(now).alias("updated_at"),
    )
    added = append_with_ids(employees, rows, ["_first_seq"]).select(*employees.columns)
    return updated.unionByName(added), aside.select(*FEED_COLUMNS, "reason")


def load_named_staff(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "employees", "departments", "staff_changes")
    out, aside = apply_staff_feed(t["employees"], t["departments"], t["staff_changes"])
    written = save(spark, folder, "load_named_staff", {"employees": out, "staff_changes_set_aside": aside})
    return written["employees"]


# ---------------------------------------------------------------- accounts from the feed


def apply_account_feed(
    accounts: DataFrame, employees: DataFrame, roles: DataFrame, feed: DataFrame, now: dt.datetime = NOW
) -> tuple[DataFrame, DataFrame]:
    """(accounts after the feed's account rows, set-aside rows with ``reason``).

    A row matches accounts on username, on email, or on its employee's id;
    each key is a separate equi-join and the matches are unioned, so no
    OR-join turns into a nested loop.
    """
    rows = feed.filter(F.col("username").isNotNull() & F.col("password_hash").isNotNull()).distinct()
    role_l = lookup_by_name(rows, "role_name", roles).select("role_name", F.col("matches").alias("role_matches"), F.col("match_id").alias("_role"))
    emp_l = lookup_by_name(rows, "email", employees, "email").select("email", F.col("matches").alias("emp_matches"), F.col("match_id").alias("_emp"))
    r = rows.join(role_l, "role_name", "left").join(emp_l, "email", "left").select(
        *FEED_COLUMNS,
        F.when(F.col("role_matches") == 1, F.col("_role")).alias("role_id"),
        F.when(F.col("emp_matches") == 1, F.col("_emp")).alias("employee_id"),
        (F.coalesce(F.col("role_matches"), F.lit(0)) > 1).alias("_bad_role"),
        (F.coalesce(F.col("emp_matches"), F.lit(0)) > 1).alias("_bad_emp"),
    )
    acc = accounts.select(F.col("id").alias("_acc"), F.col("username").alias("_au"), F.col("email").alias("_ae"), F.col("employee_id").alias("_aemp"))
    by_user = r.join(acc, folded(r["username"]) == folded(acc["_au"])).select("change_seq", "_acc")
    by_mail = r.join(acc, folded(r["email"]) == folded(acc["_ae"])).select("change_seq", "_acc")
    by_emp = r.filter(F.col("employee_id").isNotNull()).join(acc, F.col("employee_id") == F.col("_aemp")).select("change_seq", "_acc")
    hits = by_user.unionByName(by_mail).unionByName(by_emp).groupBy("change_seq").agg(
        F.countDistinct("_acc").alias("_n_acc"), F.min("_acc").alias("_acc")
    )
    r = r.join(hits, "change_seq", "left").withColumn("_n_acc", F.coalesce("_n_acc", F.lit(0)))
    reason = (
        F.when(F.col("_bad_role"), F.lit("ambiguous_role"))
        .when(F.col("_bad_emp"), F.lit("ambiguous_employee"))
        .when(F.col("_n_acc") > 1, F.lit("ambiguous_account"))
    )
    r = checkpointed(r.withColumn("reason", reason))

    # New rows: one account per username; rows sharing only one of username or email are set aside.
    fresh = r.filter(F.col("reason").isNull() & (F.col("_n_acc") == 0))
    per_user = fresh.groupBy(folded("username").alias("_uk")).agg(F.countDistinct(folded("email")).alias("_emails"))
    per_mail = fresh.groupBy(folded("email").alias("_ek")).agg(F.countDistinct(folded("username")).alias("_users"))
    fresh_flags = (
        fresh.select("change_seq", folded("username").alias("_uk"), folded("email").alias("_ek"))
        .join(per_user, "_uk")
        .join(per_mail, "_ek")
        .select("change_seq", ((F.col("_emails") > 1) | (F.col("_users") > 1)).alias("_split"))
    )
    r = r.join(fresh_flags, "change_seq", "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("_split"), F.lit("conflicting_new_account")))
    )
    aside = r.filter(F.col("reason").isNotNull())
    ok = r.filter(F.col("reason").isNull())

    last = F.struct("role_id", "password_hash", "employee_id")
    upd = ok.filter(F.col("_n_acc") == 1).groupBy("_acc").agg(F.max_by(last, "change_seq").alias("_last"))
    cur = accounts.join(upd, accounts["id"] == upd["_acc"], "left")
    hit = F.col("_acc").isNotNull()
    updated = cur.select(
        *[
            F.when(hit, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) if c in ("role_id", "password_hash", "employee_id")
            else F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "is_active"
            else F.col(c)
            for c in accounts.columns
        ]
    )
    new = ok.filter(F.col("_n_acc") == 0).groupBy(folded("username").alias("_uk")).agg(
        F.min_by(F.struct("username", "email"), "change_seq").alias("_first"),
        F.max_by(last, "change_seq").alias("_last"),
        F.min("change_seq").alias("_first_seq"),
    )
    rows_new = new.select(
        "_first_seq",
        F.col("_first.username").alias("username"),
        F.col("_first.email").alias("email"),
        F.col("_last.password_hash").alias("password_hash"),
        F.col("_last.role_id").cast("bigint").alias("role_id"),
        F.col("_last.employee_id").cast("bigint").alias("employee_id"),
        F.lit(True).alias("is_active"),
        F.lit(now).alias("created_at"),
    )
    added = append_with_ids(accounts, rows_new, ["_first_seq"]).select(*accounts.columns)
    return updated.unionByName(added), aside.select(*FEED_COLUMNS, "reason")


def load_named_staff_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "user_accounts", "employees", "access_roles", "staff_changes")
    out, aside = apply_account_feed(t["user_accounts"], t["employees"], t["access_roles"], t["staff_changes"])
    written = save(spark, folder, "load_named_staff_accounts", {"user_accounts": out, "staff_changes_set_aside": aside})
    return written["user_accounts"]


# ---------------------------------------------------------------- roster and provisioning

# Placeholder roster: department by number % 4.
ROSTER_DEPARTMENTS = ("Engineering", "Human Resources", "Finance", "Operations")


def numbered_roster(spark: SparkSession, employees: DataFrame, departments: DataFrame, n: int = 100, now: dt.datetime = NOW) -> DataFrame:
    """Placeholder employees 1..n whose email is new, with their departments."""
    ks = spark.range(1, n + 1).select(F.col("id").alias("k"))
    cand = ks.select(
        "k",
        F.concat(F.lit("Emp"), F.col("k").cast("string")).alias("first_name"),
        F.concat(F.lit("User"), F.col("k").cast("string")).alias("last_name"),
        F.concat(F.lit("emp"), F.col("k").cast("string"), F.lit("@example.com")).alias("email"),
        (F.col("k") % 4).cast("int").alias("_slot"),
    )
    slots = spark.createDataFrame(list(enumerate(ROSTER_DEPARTMENTS)), "_slot int, _dname string")
    dept_ids = slots.join(departments, folded(slots["_dname"]) == folded(departments["name"]), "left").groupBy("_slot").agg(
        F.min("id").alias("department_id")
    )
    cand = cand.join(F.broadcast(dept_ids), "_slot", "left")
    new = insert_if_absent(cand, employees, [("email", "email", True)])
    rows = new.select(
        "k",
        "first_name",
        "last_name",
        "email",
        F.lit(now.date()).alias("hire_date"),
        F.col("department_id").cast("bigint"),
        F.lit(None).cast("bigint").alias("manager_id"),
        F.lit("ACTIVE").alias("status"),
        F.lit(now).alias("created_at"),
        F.lit(now).alias("updated_at"),
    )
    return append_with_ids(employees, rows, ["k"]).select(*SPECS["employees"].column_names)


def backfill_numbered_roster(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "employees", "departments")
    added = numbered_roster(spark, t["employees"], t["departments"])
    return save(spark, folder, "backfill_numbered_roster", {"employees": Added(added)})["employees"]


# Placeholder password hash given to provisioned accounts until the person sets one.
PLACEHOLDER_HASH = "$2b$10$" + "0" * 53


def account_candidates(
    employees: DataFrame, accounts: DataFrame, roles: DataFrame, password_hash: str = PLACEHOLDER_HASH, now: dt.datetime = NOW
) -> DataFrame:
    """An active EMPLOYEE login per employee without one, flagged where usernames clash."""
    linked = accounts.filter(F.col("employee_id").isNotNull()).select(F.col("employee_id").alias("id"))
    missing = employees.join(linked, "id", "left_anti")
    role_id = roles.filter(same_text("name", F.lit("EMPLOYEE"))).agg(F.min("id")).first()[0]
    cand = missing.select(
        F.col("id").alias("employee_id"),
        F.lower(F.substring_index("email", "@", 1)).alias("username"),
        "email",
    )
    # The role is one value of a global aggregate, NULL when no EMPLOYEE role exists.
    cand = cand.withColumn("role_id", F.lit(role_id).cast(roles.schema["id"].dataType))
    # Clashes: with an existing username, or with another candidate's.
    existing = accounts.select(folded("username").alias("_uk")).distinct().withColumn("_taken", F.lit(True))
    per_cand = cand.groupBy(folded("username").alias("_uk")).agg(F.count(F.lit(1)).alias("_same"))
    keyed = cand.withColumn("_uk", folded("username"))
    flagged = keyed.join(per_cand, "_uk", "left").join(existing, "_uk", "left")
    clash = F.coalesce(F.col("_taken"), F.lit(False)) | (F.col("_same") > 1)
    rows = flagged.select(
        "employee_id",
        "username",
        "email",
        F.lit(password_hash).alias("password_hash"),
        F.col("role_id").cast("bigint"),
        F.lit(True).alias("is_active"),
        F.lit(now).alias("created_at"),
        clash.alias("clash"),
    )
    return append_with_ids(accounts, rows, ["employee_id"]).select(
        "id", "username", "email", "password_hash", "role_id", "employee_id", "is_active", "created_at", "clash"
    )


def provision_missing_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The candidates with their clash flags; the accounts are written only when none clashes."""
    t = tables(spark, folder, "employees", "user_accounts", "access_roles")
    cand = account_candidates(t["employees"], t["user_accounts"], t["access_roles"])
    stored = checkpointed(cand)
    if stored.filter("clash").isEmpty():
        save(spark, folder, "provision_missing_accounts", {"user_accounts": Added(stored.drop("clash"))})
    return stored


# ---------------------------------------------------------------- account checks


def email_mismatch(accounts: DataFrame, employees: DataFrame) -> DataFrame:
    """Linked accounts whose email or activity disagrees with their employee."""
    linked = accounts.filter(F.col("employee_id").isNotNull())
    per_emp = linked.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_links"))
    emp = employees.select(F.col("id").alias("employee_id"), F.col("email").alias("_emp_email"), F.col("status").alias("_emp_status"))
    j = linked.join(emp, "employee_id").join(per_emp, "employee_id")
    problems = sorted_problems(
        ("email", F.coalesce(~same_text("email", "_emp_email"), F.lit(True))),
        ("active_terminated", F.coalesce(F.col("is_active") & (normalised_status("_emp_status") == F.lit("TERMINATED")), F.lit(False))),
        ("shared_employee", F.col("_links") > 1),
    )
    return j.select("id", "employee_id", problems.alias("problems")).filter(F.size("problems") > 0)


def account_email_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "user_accounts", "employees")
    return email_mismatch(t["user_accounts"], t["employees"])
