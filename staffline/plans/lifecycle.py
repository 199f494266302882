"""People joining and leaving: everything a hire needs, and everything a leaver leaves behind."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.text import email_key, entitlement, folded, normalised_status, sorted_problems
from staffline.operators.graph import next_staying
from staffline.operators.merge import append_with_ids, attach, each_with, lookup_by_name, with_defaults
from staffline.plans.common import AS_OF, NOW, midnight_utc, tables
from staffline.schema import SPECS
from staffline.sources.store import Added, checkpointed, save

# ---------------------------------------------------------------- leavers


def _changed(table: str, df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """The rows in which one of ``values`` differs from the stored one, as ``before`` and ``after``."""
    columns = SPECS[table].column_names
    after = F.struct(*[values.get(c, F.col(c)).alias(c) for c in columns])
    rows = df.select(F.struct(*columns).alias("before"), after.alias("after"))
    differs = functools.reduce(Column.__or__, [~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in values])
    return checkpointed(rows.filter(differs))


def _with_changes(df: DataFrame, changed: DataFrame, now: dt.datetime) -> DataFrame:
    """The table with its changed rows in their new state and a fresh ``updated_at`` where it has one."""
    new = changed.select("after.*")
    if "updated_at" in df.columns:
        new = new.withColumn("updated_at", F.lit(now))
    return df.join(new.select("id"), "id", "left_anti").unionByName(new)


def _change_list(table: str, changed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per changed value, as text."""
    values = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{when}.{c}").cast("string").alias(when) for when in ("before", "after")]) for c in columns]
    return changed.select(F.col("before.id").alias("row_key"), F.inline(F.array(*values)).alias("column_name", "old_value", "new_value")).filter(
        "NOT old_value <=> new_value"
    ).select(F.lit(table).alias("table_name"), "row_key", "column_name", "old_value", "new_value")


def offboard(t: dict[str, DataFrame], as_of: dt.date = AS_OF) -> tuple[dict[str, DataFrame], DataFrame]:
    """(the changed tables, the list of changed values) once everybody who left by ``as_of`` is closed.

    A leaver has an accepted resignation whose last day is over. Leavers are
    terminated, their accounts closed and their coming leave cancelled. Open work
    and reports pass to the first manager above them who stays, or to nobody if
    there is none or the work concerns that manager. Running the job on its own
    result changes nothing.
    """
    left = t["resignations"].filter((normalised_status("status") == "ACCEPTED") & (F.col("last_working_day") < F.lit(as_of)))
    marks = left.select(F.col("employee_id").alias("leaver")).distinct()
    staff = t["employees"].join(marks, F.col("id") == F.col("leaver"), "left")
    leaving = F.col("leaver").isNotNull()
    terminated = normalised_status("status") == "TERMINATED"
    gone = leaving | F.coalesce(terminated, F.lit(False))
    leavers = staff.filter(leaving).select("leaver")
    heirs = checkpointed(next_staying(staff, gone).join(leavers, F.col("id") == F.col("leaver")).select("leaver", "heir"))

    def handed_on(df: DataFrame, link: str, own: str) -> tuple[DataFrame, Column]:
        """``df`` with the link's heir, and the link's value if the row is to pass on."""
        linked = attach(df, link, heirs.select(F.col("leaver").alias("left_by"), "heir"))
        heir = F.when(~F.col("heir").eqNullSafe(F.col(own)), F.col("heir"))
        return linked, F.when(F.col("left_by").isNotNull(), heir).otherwise(F.col(link))

    def of_leavers(df: DataFrame) -> DataFrame:
        return attach(df, "employee_id", heirs.select("leaver"))

    def apply(table: str, df: DataFrame, values: dict[str, Column]) -> None:
        changed = _changed(table, df, values)
        new_tables[table] = _with_changes(t[table], changed, midnight_utc(as_of))
        lists.append(_change_list(table, changed, list(values)))

    new_tables: dict[str, DataFrame] = {}
    lists: list[DataFrame] = []

    people, manager = handed_on(staff, "manager_id", "id")
    status = F.when(leaving & ~F.coalesce(terminated, F.lit(False)), "TERMINATED").otherwise(F.col("status"))
    apply("employees", people, {"status": status, "manager_id": F.when(leaving, F.col("manager_id")).otherwise(manager)})

    apply("user_accounts", of_leavers(t["user_accounts"]), {"is_active": ~leaving & F.col("is_active")})

    state = normalised_status("status")
    cancelled = leaving & state.isin("PENDING", "APPROVED") & (F.col("start_date") >= F.lit(as_of))
    requests, approver = handed_on(of_leavers(t["leave_requests"]), "approver_id", "employee_id")
    cancelled = F.coalesce(cancelled, F.lit(False))
    apply(
        "leave_requests",
        requests,
        {
            "status": F.when(cancelled, "CANCELLED").otherwise(F.col("status")),
            "approver_id": F.when(~cancelled & (state == "PENDING"), approver).otherwise(F.col("approver_id")),
        },
    )
    for table, link, still_open in (("grievances", "handler_id", ("OPEN", "IN_REVIEW")), ("resignations", "approved_by", ("SUBMITTED",))):
        rows, person = handed_on(t[table], link, "employee_id")
        apply(table, rows, {link: F.when(state.isin(*still_open), person).otherwise(F.col(link))})
    return new_tables, functools.reduce(DataFrame.unionByName, lists)


def offboard_leavers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables without their leavers' open ends and return every changed value."""
    changed, values = offboard(tables(spark, folder, "resignations", "employees", "user_accounts", "leave_requests", "grievances"))
    save(spark, folder, "offboard_leavers", changed)
    return values


# ---------------------------------------------------------------- hires


def _trimmed(dim: DataFrame, name: str) -> DataFrame:
    return dim.withColumn(name, F.trim(name))


def _ids(hires: DataFrame, column: str, dim: DataFrame, name: str, as_id: str) -> DataFrame:
    """``hires`` with the smallest id in ``dim`` whose ``name`` is theirs in ``column``."""
    found = lookup_by_name(hires, column, _trimmed(dim, name), name)
    return hires.join(found.select(column, F.col("match_id").alias(as_id)), column, "left")


def judged_hires(t: dict[str, DataFrame]) -> DataFrame:
    """The newest feed message of everybody not yet employed, with the ``reasons`` to refuse the hire."""
    texts = ("email", "username", "department_name", "role_name", "manager_email")
    feed = t["staff_changes"]
    feed = feed.select(*[F.trim(c).alias(c) if c in texts else F.col(c) for c in feed.columns])
    newest = feed.groupBy(folded("email").alias("person")).agg(F.max_by(F.struct(*feed.columns), "change_seq").alias("m"))
    employed = t["employees"].select(folded(F.trim("email")).alias("person"))
    hires = newest.join(employed, "person", "left_anti").select("m.*").filter(folded(F.trim("status")) != "TERMINATED")
    hires = checkpointed(hires.withColumn("email", email_key("email")))

    names = hires.groupBy(folded("username").alias("login")).agg((F.count(F.lit(1)) > 1).alias("shared"))
    accounts = t["user_accounts"]
    logins = accounts.select(folded(F.trim("username")).alias("login")).distinct().withColumn("login_taken", F.lit(True))
    emails = accounts.select(folded(F.trim("email")).alias("address")).distinct().withColumn("email_taken", F.lit(True))
    known = hires.withColumns({"login": folded("username"), "address": folded("email")}).join(names, "login", "left")
    known = known.join(logins, "login", "left").join(emails, "address", "left")
    reasons = sorted_problems(
        ("no_username", F.col("username").isNull()),
        ("no_password_hash", F.col("password_hash").isNull()),
        ("username_taken", F.col("login_taken")),
        ("email_taken", F.col("email_taken")),
        ("username_shared", F.col("username").isNotNull() & F.col("shared")),
    )
    return checkpointed(known.select(*hires.columns, reasons.alias("reasons")))


def onboard(t: dict[str, DataFrame], now: dt.datetime = NOW) -> tuple[dict[str, DataFrame | Added], DataFrame]:
    """(new rows per table and the refused hires, the decision per hire).

    An accepted hire gets an employee row, an active account and a balance for
    each leave type; a refused one gets nothing. Managers may be hired in the same
    run. Running the job on its own result accepts nobody.
    """
    hires = judged_hires(t)
    hires = _ids(hires, "department_name", t["departments"], "name", "department_id")
    hires = checkpointed(_ids(hires, "role_name", t["access_roles"], "name", "role_id"))
    accepted = append_with_ids(t["employees"], hires.filter(F.size("reasons") == 0), ["change_seq"]).withColumnRenamed("id", "employee_id")
    accepted = checkpointed(accepted)

    everybody = t["employees"].select("id", "email").unionByName(accepted.select(F.col("employee_id").alias("id"), "email"))
    decided = hires.join(accepted.select("change_seq", "employee_id"), "change_seq", "left")
    decided = _ids(decided, "manager_email", everybody, "email", "manager_id")
    # Nobody is their own manager.
    decided = decided.withColumn("manager_id", F.when(~F.col("manager_id").eqNullSafe(F.col("employee_id")), F.col("manager_id")))
    decided = checkpointed(decided)

    new = decided.filter("employee_id IS NOT NULL")
    people = new.select(
        F.col("employee_id").alias("id"), "first_name", "last_name", "email",
        F.coalesce("hire_date", F.lit(now.date())).alias("hire_date"), "department_id", "manager_id", "status",
    )
    accounts = append_with_ids(t["user_accounts"], new.select("username", "email", "password_hash", "role_id", "employee_id"), ["employee_id"])
    types = t["leave_types"].select(F.col("id").alias("leave_type_id"), "name")
    balances = each_with(new.select("employee_id"), types).select("employee_id", "leave_type_id", entitlement("name").alias("balance_days"))
    balances = append_with_ids(t["leave_balances"], balances, ["employee_id", "leave_type_id"])
    added = {"employees": people, "user_accounts": accounts, "leave_balances": balances}
    changed = {name: Added(with_defaults(rows, name, now).select(*SPECS[name].column_names)) for name, rows in added.items()}
    refused = decided.filter("employee_id IS NULL").select(*SPECS["staff_changes"].column_names, "reasons")
    decision = decided.select(
        "email", "change_seq", (F.size("reasons") > 0).alias("refused"), "employee_id", "department_id", "role_id", "manager_id"
    )
    return {**changed, "hires_refused": refused}, decision


def onboard_new_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the new hires' rows in one version and return the decision per hire."""
    names = ("staff_changes", "employees", "user_accounts", "departments", "access_roles", "leave_types", "leave_balances")
    changed, decision = onboard(tables(spark, folder, *names))
    save(spark, folder, "onboard_new_hires", changed)
    return decision
