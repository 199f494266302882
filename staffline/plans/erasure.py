"""Erase the personal data of people who left long ago, and keep the figures that reports need."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.text import email_key, normalised_status
from staffline.operators.merge import flag_present
from staffline.plans.common import tables
from staffline.schema import SPECS
from staffline.sources.store import new_run_folder, publish, write_table

# People whose last day was two years before the export or earlier.
LEFT_BEFORE = dt.date(2022, 3, 15)
ERASED = "Erased"


def placeholder() -> Column:
    """A value that stays unique where the column must be."""
    return F.concat(F.lit("erased-"), F.col("id").cast("string"))


# By table: the column that names the person, and what each personal column becomes.
PERSONAL: dict[str, tuple[str, dict[str, str | bool | None]]] = {
    "employees": ("id", {"first_name": ERASED, "last_name": ERASED, "email": "placeholder"}),
    "user_accounts": ("employee_id", {"username": "placeholder", "email": "placeholder", "password_hash": "", "is_active": False}),
    "leave_requests": ("employee_id", {"reason": None}),
    "payslips": ("employee_id", {"file_url": None}),
    "resignations": ("employee_id", {"reason": None}),
    "grievances": ("employee_id", {"title": ERASED, "description": ERASED}),
}


def former_staff(employees: DataFrame, resignations: DataFrame, left_before: dt.date = LEFT_BEFORE) -> DataFrame:
    """Ids of terminated employees whose latest accepted last day was before ``left_before``."""
    accepted = resignations.filter(normalised_status("status") == "ACCEPTED").groupBy("employee_id").agg(F.max("last_working_day").alias("left"))
    terminated = employees.filter(normalised_status("status") == "TERMINATED").select("id")
    return terminated.join(accepted.filter(F.col("left") < F.lit(left_before)), F.col("id") == F.col("employee_id"), "left_semi").distinct()


def erased_table(table: str, rows: DataFrame, former: DataFrame) -> DataFrame:
    """The table without the personal data of ``former`` people, and in ``erased`` the columns that changed."""
    owner, values = PERSONAL[table]
    own = flag_present(rows, owner, former, "_former")
    new = {}
    for column, value in values.items():
        kept = placeholder() if value == "placeholder" else F.lit(value).cast(SPECS[table].column(column).dtype)
        new[column] = F.when(F.col("_former"), kept).otherwise(F.col(column))
    changed = F.array(*[F.when(~new[c].eqNullSafe(F.col(c)), F.lit(c)) for c in sorted(new)])
    columns = [new.get(c, F.col(c)).alias(c) for c in rows.columns]
    return own.select(*columns, F.filter(changed, lambda c: c.isNotNull()).alias("erased"))


def erased_feed(feed: DataFrame, emails: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the messages that stay, one row for each message removed or changed); ``emails`` has one ``person`` a row.

    Messages about these people go, and no message names them as a manager.
    """
    gone = emails.select(F.col("person").alias("_person"), F.lit(True).alias("_gone"))
    managers = emails.select(F.col("person").alias("_boss"), F.lit(True).alias("_boss_gone"))
    marked = feed.join(gone, email_key("email") == F.col("_person"), "left").join(managers, email_key("manager_email") == F.col("_boss"), "left")
    stays = F.col("_gone").isNull()
    manager = F.when(F.col("_boss_gone").isNull(), F.col("manager_email"))
    left = marked.filter(stays).select(*[manager.alias(c) if c == "manager_email" else F.col(c) for c in feed.columns])
    columns = F.when(stays, F.array(F.lit("manager_email"))).otherwise(F.array().cast("array<string>")).alias("erased")
    touched = marked.filter("_gone OR _boss_gone").select(F.col("change_seq").alias("row_key"), columns).distinct()
    return left, touched


def erase_former_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all changed tables together; return each row changed or removed with the columns that were erased."""
    t = tables(spark, folder, *PERSONAL, "staff_changes")
    run = new_run_folder(spark, "erase_former_staff")
    former = write_table(former_staff(t["employees"], t["resignations"]), run, "former_staff")
    # An email may be shared with somebody who is still known; it then stays in the feed.
    shares = flag_present(t["employees"], "id", former, "_former").groupBy(email_key("email").alias("person")).agg(F.bool_and("_former").alias("_all"))
    emails = write_table(shares.filter("_all AND person IS NOT NULL").select("person"), run, "former_emails")
    marked = {table: erased_table(table, t[table], former) for table in PERSONAL}
    feed, messages = erased_feed(t["staff_changes"], emails)
    publish(spark, f"{run}/version", folder, {**{table: rows.drop("erased") for table, rows in marked.items()}, "staff_changes": feed})
    touched = [rows.filter(F.size("erased") > 0).select(F.lit(table).alias("table_name"), F.col("id").alias("row_key"), "erased") for table, rows in marked.items()]
    return functools.reduce(DataFrame.unionByName, [*touched, messages.select(F.lit("staff_changes").alias("table_name"), "row_key", "erased")])
