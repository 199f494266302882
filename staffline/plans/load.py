"""The full HR load: every job in order, each step's tables written before the next step.

Every step publishes a version of the tables under the run folder, in which an
append adds only its new rows, and then records a commit that names it. A
restarted load with the same run folder and ``as_of`` goes on from the last
committed version and runs only the remaining steps, so rows are neither
duplicated nor lost. Half-written versions of a stopped run are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staffline.plans import cases, dimensions, leave, payroll, staff
from staffline.plans.common import AS_OF, midnight_utc
from staffline.schema import HR_TABLES
from staffline.sources.store import Added, new_run_folder, publish
from staffline.sources.tables import load_tables

Tables = dict[str, DataFrame]
Step = tuple[str, Callable[[SparkSession, Tables, dt.date], dict[str, DataFrame | Added]]]


def _roles(spark, t, as_of):
    return {"access_roles": dimensions.sync_roles(spark, t["access_roles"])}


def _departments(spark, t, as_of):
    return {"departments": dimensions.sync_department_names(spark, t["departments"])}


def _leave_types(spark, t, as_of):
    return {"leave_types": dimensions.sync_policies(spark, t["leave_types"])}


def _holidays(spark, t, as_of):
    return {"holidays": Added(dimensions.expand_holidays(spark, t["holidays"], as_of))}


def _staff(spark, t, as_of):
    emp, aside = staff.apply_staff_feed(t["employees"], t["departments"], t["staff_changes"], midnight_utc(as_of), as_of)
    return {"employees": emp, "staff_set_aside": aside}


def _accounts(spark, t, as_of):
    acc, aside = staff.apply_account_feed(t["user_accounts"], t["employees"], t["access_roles"], t["staff_changes"], midnight_utc(as_of))
    return {"user_accounts": acc, "accounts_set_aside": aside}


def _roster(spark, t, as_of):
    return {"employees": Added(staff.numbered_roster(spark, t["employees"], t["departments"], now=midnight_utc(as_of)))}


def _provision(spark, t, as_of):
    cand = staff.account_candidates(t["employees"], t["user_accounts"], t["access_roles"], now=midnight_utc(as_of))
    # A username clash blocks provisioning as a whole. The load goes on without
    # new accounts and reports the candidates that wait for a decision.
    if not cand.filter("clash").isEmpty():
        return {"accounts_blocked": cand}
    return {"user_accounts": Added(cand.drop("clash"))}


def _open_balances(spark, t, as_of):
    return {"leave_balances": leave.open_named_balances(t["leave_balances"], t["user_accounts"], t["leave_types"], now=midnight_utc(as_of))}


def _backfill_balances(spark, t, as_of):
    added = leave.missing_balances(t["employees"], t["leave_types"], t["leave_balances"], midnight_utc(as_of))
    return {"leave_balances": Added(added)}


def _reset_balances(spark, t, as_of):
    return {"leave_balances": leave.reset_balances(t["leave_balances"], t["leave_types"], midnight_utc(as_of))}


def _requests(spark, t, as_of):
    added = leave.demo_requests(t["employees"], t["leave_types"], t["leave_requests"], as_of)
    return {"leave_requests": Added(added)}


def _payroll(spark, t, as_of):
    return {"payslips": Added(payroll.payroll(t["employees"], t["payslips"], as_of))}


def _grievances(spark, t, as_of):
    return {"grievances": Added(cases.demo_grievances(t["employees"], t["grievances"], as_of=as_of))}


def _resignations(spark, t, as_of):
    return {"resignations": Added(cases.demo_resignations(t["employees"], t["resignations"], as_of=as_of))}


# What a load could not apply: feed rows with their reason, and accounts held
# back because derived usernames clash.
HELD_BACK = ("staff_set_aside", "accounts_set_aside", "accounts_blocked")

STEPS: list[Step] = [
    ("access_roles", _roles),
    ("departments", _departments),
    ("leave_types", _leave_types),
    ("holidays", _holidays),
    ("named_staff", _staff),
    ("named_accounts", _accounts),
    ("numbered_roster", _roster),
    ("provision_accounts", _provision),
    ("open_named_balances", _open_balances),
    ("backfill_balances", _backfill_balances),
    ("reset_balances", _reset_balances),
    ("leave_requests", _requests),
    ("payroll", _payroll),
    ("grievances", _grievances),
    ("resignations", _resignations),
]


class DifferentDate(ValueError):
    """A load was resumed for another date than it was started for."""


def _commits(spark: SparkSession, run_folder: str, as_of: dt.date) -> dict[str, str]:
    try:
        rows = spark.read.parquet(f"{run_folder}/commits").collect()
    except AnalysisException:
        return {}
    dates = {r["as_of"] for r in rows} - {as_of}
    if dates:
        raise DifferentDate(f"the load in {run_folder} is for {dates.pop()}, not {as_of}")
    return {r["step"]: r["version"] for r in rows}


def _commit(spark: SparkSession, run_folder: str, step: str, version: str, as_of: dt.date) -> None:
    rec = spark.createDataFrame([(version, as_of)], "version string, as_of date")
    # A crash may have left an empty folder here; appending completes it.
    rec.coalesce(1).write.mode("append").parquet(f"{run_folder}/commits/step={step}")


def full_load(
    spark: SparkSession,
    source_folder: str,
    run_folder: str,
    as_of: dt.date = AS_OF,
    stop_after: int | None = None,
) -> Tables:
    """Run (or resume) the full load of ``source_folder`` into ``run_folder``.

    ``stop_after`` ends the run after that many steps, as a stopped load
    would. Returns the current tables, and under the names in ``HELD_BACK``
    what could not be applied.
    """
    done = _commits(spark, run_folder, as_of)
    version = ([source_folder] + [done[step] for step, _ in STEPS if step in done])[-1]
    current = load_tables(spark, version)
    for i, (step, fn) in enumerate(STEPS[:stop_after]):
        if step in done:
            continue
        changed = fn(spark, current, as_of)
        target = f"{run_folder}/steps/{i:02d}_{step}/attempt-{uuid.uuid4().hex[:8]}"
        for name, rows in publish(spark, target, version, changed).items():
            current[name] = current[name].unionByName(rows) if isinstance(changed[name], Added) else rows
        version = target
        _commit(spark, run_folder, step, version, as_of)
    return current


def table_counts(t: Tables) -> DataFrame:
    """Rows per HR table, and per kind of rows held back."""
    names = [s.name for s in HR_TABLES] + [n for n in HELD_BACK if n in t]
    frames = [t[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def full_hr_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per HR table after a full load of ``folder``, and what it held back."""
    t = full_load(spark, folder, new_run_folder(spark, "full_hr_load"))
    return table_counts(t)


def resume_full_load(spark: SparkSession, folder: str, stop_after: int = 7) -> DataFrame:
    """Stop a full load after ``stop_after`` steps, restart it, and report rows per table."""
    run = new_run_folder(spark, "resume_full_load")
    full_load(spark, folder, run, stop_after=stop_after)
    return table_counts(full_load(spark, folder, run))
