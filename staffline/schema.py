"""Declared shape of the HR tables: columns, types, keys, domains and references.

Every rule the loaders and checks apply is data in this module, so that the
checks iterate over specs instead of hard-coding one query per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()
BOOL = T.BooleanType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_chars: int | None = None  # declared VARCHAR/CHAR length, in code points
    max_bytes: int | None = None  # TEXT columns: UTF-8 byte limit
    default: object = None  # what an insert that omits the column stores; NOW and TODAY stand for its time


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    on_delete: str  # "cascade", "set_null" or "restrict"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    load_key: tuple[str, ...] | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        """Declared columns and types. Every field admits NULL: stored data may break
        the declaration, and the checks, not the reader, report that."""
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


NOW = "now"
TODAY = "today"
TEXT_BYTES = 65535  # MySQL TEXT capacity in bytes

# Status domains declared by the source schema's ENUM columns.
LEAVE_REQUEST_STATUSES = ("PENDING", "APPROVED", "REJECTED", "CANCELLED")
GRIEVANCE_STATUSES = ("OPEN", "IN_REVIEW", "RESOLVED", "DISMISSED")
RESIGNATION_STATUSES = ("SUBMITTED", "ACCEPTED", "RETRACTED")

C = Column
FK = ForeignKey

ACCESS_ROLES = TableSpec(
    "access_roles",
    (C("id", LONG), C("name", STR, max_chars=50), C("description", STR, True, max_bytes=TEXT_BYTES)),
    unique_keys=(("id",), ("name",)),
)

DEPARTMENTS = TableSpec(
    "departments",
    (C("id", LONG), C("name", STR, max_chars=100)),
    unique_keys=(("id",), ("name",)),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        C("id", LONG),
        C("first_name", STR, max_chars=100),
        C("last_name", STR, max_chars=100),
        C("email", STR, max_chars=255),
        C("hire_date", DATE, default=TODAY),
        C("department_id", LONG, True),
        C("manager_id", LONG, True),
        C("status", STR, max_chars=20, default="ACTIVE"),
        C("created_at", TS, default=NOW),
        C("updated_at", TS, default=NOW),
    ),
    unique_keys=(("id",), ("email",)),
    foreign_keys=(FK("department_id", "departments", "set_null"), FK("manager_id", "employees", "set_null")),
)

USER_ACCOUNTS = TableSpec(
    "user_accounts",
    (
        C("id", LONG),
        C("username", STR, max_chars=100),
        C("email", STR, max_chars=255),
        C("password_hash", STR, max_chars=60),
        C("role_id", LONG, True),
        C("employee_id", LONG, True),
        C("is_active", BOOL, default=True),
        C("created_at", TS, default=NOW),
    ),
    unique_keys=(("id",), ("username",), ("email",), ("employee_id",)),
    foreign_keys=(FK("role_id", "access_roles", "set_null"), FK("employee_id", "employees", "set_null")),
)

LEAVE_TYPES = TableSpec(
    "leave_types",
    (
        C("id", LONG),
        C("name", STR, max_chars=100),
        C("description", STR, True, max_bytes=TEXT_BYTES),
        C("accrual_days_per_month", dec(5, 2), default=0),
        C("carry_forward", BOOL, default=True),
        C("max_balance", dec(6, 2), True),
    ),
    unique_keys=(("id",), ("name",)),
)

LEAVE_BALANCES = TableSpec(
    "leave_balances",
    (
        C("id", LONG),
        C("employee_id", LONG),
        C("leave_type_id", LONG),
        C("balance_days", dec(6, 2), default=0),
        C("updated_at", TS, default=NOW),
    ),
    unique_keys=(("id",), ("employee_id", "leave_type_id")),
    foreign_keys=(FK("employee_id", "employees", "cascade"), FK("leave_type_id", "leave_types", "cascade")),
)

LEAVE_REQUESTS = TableSpec(
    "leave_requests",
    (
        C("id", LONG),
        C("employee_id", LONG),
        C("leave_type_id", LONG),
        C("start_date", DATE),
        C("end_date", DATE),
        C("total_days", dec(5, 2), True),
        C("status", STR, default="PENDING"),
        C("reason", STR, True, max_bytes=TEXT_BYTES),
        C("approver_id", LONG, True),
        C("created_at", TS, default=NOW),
        C("updated_at", TS, default=NOW),
    ),
    unique_keys=(("id",),),
    load_key=("employee_id", "start_date", "end_date"),
    foreign_keys=(
        FK("employee_id", "employees", "cascade"),
        FK("leave_type_id", "leave_types", "restrict"),
        FK("approver_id", "employees", "set_null"),
    ),
    enums={"status": LEAVE_REQUEST_STATUSES},
)

PAYSLIPS = TableSpec(
    "payslips",
    (
        C("id", LONG),
        C("employee_id", LONG),
        C("period_start", DATE),
        C("period_end", DATE),
        C("gross_amount", dec(12, 2)),
        C("net_amount", dec(12, 2)),
        C("tax_amount", dec(12, 2)),
        C("file_url", STR, True, max_bytes=TEXT_BYTES),
        C("created_at", TS, default=NOW),
    ),
    unique_keys=(("id",),),
    load_key=("employee_id", "period_start", "period_end"),
    foreign_keys=(FK("employee_id", "employees", "cascade"),),
)

HOLIDAYS = TableSpec(
    "holidays",
    (
        C("id", LONG),
        C("name", STR, max_chars=150),
        C("holiday_date", DATE),
        C("is_optional", BOOL, default=False),
        C("region", STR, True, max_chars=100),
    ),
    unique_keys=(("id",),),
    load_key=("name", "holiday_date"),
)

GRIEVANCES = TableSpec(
    "grievances",
    (
        C("id", LONG),
        C("employee_id", LONG),
        C("title", STR, max_chars=200),
        C("description", STR, max_bytes=TEXT_BYTES),
        C("status", STR, default="OPEN"),
        C("handler_id", LONG, True),
        C("created_at", TS, default=NOW),
        C("resolved_at", TS, True),
    ),
    unique_keys=(("id",),),
    load_key=("employee_id", "title"),
    foreign_keys=(FK("employee_id", "employees", "cascade"), FK("handler_id", "employees", "set_null")),
    enums={"status": GRIEVANCE_STATUSES},
)

RESIGNATIONS = TableSpec(
    "resignations",
    (
        C("id", LONG),
        C("employee_id", LONG),
        C("notice_date", DATE, default=TODAY),
        C("last_working_day", DATE),
        C("reason", STR, True, max_bytes=TEXT_BYTES),
        C("status", STR, default="SUBMITTED"),
        C("approved_by", LONG, True),
        C("created_at", TS, default=NOW),
    ),
    unique_keys=(("id",),),
    load_key=("employee_id", "notice_date", "last_working_day"),
    foreign_keys=(FK("employee_id", "employees", "cascade"), FK("approved_by", "employees", "set_null")),
    enums={"status": RESIGNATION_STATUSES},
)

STAFF_CHANGES = TableSpec(
    "staff_changes",
    (
        C("change_seq", LONG),
        C("email", STR),
        C("first_name", STR),
        C("last_name", STR),
        C("department_name", STR, True),
        C("role_name", STR, True),
        C("username", STR, True),
        C("password_hash", STR, True),
        C("manager_email", STR, True),
        C("status", STR),
        C("hire_date", DATE, True),
        C("changed_at", TS),
        C("received_at", TS),
    ),
)

# One row for each change of a row's status, its entry included.
STATUS_HISTORIES = tuple(
    TableSpec(name, (C("id", LONG), C("row_id", LONG), C("old_status", STR, True), C("new_status", STR), C("changed_at", TS)))
    for name in ("leave_request_history", "grievance_history", "resignation_history")
)

HR_TABLES: tuple[TableSpec, ...] = (
    ACCESS_ROLES,
    DEPARTMENTS,
    LEAVE_TYPES,
    HOLIDAYS,
    EMPLOYEES,
    USER_ACCOUNTS,
    LEAVE_BALANCES,
    LEAVE_REQUESTS,
    PAYSLIPS,
    GRIEVANCES,
    RESIGNATIONS,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (*HR_TABLES, STAFF_CHANGES, *STATUS_HISTORIES)}
