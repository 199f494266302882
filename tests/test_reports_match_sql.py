"""Each report equals its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from staffline.plans import cases, checks, leave, org, pay_history, payroll, staff
from tests.oracle import assert_same, duck

CASES = [
    (leave.recompute_leave_days, leave.RECOMPUTE_LEAVE_DAYS_SQL),
    (checks.check_enum_domain, checks.CHECK_ENUM_DOMAIN_SQL),
    (staff.dedupe_staff_changes, staff.DEDUPE_STAFF_CHANGES_SQL),
    (staff.staff_history, staff.STAFF_HISTORY_SQL),
    (staff.late_staff_changes, staff.LATE_STAFF_CHANGES_SQL),
    (leave.absence_days_by_department_month, leave.ABSENCE_DAYS_BY_DEPARTMENT_MONTH_SQL),
    (leave.reset_leave_balances, leave.RESET_LEAVE_BALANCES_SQL),
    (payroll.outstanding_payroll_by_department, payroll.OUTSTANDING_PAYROLL_BY_DEPARTMENT_SQL),
    (leave.leave_taken_by_type_year, leave.LEAVE_TAKEN_BY_TYPE_YEAR_SQL),
    (leave.working_days_of_requests, leave.WORKING_DAYS_OF_REQUESTS_SQL),
    (leave.overlapping_leave_requests, leave.OVERLAPPING_LEAVE_REQUESTS_SQL),
    (leave.pending_requests_aging, leave.PENDING_REQUESTS_AGING_SQL),
    (leave.leave_overdraw_check, leave.LEAVE_OVERDRAW_CHECK_SQL),
    (leave.daily_absence_count, leave.DAILY_ABSENCE_COUNT_SQL),
    (org.span_of_control, org.SPAN_OF_CONTROL_SQL),
    (org.headcount_by_department, org.HEADCOUNT_BY_DEPARTMENT_SQL),
    (org.tenure_by_department, org.TENURE_BY_DEPARTMENT_SQL),
    (cases.monthly_attrition, cases.MONTHLY_ATTRITION_SQL),
    (cases.notice_period_stats, cases.NOTICE_PERIOD_STATS_SQL),
    (cases.grievance_resolution_time, cases.GRIEVANCE_RESOLUTION_TIME_SQL),
    (leave.approver_workload, leave.APPROVER_WORKLOAD_SQL),
    (payroll.payroll_totals_by_month, payroll.PAYROLL_TOTALS_BY_MONTH_SQL),
    (payroll.payroll_by_department_month, payroll.PAYROLL_BY_DEPARTMENT_MONTH_SQL),
    (pay_history.payroll_by_department_at_period_end, pay_history.PAYROLL_BY_DEPARTMENT_AT_PERIOD_END_SQL),
    (pay_history.annual_pay_statements, pay_history.ANNUAL_PAY_STATEMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, sf01, query, sql):
    assert_same(query(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql_on_odd_rows(spark, data_root, query, sql):
    """The same comparisons on a small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    assert_same(query(spark, odd), duck(odd), sql)
