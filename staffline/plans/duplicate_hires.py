"""People in the staff feed who may already be employees under another email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.text import email_key
from staffline.operators.similar import nearly_equal
from staffline.plans.common import tables


def full_name() -> Column:
    """First and last name, trimmed and lower-cased; NULL if either is missing."""
    return F.concat(F.lower(F.trim("first_name")), F.lit(" "), F.lower(F.trim("last_name")))


def possible_duplicates(feed: DataFrame, employees: DataFrame) -> DataFrame:
    """New people of the feed with each employee whose name is the same or one character off."""
    latest = feed.groupBy(email_key("email").alias("email")).agg(F.max_by(full_name(), "change_seq").alias("name"))
    new = latest.join(employees.select(email_key("email").alias("email")), "email", "left_anti")
    known = employees.select(F.col("id").alias("employee_id"), full_name().alias("name"))
    pairs = nearly_equal(new, known, "name")
    return (
        new.join(pairs, new["name"] == pairs["left_text"])
        .join(known.withColumnRenamed("name", "right_text"), "right_text")
        .select("email", "employee_id", "distance")
    )


def possible_duplicate_hires(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder, "staff_changes", "employees")
    return possible_duplicates(t["staff_changes"], t["employees"])
