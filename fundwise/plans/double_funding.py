"""Projects that may fund the same work twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwise.operators.graph import connected_components
from fundwise.operators.similar_sets import similar_sets
from fundwise.schemas import WIDE_MONEY

PLACE = ("disaster_number", "state_abbreviation", "county")
SIMILAR_PERCENT = 80


def title_words(title: Column) -> Column:
    """The distinct words of a title, sorted: runs of letters, marks and digits, whatever their case."""
    # In upper case, since some letters have more than one lower case.
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.upper(title), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))))


def double_funding_groups(projects: DataFrame) -> DataFrame:
    """Groups of projects with near-equal titles in one county and disaster, for review.

    Projects are linked if their titles share SIMILAR_PERCENT of all their words, and a
    group holds all that are linked, also through others. Equal titles are compared once.
    """
    rows = projects.select(*PLACE, "pw_number", "project_amount", title_words(F.col("application_title")).alias("words"))
    rows = rows.where((F.size("words") > 0) & F.col("state_abbreviation").isNotNull() & F.col("county").isNotNull())
    titles = rows.groupBy(*PLACE, "words").agg(F.min("pw_number").alias("first"))
    nodes = titles.withColumn("node", F.struct("disaster_number", F.col("first").alias("pw_number")))
    links = similar_sets(nodes, PLACE, "node", "words", SIMILAR_PERCENT)
    joined = connected_components(links).select(
        F.col("node.disaster_number").alias("disaster_number"), F.col("node.pw_number").alias("first"), F.col("component.pw_number").alias("whole")
    )
    titles = titles.join(joined, ["disaster_number", "first"], "left")
    members = rows.join(titles, [*PLACE, "words"]).select(
        "disaster_number", "pw_number", "project_amount", F.coalesce("whole", "first").alias("group_pw_number")
    )
    groups = members.groupBy("disaster_number", "group_pw_number").agg(
        F.count("*").alias("group_projects"), F.sum("project_amount").cast(WIDE_MONEY).alias("group_amount")
    )
    found = members.join(groups.where("group_projects > 1"), ["disaster_number", "group_pw_number"])
    return found.select("disaster_number", "pw_number", "group_pw_number", "group_projects", "group_amount")
