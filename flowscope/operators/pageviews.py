"""Hourly page-view dumps: ``stamp project title requests bytes`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions.flowline import strip_padding
from flowscope.functions.ranking import top_k_per_group

#: Field names of a page-view line.
PAGEVIEW_FIELDS = ("stamp", "project", "title", "requests", "bytes")
DIGITS = r"^[0-9]+\z"


def _fields(lines: DataFrame, value_col: str) -> DataFrame:
    return lines.withColumn("_f", F.split(strip_padding(F.col(value_col)), " ", -1))


def parse_pageviews(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Split lines into stamp, project, title, requests and bytes, plus the
    hour ``yyyyMMdd-HH``.  ``valid`` is false for lines without exactly five
    non-empty fields or with counts that are not 64-bit digit strings."""
    df = _fields(lines, value_col)
    get = [F.get(F.col("_f"), i) for i in range(5)]
    req, byt = get[3].try_cast("bigint"), get[4].try_cast("bigint")
    valid = ((F.size("_f") == 5)
             & F.coalesce(F.forall("_f", lambda x: F.length(x) > 0), F.lit(False))
             & get[3].rlike(DIGITS) & get[4].rlike(DIGITS)
             & req.isNotNull() & byt.isNotNull())
    return df.select(
        *[c for c in lines.columns], F.coalesce(valid, F.lit(False)).alias("valid"),
        get[0].alias("stamp"), F.substring(get[0], 1, 11).alias("hour"),
        get[1].alias("project"), get[2].alias("title"),
        req.alias("requests"), byt.alias("bytes"))


def valid_pageviews(parsed: DataFrame) -> DataFrame:
    return parsed.where("valid").drop("valid")


def bad_pageview_lines(parsed: DataFrame, keep=("line_no", "value")) -> DataFrame:
    return parsed.where(~F.col("valid")).select(*[c for c in keep if c in parsed.columns])


def count_project_lines(lines: DataFrame, project: str = "en", value_col: str = "value") -> DataFrame:
    """Count raw lines whose second field is exactly ``project``, valid or
    not, as the standalone counting app does."""
    df = _fields(lines, value_col)
    hit = (F.size("_f") >= 2) & (F.get(F.col("_f"), 1) == F.lit(project))
    return df.agg(F.count_if(F.coalesce(hit, F.lit(False))).alias("n"))


def filter_project(views: DataFrame, project: str = "en") -> DataFrame:
    """Page views of exactly one project code (case-sensitive)."""
    return views.where(F.col("project") == project)


def hourly_views(views: DataFrame) -> DataFrame:
    """Requests per hour (first 11 characters of the stamp), 64-bit sums."""
    return (views.groupBy(F.substring("stamp", 1, 11).alias("hour"))
            .agg(F.sum("requests").cast("bigint").alias("requests")))


def popular_pages(views: DataFrame, threshold: int = 50_000) -> DataFrame:
    """Titles whose total requests are strictly above ``threshold``."""
    return (views.groupBy("title").agg(F.sum("requests").cast("bigint").alias("total_requests"))
            .where(F.col("total_requests") > threshold))


def trending_pages(views: DataFrame, k: int = 20) -> DataFrame:
    """For each day the ``k`` pages whose requests grew most since the day before.

    A page is a project and a title.  Days count by the stamp; only days whose
    calendar day before has any line are reported, and only growing pages.  Each
    total is added to its own day and, as ``previous``, to the next one, so two days
    are compared without a join.
    """
    date = F.when(F.col("stamp").rlike("^[0-9]{8}"), F.try_to_timestamp(F.substring("stamp", 1, 8), F.lit("yyyyMMdd")))
    page = ["day", "project", "title"]
    totals = (views.withColumn("day", date.cast("date")).where("day is not null")
              .groupBy(*page).agg(F.sum("requests").alias("requests")))
    none = F.lit(0).cast("bigint")
    both = (totals.select(*page, "requests", none.alias("previous"))
            .union(totals.select(F.date_add("day", 1), "project", "title", none, "requests"))
            .groupBy(*page).agg(F.sum("requests").alias("requests"), F.sum("previous").alias("previous"))
            .withColumn("growth", F.col("requests") - F.col("previous")).where("growth > 0"))
    comparable = totals.select(F.date_add("day", 1).alias("day")).distinct()
    return top_k_per_group(both.join(comparable, "day"), ["day"], [F.desc("growth"), F.asc("project"), F.asc("title")], k
                           ).select("day", "rank", "project", "title", "requests", "previous", "growth")
