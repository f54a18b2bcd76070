"""Exploration jobs: page views, episode documents and their words.

``*_SQL`` constants state in DuckDB SQL what the job beside them returns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowscope import tables
from flowscope.operators import episodes as E
from flowscope.operators import pageviews as P
from flowscope.operators import words as W
from flowscope.session import work_path
from flowscope.sources.json import infer_json_schema, invalid_json_lines, json_file_lines, parse_json_column

log = logging.getLogger(__name__)

#: Valid page-view lines split into their fields.
PARSE_PAGEVIEWS_SQL = r"""
WITH s AS (
  SELECT line_no, string_split(trim(value, ' ' || chr(9) || chr(13)), ' ') AS f
  FROM pageview_lines
)
SELECT line_no, f[1] AS stamp, substr(f[1], 1, 11) AS hour, f[2] AS project, f[3] AS title,
       TRY_CAST(f[4] AS BIGINT) AS requests, TRY_CAST(f[5] AS BIGINT) AS bytes
FROM s
WHERE len(f) = 5 AND length(f[1]) > 0 AND length(f[2]) > 0 AND length(f[3]) > 0
  AND regexp_full_match(f[4], '[0-9]+') AND regexp_full_match(f[5], '[0-9]+')
  AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
"""

#: Raw lines of project 'en'.
COUNT_PROJECT_VIEWS_SQL = r"""
SELECT count(*) AS n FROM (
  SELECT string_split(trim(value, ' ' || chr(9) || chr(13)), ' ') AS f FROM pageview_lines)
WHERE len(f) >= 2 AND f[2] = 'en'
"""

#: Valid page views of project 'en'.
FILTER_PROJECT_SQL = f"""
SELECT line_no, stamp, project, title, requests, bytes FROM ({PARSE_PAGEVIEWS_SQL})
WHERE project = 'en'
"""

#: Requests per hour for project 'en'.
HOURLY_VIEWS_SQL = f"""
SELECT substr(stamp, 1, 11) AS hour, CAST(sum(requests) AS BIGINT) AS requests
FROM ({FILTER_PROJECT_SQL}) GROUP BY 1
"""

#: Titles of project 'en' with more than 50,000 requests in total.
POPULAR_PAGES_SQL = f"""
SELECT title, CAST(sum(requests) AS BIGINT) AS total_requests
FROM ({FILTER_PROJECT_SQL}) GROUP BY title HAVING sum(requests) > 50000
"""

#: Per day the twenty pages whose requests grew most since the day before.
TRENDING_PAGES_SQL = f"""
WITH t AS (
  SELECT CAST(try_strptime(substr(stamp, 1, 8), '%Y%m%d') AS DATE) AS day, project, title, sum(requests) AS requests
  FROM ({PARSE_PAGEVIEWS_SQL}) WHERE regexp_matches(stamp, '^[0-9]{{8}}') GROUP BY ALL
), g AS (
  SELECT t.day, t.project, t.title, t.requests, coalesce(p.requests, 0) AS previous,
         t.requests - coalesce(p.requests, 0) AS growth
  FROM t LEFT JOIN t p ON p.day = t.day - 1 AND p.project = t.project AND p.title = t.title
  WHERE t.day - 1 IN (SELECT day FROM t WHERE day IS NOT NULL)
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY growth DESC, project, title) AS INTEGER) AS rank,
  project, title, CAST(requests AS BIGINT) AS requests, CAST(previous AS BIGINT) AS previous, CAST(growth AS BIGINT) AS growth
FROM g WHERE growth > 0 QUALIFY rank <= 20
"""

#: Episode documents that are valid JSON objects.
EPISODE_ROWS_SQL = """
SELECT line_no, CAST(value AS JSON) AS j FROM episode_json
WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
"""

#: Episode documents with the types a JSON reader infers for them.
READ_EPISODE_JSON_SQL = f"""
SELECT line_no, j->>'airdate' AS airdate, j->>'airstamp' AS airstamp, j->>'airtime' AS airtime,
  TRY_CAST(j->>'id' AS BIGINT) AS id, j->>'name' AS name, TRY_CAST(j->>'number' AS BIGINT) AS number,
  CASE WHEN coalesce(json_type(j, '$.rating'), 'NULL') = 'NULL' THEN NULL
       ELSE {{'average': TRY_CAST(j->'rating'->>'average' AS DOUBLE)}} END AS rating,
  j->>'runtime' AS runtime, TRY_CAST(j->>'season' AS BIGINT) AS season, j->>'summary' AS summary,
  j->>'url' AS url
FROM ({EPISODE_ROWS_SQL})
"""

#: Number of episode documents.
COUNT_EPISODES_SQL = f"SELECT count(*) AS n FROM ({EPISODE_ROWS_SQL})"

#: Episodes with a number, per season.
EPISODES_PER_SEASON_SQL = f"""
SELECT TRY_CAST(j->>'season' AS BIGINT) AS season, count(j->>'number') AS episodes
FROM ({EPISODE_ROWS_SQL}) GROUP BY 1
"""

#: All episodes in season and number order.
SORTED_EPISODES_SQL = f"""
SELECT line_no,
  row_number() OVER (ORDER BY season NULLS FIRST, number NULLS FIRST, id NULLS FIRST, line_no) AS pos,
  season, number, id, name
FROM (SELECT line_no, TRY_CAST(j->>'season' AS BIGINT) AS season,
             TRY_CAST(j->>'number' AS BIGINT) AS number, TRY_CAST(j->>'id' AS BIGINT) AS id,
             j->>'name' AS name
      FROM ({EPISODE_ROWS_SQL}))
"""

#: The first ten episodes in season and number order.
FIRST_EPISODES_SQL = f"SELECT * FROM ({SORTED_EPISODES_SQL}) WHERE pos <= 10"

#: The analyst report over the episode view.
EPISODE_REPORT_SQL = f"""
SELECT season, count(*) AS documents, count(DISTINCT id) AS distinct_episodes,
  min(nullif(airdate, '')) AS first_airdate, max(nullif(airdate, '')) AS last_airdate
FROM ({READ_EPISODE_JSON_SQL}) GROUP BY season
"""

#: Lower-case white-space tokens of each summary.
TOKENIZE_SUMMARIES_SQL = f"""
WITH t AS (
  SELECT line_no,
    string_split_regex(regexp_replace(lower(j->>'summary'),
      '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g'), '[ \\t\\r\\n\\f\\v]+') AS w
  FROM ({EPISODE_ROWS_SQL}) WHERE j->>'summary' IS NOT NULL
)
SELECT line_no, CAST(i AS INTEGER) AS pos, w[i] AS word
FROM t, range(1, len(w) + 1) AS r(i)
WHERE length(w[i]) > 0
"""

#: Tokens that are neither stop words nor lone punctuation marks.
REMOVE_STOP_WORDS_SQL = f"""
SELECT * FROM ({TOKENIZE_SUMMARIES_SQL})
WHERE word NOT IN ('a', 'an', 'to', 'and', 'the', 'of', 'in', 'for', 'by', 'at',
                   '-', ',', ';', ':', '.', '?', '!')
"""

#: Occurrences of each summary token.
SUMMARY_WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({TOKENIZE_SUMMARIES_SQL}) GROUP BY word"

#: The twenty most frequent summary tokens.
TOP_SUMMARY_WORDS_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
               FROM ({SUMMARY_WORD_COUNTS_SQL})) WHERE rank <= 20
"""

#: The twenty most frequent tokens after stop words and marks are removed.
TOP_CLEAN_WORDS_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
               FROM (SELECT word, count(*) AS n FROM ({REMOVE_STOP_WORDS_SQL}) GROUP BY word))
WHERE rank <= 20
"""

#: An analyst's query over the episode view: per season, episodes, distinct
#: ids and the first and last air date.
EPISODE_REPORT_QUERY = """
SELECT season, COUNT(*) AS documents, COUNT(DISTINCT id) AS distinct_episodes,
       MIN(NULLIF(airdate, '')) AS first_airdate, MAX(NULLIF(airdate, '')) AS last_airdate
FROM episodes
GROUP BY season
"""


#: Columns read from episode files, whatever types a small input suggests.
EPISODE_FILE_SCHEMA = ("airdate STRING, airstamp STRING, airtime STRING, id BIGINT, name STRING, number BIGINT, "
                       "rating STRUCT<average: DOUBLE>, runtime STRING, season BIGINT, summary STRING, url STRING")


def _pageviews(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_pageviews(tables.load(spark, folder, tables.PAGEVIEW_LINES))


def parsed_pageviews(spark: SparkSession, folder: str, bad_path: str | None = None) -> DataFrame:
    """Valid page-view lines split into fields; bad lines are written aside."""
    parsed = _pageviews(spark, folder)
    P.bad_pageview_lines(parsed).write.mode("overwrite").json(
        bad_path or work_path(spark, "pageview-bad-lines"))
    return P.valid_pageviews(parsed).select(
        "line_no", "stamp", "hour", "project", "title", "requests", "bytes")


def project_line_count(spark: SparkSession, folder: str, project: str = "en") -> DataFrame:
    """Raw page-view lines of one project, as the packaged counting job."""
    return P.count_project_lines(tables.load(spark, folder, tables.PAGEVIEW_LINES), project)


def project_pageviews(spark: SparkSession, folder: str, project: str = "en") -> DataFrame:
    """Valid page views of exactly one project."""
    return P.filter_project(P.valid_pageviews(_pageviews(spark, folder)), project).select(
        "line_no", "stamp", "project", "title", "requests", "bytes")


def project_hourly_views(spark: SparkSession, folder: str, project: str = "en") -> DataFrame:
    """Requests per hour of one project."""
    return P.hourly_views(project_pageviews(spark, folder, project))


def project_popular_pages(spark: SparkSession, folder: str, project: str = "en",
                          threshold: int = 50_000) -> DataFrame:
    """Pages of one project with more than ``threshold`` requests in total."""
    return P.popular_pages(project_pageviews(spark, folder, project), threshold)


def episode_documents(spark: SparkSession, folder: str, bad_path: str | None = None) -> DataFrame:
    """Episode JSON documents with an inferred schema; invalid lines are set
    aside and the rows are registered as the view ``episodes``."""
    raw = tables.load(spark, folder, tables.EPISODE_JSON)
    schema = infer_json_schema(raw)
    log.info("episode schema: %s", schema.simpleString())
    invalid_json_lines(raw).write.mode("overwrite").json(
        bad_path or work_path(spark, "episode-bad-lines"))
    docs = parse_json_column(raw, schema)
    docs.createOrReplaceTempView("episodes")
    return docs


def episode_file_documents(spark: SparkSession, path: str, bad_path: str | None = None) -> DataFrame:
    """Episodes from a folder of JSON files, as ``EPISODE_FILE_SCHEMA``.

    The schema inferred from all files is reported, so that new keys are
    noticed; invalid lines are written aside with their file name.
    """
    lines = json_file_lines(spark, path)
    log.info("schema of the files in %s: %s", path, infer_json_schema(lines).simpleString())
    invalid_json_lines(lines, keep=["file_name"]).write.mode("errorifexists").json(
        bad_path or work_path(spark, "json-bad-lines"))
    return parse_json_column(lines, StructType.fromDDL(EPISODE_FILE_SCHEMA), keep=["file_name"])


def episode_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of episode documents."""
    return E.count_rows(episode_documents(spark, folder))


def season_episode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered episodes per season."""
    return E.count_by(episode_documents(spark, folder), ["season"], "number", "episodes")


def ordered_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """All episodes numbered in season and episode order."""
    return E.sorted_episodes(episode_documents(spark, folder))


def episode_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ten episodes in season and episode order."""
    return E.first_episodes(episode_documents(spark, folder), n)


def episode_report(spark: SparkSession, folder: str, query: str = EPISODE_REPORT_QUERY) -> DataFrame:
    """Analyst SQL over the ``episodes`` view."""
    return E.run_sql(spark, query, episodes=episode_documents(spark, folder))


def summary_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case white-space tokens of every summary."""
    return W.tokenize(episode_documents(spark, folder), "summary", keep=["line_no"]).select(
        "line_no", "pos", "word")


def summary_clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Summary tokens without stop words and lone punctuation marks."""
    return W.remove_stop_words(summary_tokens(spark, folder))


def summary_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each summary token."""
    return W.word_counts(summary_tokens(spark, folder))


def top_summary_tokens(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most frequent raw summary tokens."""
    return W.top_words(summary_word_totals(spark, folder), k)


def top_clean_summary_tokens(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most frequent summary tokens after cleaning."""
    return W.top_words(W.word_counts(summary_clean_tokens(spark, folder)), k)


def daily_trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For each day the twenty pages whose requests grew most since the day before."""
    return P.trending_pages(P.valid_pageviews(_pageviews(spark, folder)))
