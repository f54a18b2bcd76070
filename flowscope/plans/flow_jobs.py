"""Jobs over raw flow lines: reading, parsing, rejects, archiving.

Each ``*_SQL`` constant states in DuckDB SQL, over the table ``flow_lines``,
what the job beside it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope import tables
from flowscope.functions.flowline import utc_date
from flowscope.operators.line_formats import FLOW_FORMAT, PAGEVIEW_FORMAT, parse_lines
from flowscope.operators.flows import (
    FLOW_RECORD_COLUMNS, apply_steps, clean_flows, convert_types, dead_letter_counts,
    dead_letters, extract_fields, parse_flows, with_record_time,
)
from flowscope.operators.investigate import classify_labels
from flowscope.plans.common import flow_lines, parsed_flows
from flowscope.session import work_path
from flowscope.sources.archive import archive_flows, read_archive
from flowscope.sources.text import line_lengths, read_lines, split_arrival
from flowscope.sources.topics import consume_partitions

PARSED_COLUMNS = ["msg_offset", *FLOW_RECORD_COLUMNS]

#: Text fields of every flow line and whether the line matched.
FLOW_TEXT_CTE = r"""
WITH s AS (
  SELECT msg_offset, topic_partition, source_file, ingest_ts, value,
         trim(value, ' ' || chr(9) || chr(13)) AS line
  FROM flow_lines
), m AS (
  SELECT *, coalesce(regexp_full_match(line,
    '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{0,6}(,[^,]*){13},flow=[^,]+'),
    false) AS matched
  FROM s
), p AS (
  SELECT *, CASE WHEN matched THEN string_split(line, ',') END AS parts FROM m
), f AS (
  SELECT msg_offset, topic_partition, source_file, ingest_ts, value, matched,
    nullif(parts[1], '') AS timestamp, nullif(parts[2], '') AS duration_t,
    nullif(parts[3], '') AS protocol, nullif(parts[4], '') AS src_ip,
    nullif(parts[5], '') AS src_port, nullif(parts[6], '') AS direction,
    nullif(parts[7], '') AS dest_ip, nullif(parts[8], '') AS dest_port,
    nullif(parts[9], '') AS state, nullif(parts[10], '') AS src_tos_t,
    nullif(parts[11], '') AS dest_tos_t, nullif(parts[12], '') AS packets_out_t,
    nullif(parts[13], '') AS bytes_out_t, nullif(parts[14], '') AS bytes_in_t,
    nullif(substr(parts[15], 6), '') AS label
  FROM p
)
"""

#: Typed numbers and event time of every flow line.
FLOW_TYPED_CTE = FLOW_TEXT_CTE + r""",
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(duration_t, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(duration_t AS DOUBLE) END AS duration,
    CASE WHEN regexp_full_match(src_tos_t, '[+-]?[0-9]+') THEN TRY_CAST(src_tos_t AS INTEGER) END AS src_tos,
    CASE WHEN regexp_full_match(dest_tos_t, '[+-]?[0-9]+') THEN TRY_CAST(dest_tos_t AS INTEGER) END AS dest_tos,
    CASE WHEN regexp_full_match(packets_out_t, '[+-]?[0-9]+') THEN TRY_CAST(packets_out_t AS BIGINT) END AS packets_out,
    CASE WHEN regexp_full_match(bytes_out_t, '[+-]?[0-9]+') THEN TRY_CAST(bytes_out_t AS BIGINT) END AS bytes_out,
    CASE WHEN regexp_full_match(bytes_in_t, '[+-]?[0-9]+') THEN TRY_CAST(bytes_in_t AS BIGINT) END AS bytes_in,
    try_strptime(substr(timestamp, 1, 10), '%Y/%m/%d') AS d,
    string_split_regex(substr(timestamp, 12), '[:.]') AS clock
  FROM f
), t AS (
  SELECT *,
    (duration_t IS NOT NULL AND duration IS NULL) OR (src_tos_t IS NOT NULL AND src_tos IS NULL)
      OR (dest_tos_t IS NOT NULL AND dest_tos IS NULL) OR (packets_out_t IS NOT NULL AND packets_out IS NULL)
      OR (bytes_out_t IS NOT NULL AND bytes_out IS NULL) OR (bytes_in_t IS NOT NULL AND bytes_in IS NULL)
      AS bad_number,
    CASE WHEN d IS NOT NULL AND TRY_CAST(clock[1] AS INTEGER) <= 23 AND TRY_CAST(clock[2] AS INTEGER) <= 59
              AND TRY_CAST(clock[3] AS INTEGER) <= 59 AND length(clock[4]) > 0
         THEN CAST(epoch(d) AS BIGINT) * 1000 + TRY_CAST(clock[1] AS BIGINT) * 3600000
              + TRY_CAST(clock[2] AS BIGINT) * 60000 + TRY_CAST(clock[3] AS BIGINT) * 1000
              + TRY_CAST(rpad(substr(clock[4], 1, 3), 3, '0') AS BIGINT) - 7200000 END AS record_time
  FROM c
)
"""

#: Every flow line parsed into a typed record with its error list.
PARSED_FLOWS_SQL = FLOW_TYPED_CTE + r"""
SELECT msg_offset, topic_partition, source_file, ingest_ts, timestamp, duration, protocol,
  src_ip, src_port, direction,
  dest_ip, dest_port, state, src_tos, dest_tos, packets_out, bytes_out, bytes_in, label,
  'bi_netflow' AS record_type, record_time,
  CAST(record_time AS VARCHAR) || '-' || src_ip || '-' || dest_ip AS record_id,
  value AS record_raw_value,
  CASE WHEN NOT matched THEN ['no_match']
       ELSE list_concat(CASE WHEN bad_number THEN ['bad_number'] ELSE []::VARCHAR[] END,
                        CASE WHEN timestamp IS NOT NULL AND record_time IS NULL
                             THEN ['bad_date'] ELSE []::VARCHAR[] END) END AS record_errors
FROM t
"""

#: The 15 text fields of each line, before conversion.
EXTRACT_FLOW_FIELDS_SQL = FLOW_TEXT_CTE + r"""
SELECT msg_offset, matched, timestamp, duration_t AS duration, protocol, src_ip, src_port,
  direction, dest_ip, dest_port, state, src_tos_t AS src_tos, dest_tos_t AS dest_tos,
  packets_out_t AS packets_out, bytes_out_t AS bytes_out, bytes_in_t AS bytes_in, label,
  value AS raw, 'bi_netflow' AS record_type
FROM f
"""

#: Flow and page-view lines by the format they match.
MIXED_LINES_SQL = r"""
WITH l AS (
  SELECT 'flow_lines' AS source, msg_offset AS line_id, trim(value, ' ' || chr(9) || chr(13)) AS line FROM flow_lines
  UNION ALL SELECT 'pageview_lines', line_no, trim(value, ' ' || chr(9) || chr(13)) FROM pageview_lines
), k AS (
  SELECT source, line_id, line, CASE
    WHEN regexp_full_match(line, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{0,6}(,[^,]*){13},flow=[^,]+')
      THEN 'bi_netflow'
    WHEN regexp_full_match(line, '[0-9]{8}-[0-9]{6} [^ ]+ [^ ]+ [0-9]+ [0-9]+') THEN 'page_view' END AS record_type
  FROM l
), p AS (
  SELECT source, line_id, record_type,
    CASE record_type WHEN 'bi_netflow' THEN string_split(replace(line, ',flow=', ','), ',')
                     WHEN 'page_view' THEN string_split(line, ' ') ELSE []::VARCHAR[] END AS parts,
    CASE record_type WHEN 'bi_netflow' THEN ['timestamp', 'duration', 'protocol', 'src_ip', 'src_port', 'direction', 'dest_ip',
        'dest_port', 'state', 'src_tos', 'dest_tos', 'packets_out', 'bytes_out', 'bytes_in', 'label']
      ELSE ['stamp', 'project', 'title', 'requests', 'bytes'] END AS names
  FROM k
)
SELECT source, line_id, record_type,
  CASE record_type WHEN 'bi_netflow' THEN parts[1] || '-' || nullif(parts[4], '') || '-' || nullif(parts[7], '')
                   WHEN 'page_view' THEN parts[1] || '-' || parts[2] || '-' || parts[3] END AS record_id,
  [{'name': names[i], 'value': nullif(parts[i], '')} for i in range(1, len(parts) + 1)] AS fields
FROM p
"""

#: Numbers of matched lines, with the bad-number flag.
CONVERT_FLOW_TYPES_SQL = FLOW_TYPED_CTE + r"""
SELECT msg_offset, duration, src_tos, dest_tos, packets_out, bytes_out, bytes_in, bad_number
FROM t WHERE matched
"""

#: Event time of matched lines, with the bad-date flag.
FLOW_RECORD_TIME_SQL = FLOW_TYPED_CTE + r"""
SELECT msg_offset, timestamp, record_time, timestamp IS NOT NULL AND record_time IS NULL AS bad_date
FROM t WHERE matched
"""

#: Parsed flow records, as the parse job returns them.
PARSE_FLOWS_SQL = f"""
SELECT msg_offset, timestamp, duration, protocol, src_ip, src_port, direction, dest_ip,
  dest_port, state, src_tos, dest_tos, packets_out, bytes_out, bytes_in, label, record_type,
  record_time, record_id, record_raw_value, record_errors
FROM ({PARSED_FLOWS_SQL})
"""

#: Rejected lines with their reasons and their JSON text.
FLOW_DEAD_LETTERS_SQL = f"""
SELECT msg_offset, source_file, record_raw_value, record_errors,
  CAST(json_object('msg_offset', msg_offset, 'source_file', source_file,
                   'record_raw_value', record_raw_value, 'record_errors', record_errors) AS VARCHAR)
    AS error_json
FROM ({PARSED_FLOWS_SQL}) WHERE len(record_errors) > 0
"""

#: Rejected lines per capture file and reason.
DEAD_LETTER_COUNTS_SQL = f"""
SELECT source_file, error_code, count(*) AS n
FROM (SELECT source_file, unnest(record_errors) AS error_code
      FROM ({PARSED_FLOWS_SQL}) WHERE len(record_errors) > 0)
GROUP BY source_file, error_code
"""

#: Ids of parsed flows that have an event time.
FLOW_RECORD_ID_SQL = f"""
SELECT msg_offset, record_id FROM ({PARSED_FLOWS_SQL}) WHERE record_time IS NOT NULL
"""

#: Clean flows with their UTC event date, as stored in the archive.
ARCHIVE_FLOWS_SQL = f"""
SELECT msg_offset, timestamp, duration, protocol, src_ip, src_port, direction, dest_ip, dest_port,
  state, src_tos, dest_tos, packets_out, bytes_out, bytes_in, label, record_type, record_time,
  record_id, record_raw_value, CAST(epoch_ms(record_time) AS DATE) AS event_date
FROM ({PARSED_FLOWS_SQL}) WHERE len(record_errors) = 0
"""

#: Clean flows after the standard record steps: event date and label classes.
APPLY_FLOW_STEPS_SQL = f"""
SELECT msg_offset, topic_partition, source_file, ingest_ts, timestamp, duration, protocol, src_ip,
  src_port, direction, dest_ip, dest_port, state, src_tos, dest_tos, packets_out, bytes_out,
  bytes_in, label, record_type, record_time, record_id, record_raw_value, record_errors,
  CAST(epoch_ms(record_time) AS DATE) AS event_date,
  CASE WHEN starts_with(label, 'From-') THEN 'from' WHEN starts_with(label, 'To-') THEN 'to' END
    AS label_direction,
  CASE WHEN starts_with(label, 'From-Botnet') OR starts_with(label, 'To-Botnet') THEN 'botnet'
       WHEN starts_with(label, 'From-Normal') OR starts_with(label, 'To-Normal') THEN 'normal'
       WHEN starts_with(label, 'Background') THEN 'background' ELSE 'other' END AS category,
  coalesce(starts_with(label, 'From-Botnet'), false) AS malicious,
  coalesce(starts_with(label, 'From-Botnet') AND regexp_matches(label, '(^|-)CC[0-9]+(-|$)'), false)
    AS is_cc
FROM ({PARSED_FLOWS_SQL}) WHERE len(record_errors) = 0
"""

#: Lines of partitions 0 and 3 from the first offset at or after 2024-03-10 00:00 UTC.
CONSUME_TOPIC_PARTITIONS_SQL = """
WITH starts AS (
  SELECT topic_partition, min(msg_offset) AS start_offset FROM flow_lines
  WHERE topic_partition IN (0, 3) AND ingest_ts >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
  GROUP BY topic_partition
)
SELECT f.msg_offset, f.topic_partition, f.ingest_ts, f.value
FROM flow_lines f JOIN starts s USING (topic_partition)
WHERE f.msg_offset >= s.start_offset
"""

ARCHIVE_COLUMNS = [c for c in PARSED_COLUMNS if c != "record_errors"]


def parsed_flow_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow line as a typed record with event time, id and errors."""
    return parsed_flows(spark, folder).select(*PARSED_COLUMNS)


def flow_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 text fields of each line, before any conversion."""
    return extract_fields(flow_lines(spark, folder)).select(
        "msg_offset", "matched", "timestamp", "duration", "protocol", "src_ip", "src_port",
        "direction", "dest_ip", "dest_port", "state", "src_tos", "dest_tos", "packets_out",
        "bytes_out", "bytes_in", "label", "raw", "record_type")


def typed_flow_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric fields of matched lines converted, with a flag for bad numbers."""
    fields = extract_fields(flow_lines(spark, folder)).where("matched")
    return convert_types(fields).select(
        "msg_offset", "duration", "src_tos", "dest_tos", "packets_out", "bytes_out",
        "bytes_in", "bad_number")


def flow_event_times(spark: SparkSession, folder: str, zone: str = "+02:00") -> DataFrame:
    """Epoch milliseconds of each matched line's local time."""
    fields = extract_fields(flow_lines(spark, folder)).where("matched")
    return with_record_time(fields, zone=zone).select(
        "msg_offset", "timestamp", "record_time", "bad_date")


def flow_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The repeatable id of every parsed flow that has an event time."""
    return (parsed_flows(spark, folder).where(F.col("record_time").isNotNull())
            .select("msg_offset", "record_id"))


def rejected_flow_lines(spark: SparkSession, folder: str,
                        error_path: str | None = None) -> DataFrame:
    """Lines that failed parsing, typing or dating, written as JSON text to
    an error output and returned with their reasons."""
    dead = dead_letters(parsed_flows(spark, folder))
    path = error_path or work_path(spark, "flow-errors")
    dead.select(F.col("error_json").alias("value")).write.mode("overwrite").text(path)
    return dead


def rejected_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per capture file and error code."""
    return dead_letter_counts(dead_letters(parsed_flows(spark, folder)))


def collected_flow_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from a collector's text files under ``path`` (in folders by
    ``source_file`` and ``topic_partition``), with their length in characters."""
    return line_lengths(split_arrival(read_lines(spark, path))).select(
        "msg_offset", "topic_partition", "source_file", "ingest_ts", "value", "line_chars")


def mixed_line_records(spark: SparkSession, folder: str, formats=(FLOW_FORMAT, PAGEVIEW_FORMAT),
                       bad_path: str | None = None) -> DataFrame:
    """Flow and page-view lines parsed in one job by configured formats; lines of
    no format are written aside and stay in the result without fields."""
    lines = (flow_lines(spark, folder).select(F.lit("flow_lines").alias("source"), F.col("msg_offset").alias("line_id"), "value")
             .union(tables.load(spark, folder, tables.PAGEVIEW_LINES).select(F.lit("pageview_lines"), "line_no", "value")))
    records = parse_lines(lines, formats)
    (records.where("record_type is null").select("source", "line_id", "value")
     .write.mode("overwrite").json(bad_path or work_path(spark, "lines-without-format")))
    return records.select("source", "line_id", "record_type", "record_id", "fields")


def _event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date(F.col("record_time")))


def flow_steps():
    """The standard record steps for flow lines, usable on batch or stream."""
    return (parse_flows, clean_flows, _event_date, classify_labels_step)


def classify_labels_step(df: DataFrame) -> DataFrame:
    return classify_labels(df, keep_all=True, direction_col="label_direction")


def stepped_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flow lines through the standard steps: parse, keep clean rows, add the
    event date and the label classes."""
    return apply_steps(flow_lines(spark, folder), *flow_steps())


def archived_flows(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Clean flows stored partitioned by event date, then read back."""
    clean = clean_flows(parsed_flows(spark, folder)).select(*ARCHIVE_COLUMNS)
    path = path or work_path(spark, "flow-archive")
    archive_flows(clean, path)
    return read_archive(spark, path).select(*ARCHIVE_COLUMNS, "event_date")


def topic_partition_slice(spark: SparkSession, folder: str,
                          partitions=(0, 3), since: str = "2024-03-10 00:00:00") -> DataFrame:
    """Lines of chosen topic partitions from the first offset at or after a
    time, per partition."""
    return consume_partitions(flow_lines(spark, folder), partitions, since)
