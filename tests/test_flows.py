"""Flow line parsing: golden values, awkward lines and set-aside rows."""

import datetime

from flowscope.operators.flows import (
    clean_flows, dead_letter_counts, dead_letters, first_arrivals, parse_flows,
)
from flowscope.plans import flow_jobs as FL
from tests.support import data_dir

# A made-up flow of a host that syncs with a web service.
GOLDEN = ("2021/03/05 17:20:11.482913,12.75,tcp,10.9.8.7,40112,   ->,172.30.1.2,"
          "8443,FSPA_FSPA,0,8,31,20480,3072,flow=From-Normal-V9-Web-Sync")


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset BIGINT, value STRING")
    return {r.msg_offset: r for r in parse_flows(df).collect()}


def test_golden_flow(spark):
    r = _parse(spark, [GOLDEN])[0]
    assert r.timestamp == "2021/03/05 17:20:11.482913"
    assert r.duration == 12.75 and r.protocol == "tcp"
    assert (r.src_ip, r.src_port, r.direction) == ("10.9.8.7", "40112", "   ->")
    assert (r.dest_ip, r.dest_port, r.state) == ("172.30.1.2", "8443", "FSPA_FSPA")
    assert (r.src_tos, r.dest_tos, r.packets_out, r.bytes_out, r.bytes_in) == (0, 8, 31, 20480, 3072)
    assert r.label == "From-Normal-V9-Web-Sync" and r.record_type == "bi_netflow"
    assert r.record_time == 1614957611482
    assert r.record_id == "1614957611482-10.9.8.7-172.30.1.2"
    assert r.record_raw_value == GOLDEN and r.record_errors == []


def test_record_time_cases(spark):
    base = GOLDEN.split(",", 1)[1]
    times = {
        "2022/07/19 06:31:45.120934": 1658205105120,
        "2022/12/19 06:31:45.120934": 1671424305120,
        "2022/07/19 6:3:5.000999": 1658203385000,
        "2022/07/19 06:31:45.12": 1658205105120,
        "2022/07/19 06:31:45.": None,
        "2022/13/19 06:31:45.120934": None,
        "2024/02/30 01:00:00.5": None,
        "2024/02/29 23:59:59.999999": 1709243999999,
    }
    rows = _parse(spark, [f"{t},{base}" for t in times])
    for i, (t, expected) in enumerate(times.items()):
        assert rows[i].record_time == expected, t
        assert rows[i].record_errors == ([] if expected else ["bad_date"]), t
        if expected is None:
            assert rows[i].record_id is None


def test_time_conversion_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _parse(spark, [GOLDEN])[0].record_time == 1614957611482
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_awkward_lines(spark):
    parts = GOLDEN.split(",")
    def line(**changes):
        p = list(parts)
        for i, v in changes.items():
            p[int(i[1:])] = v
        return ",".join(p)
    values = [
        "StartTime,Dur,Proto,SrcAddr,Sport,Dir,DstAddr,Dport,State,sTos,dTos,TotPkts,TotBytes,SrcBytes,Label",
        "", "\r", ",".join(parts[:14]), GOLDEN + ",x", GOLDEN.replace("flow=", ""),
        line(f7="", f10=""), line(f4="0x0008"), line(f13="abc"), line(f12="1e3"), line(f13="-"),
        line(f3="00:1b:21:aa:bb:cc"), line(f3="2001:db8::1"), "  " + GOLDEN + " \r",
        line(f0="2024-03-04T12:31:53.242232"), line(f9="99999999999"), line(f13="+7"),
    ]
    r = _parse(spark, values)
    for i in range(6):
        assert r[i].record_errors == ["no_match"] and r[i].src_ip is None
    assert r[6].record_errors == [] and r[6].dest_port is None and r[6].dest_tos is None
    assert r[7].src_port == "0x0008" and r[7].record_errors == []
    for i in (8, 9, 10, 15):
        assert r[i].record_errors == ["bad_number"]
    assert r[8].bytes_in is None and r[8].bytes_out == 20480
    assert r[11].record_errors == [] and r[11].src_ip == "00:1b:21:aa:bb:cc"
    assert r[12].record_errors == [] and r[12].record_id.endswith("-2001:db8::1-172.30.1.2")
    assert r[13].record_errors == [] and r[13].record_raw_value == "  " + GOLDEN + " \r"
    assert r[14].record_errors == ["no_match"]
    assert r[16].bytes_in == 7


def test_clean_plus_dead_letters_is_the_input(spark):
    lines = spark.read.parquet(f"{data_dir('odd')}/flow_lines.parquet")
    parsed = parse_flows(lines)
    clean = clean_flows(parsed).select("msg_offset")
    dead = dead_letters(parsed).select("msg_offset")
    assert clean.count() + dead.count() == lines.count()
    assert clean.union(dead).distinct().count() == lines.count()
    counts = {(r.source_file, r.error_code): r.n for r in dead_letter_counts(dead_letters(parsed)).collect()}
    assert sum(counts.values()) >= dead.count()


def test_dead_letters_are_written_as_json(spark, tmp_path):
    out = str(tmp_path / "errors")
    dead = FL.rejected_flow_lines(spark, data_dir("sf0.001"), error_path=out)
    written = spark.read.json(out)
    assert written.count() == dead.count() > 0
    assert {"record_raw_value", "record_errors"} <= set(written.columns)


def test_first_arrivals_keep_lowest_offset(spark):
    df = spark.createDataFrame([(5, "a", "x"), (2, "b", "x"), (9, "c", "y")],
                               "msg_offset BIGINT, source_file STRING, value STRING")
    got = {r.value: (r.msg_offset, r.source_file) for r in first_arrivals(df).collect()}
    assert got == {"x": (2, "b"), "y": (9, "c")}


def test_archive_round_trip_and_rerun(spark, tmp_path):
    path = str(tmp_path / "archive")
    folder = data_dir("sf0.001")
    first = FL.archived_flows(spark, folder, path)
    n = first.count()
    again = FL.archived_flows(spark, folder, path)
    assert again.count() == n == clean_flows(FL.parsed_flows(spark, folder)).count()
    for row in again.limit(20).collect():
        day = datetime.datetime.fromtimestamp(row.record_time / 1000, datetime.timezone.utc).date()
        assert row.event_date == day


def test_time_range_on_archive_prunes_partitions(spark, tmp_path):
    from flowscope.operators.investigate import filter_time_range
    from flowscope.sources.archive import read_archive
    path = str(tmp_path / "archive")
    FL.archived_flows(spark, data_dir("sf0.001"), path)
    arch = read_archive(spark, path)
    picked = filter_time_range(arch, "2024-03-06 00:00:00", "2024-03-07 00:00:00",
                               date_col="event_date")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    lo, hi = 1709683200000, 1709769600000
    want = sorted(r.msg_offset for r in arch.collect() if lo <= r.record_time < hi)
    assert sorted(r.msg_offset for r in picked.collect()) == want
