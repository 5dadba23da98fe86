"""Streams whose rows are written once, against their batch forms, for several cuts of the input."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tideline.plans import regions, vitals
from tideline.streaming.regions import run_ad_stream, run_hourly_stream
from tideline.streaming.steps import read_result
from tideline.streaming.vitals import run_vitals_stream


def _write(table, folder, number):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"part-{number:02d}.parquet"))


def _in_parts(spark, sf_dir, tmp_path, parts, run):
    """Run a stream after each part of the action topic arrives."""
    data = pq.read_table(f"{sf_dir}/user_actions.parquet").sort_by("record_ts")
    cuts = [i * data.num_rows // parts for i in range(parts + 1)]
    written = []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        _write(data.slice(a, b - a), str(tmp_path / "user_actions.parquet"), i)
        run(str(tmp_path), str(tmp_path / "out"), i == parts - 1)
        written.append(read_result(spark, str(tmp_path / "out"), "result").count())
    return written


@pytest.mark.parametrize("parts", [1, 4])
def test_hours_are_written_once(spark, sf_dir, tmp_path, parts):
    written = _in_parts(spark, sf_dir, tmp_path, parts, lambda src, out, end: run_hourly_stream(spark, src, out, end=end))
    assert written == sorted(written) and (parts == 1 or written[0] > 0)
    assert_same_rows(rows_of_spark(read_result(spark, str(tmp_path / "out"), "result")), rows_of_spark(regions.hourly_action_counts(spark, sf_dir)))


@pytest.mark.parametrize("parts", [1, 4])
def test_ads_are_paired_as_they_arrive(spark, sf_dir, tmp_path, parts):
    written = _in_parts(spark, sf_dir, tmp_path, parts, lambda src, out, end: run_ad_stream(spark, src, out, end=end))
    assert written == sorted(written) and (parts == 1 or written[0] > 0)
    assert_same_rows(rows_of_spark(read_result(spark, str(tmp_path / "out"), "result")), rows_of_spark(regions.ad_impression_clicks(spark, sf_dir)))


@pytest.mark.parametrize("temperatures_first", [False, True])
def test_minutes_and_alerts_for_uneven_partitions(spark, sf_dir, tmp_path, temperatures_first):
    """Each part holds other shares of the partitions, and one of the topics runs ahead."""
    data = pq.read_table(f"{sf_dir}/vital_records.parquet").sort_by("offset")
    number = data.num_rows
    shares = []
    for topic in pc.unique(data["topic"]).to_pylist():
        early = (topic != vitals.PULSE_TOPIC) == temperatures_first
        of_topic = data.filter(pc.equal(data["topic"], topic))
        for partition in pc.unique(of_topic["partition"]).to_pylist():
            rows = of_topic.filter(pc.equal(of_topic["partition"], partition))
            first = rows.num_rows * (4 if early else 1) // 5 + partition
            second = (first + rows.num_rows) // 2
            shares.append([rows.slice(0, first), rows.slice(first, second - first), rows.slice(second)])
    assert sum(t.num_rows for s in shares for t in s) == number
    partitions = len(pc.unique(data.filter(pc.equal(data["topic"], vitals.PULSE_TOPIC))["partition"]))
    out, written = str(tmp_path / "out"), []
    for i in range(3):
        _write(pa.concat_tables([s[i] for s in shares]), str(tmp_path / "vital_records.parquet"), i)
        run_vitals_stream(spark, str(tmp_path), out, partitions, grace=10, alerts=True, end=i == 2)
        written.append(read_result(spark, out, "minutes").count())
    assert 0 < written[0] < written[1] < written[2]
    minutes = read_result(spark, out, "minutes").select("patient_id", "window_start", "window_end", "pulses", "last_ts")
    assert_same_rows(rows_of_spark(minutes), rows_of_spark(vitals.pulse_minute_counts(spark, sf_dir)))
    assert_same_rows(rows_of_spark(read_result(spark, out, "alerts")), rows_of_spark(vitals.vital_alerts(spark, sf_dir)))
