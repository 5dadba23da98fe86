import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.plans import vitals

ORACLES = [
    ("vital_event_time", vitals.vital_event_time, vitals.VITAL_EVENT_TIME_SQL),
    ("pulse_minute_counts", vitals.pulse_minute_counts, vitals.PULSE_MINUTE_COUNTS_SQL),
    ("pulse_late_drops", vitals.pulse_late_drops, vitals.PULSE_LATE_DROPS_SQL),
    ("pulse_windows_for_patient", vitals.pulse_windows_for_patient, vitals.PULSE_WINDOWS_FOR_PATIENT_SQL),
    ("pulse_windows_in_range", vitals.pulse_windows_in_range, vitals.PULSE_WINDOWS_IN_RANGE_SQL),
    ("fever_readings", vitals.fever_readings, vitals.FEVER_READINGS_SQL),
    ("vital_alerts", vitals.vital_alerts, vitals.VITAL_ALERTS_SQL),
    ("pulse_topic_mirror", vitals.pulse_topic_mirror, vitals.PULSE_TOPIC_MIRROR_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf_dir, duck_sf, name, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck_sf, sql))


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql_on_larger_tables(spark, data_root, name, fn, sql):
    import os

    from tests.compare import duck

    base = os.path.join(data_root, "sf0.1")
    assert_same_rows(rows_of_spark(fn(spark, base)), rows_of_duck(duck(base), sql))


def _records(spark, rows):
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, record_ts timestamp, patient_id string, value string"
    )


def test_late_pulse_rule_with_five_second_grace(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 3, 1)
    secs = [10, 64, 20, 65, 30]
    rows = [
        ("pulse-events", 0, i, t0, "p", '{"timestamp":"%s"}' % (t0 + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%S.000Z"))
        for i, s in enumerate(secs)
    ]
    got = vitals.classify_pulses(_records(spark, rows), grace_seconds=5, segment_size=2).orderBy("offset").collect()
    assert [r.late for r in got] == [False, False, False, False, True]


def test_alert_needs_100_pulses_and_more_than_100_4(spark, tmp_path):
    import datetime as dt

    from tideline.operators.interval import interval_join
    from tideline.sources.vitals import is_fever, with_event_time

    t0 = dt.datetime(2024, 3, 1, 10, 0)
    rows = []

    def stamp(t):
        return t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"

    off = 0
    for minute, beats in ((0, 99), (1, 100)):
        for i in range(beats):
            t = t0 + dt.timedelta(minutes=minute, seconds=i * 0.5)
            rows.append(("pulse-events", 0, off, t, "p", '{"timestamp":"%s"}' % stamp(t)))
            off += 1
    for k, (sec, temp) in enumerate(((100, 100.4), (105, 100.5))):
        t = t0 + dt.timedelta(seconds=sec)
        rows.append(("body-temp-events", 1, k, t, "p", '{"timestamp":"%s","temperature":%s,"unit":"f"}' % (stamp(t), temp)))
    # A final pulse much later closes both minutes.
    late = t0 + dt.timedelta(hours=1)
    rows.append(("pulse-events", 0, off, late, "p", '{"timestamp":"%s"}' % stamp(late)))
    records = _records(spark, rows)
    counts = vitals.minute_counts(vitals.classify_pulses(records)).where("pulses >= 100")
    assert [r.pulses for r in counts.collect()] == [100]
    temps = with_event_time(records).where(is_fever()).select("patient_id", "event_ts")
    pairs = interval_join(
        counts.withColumnRenamed("last_ts", "hr_ts"), temps.withColumnRenamed("event_ts", "temp_ts"),
        ["patient_id"], "hr_ts", "temp_ts", 60,
    ).collect()
    assert len(pairs) == 1
