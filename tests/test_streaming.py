"""Streaming jobs fed in several files, stopped and restarted, against their batch results."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tideline.plans import accounts, regions, scores
from tideline.streaming.accounts import run_balance_stream
from tideline.sinks.keyed import read_keyed
from tideline.streaming.common import topic_stream
from tideline.streaming.regions import run_clicks_stream
from tideline.streaming.scores import run_leaderboard_stream
from tideline.streaming.steps import read_result, run_steps


def _split(sf_dir, table, target, parts):
    """Write ``table`` as ``parts`` files in record_ts order (name0, name1, ...)."""
    data = pq.read_table(os.path.join(sf_dir, f"{table}.parquet")).sort_by("record_ts")
    n = data.num_rows
    files = []
    for i in range(parts):
        piece = data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(target, f"{table}.parquet", f"part-{i:02d}.parquet")
        files.append((path, piece))
    return files


def _feed(files, upto):
    """Write the first files that aren't there yet; streams read files in the order of their times."""
    start = time.time() - len(files)
    for i, (path, piece) in enumerate(files[:upto]):
        if not os.path.exists(path):
            os.makedirs(os.path.dirname(path), exist_ok=True)
            pq.write_table(piece, path)
            os.utime(path, (start + i, start + i))


@pytest.mark.parametrize("parts", [3])
def test_balance_stream_survives_restart(spark, sf_dir, tmp_path, parts):
    src = tmp_path / "src"
    src.mkdir()
    files = _split(sf_dir, "account_txns", str(src), parts)
    _feed(files, 1)
    out = str(tmp_path / "out")
    run_balance_stream(spark, str(src), out, files_per_trigger=1)
    _feed(files, parts)
    path = run_balance_stream(spark, str(src), out, files_per_trigger=1)
    run_balance_stream(spark, str(src), out, files_per_trigger=1)
    assert_same_rows(rows_of_spark(read_keyed(spark, path)), rows_of_spark(accounts.bank_balance(spark, sf_dir)))


# Files of each topic that are there when the stream runs: one topic runs ahead, then the other.
AHEAD = [(1, 4), (3, 4), (5, 5)], [(4, 1), (4, 1), (5, 5)]


def _run_in_parts(sf_dir, tmp_path, tables, ready, run):
    """Feed two topics, each cut into five files at places of its own, and run the stream after every feed."""
    files = [_split(sf_dir, table, str(tmp_path), 5) for table in tables]
    for counts in ready:
        for of_table, n in zip(files, counts):
            _feed(of_table, n)
        run(str(tmp_path), str(tmp_path / "out"), end=counts == (5, 5))
    run(str(tmp_path), str(tmp_path / "out"), end=True)
    return str(tmp_path / "out")


@pytest.mark.parametrize("ready", AHEAD)
def test_clicks_stream_whichever_topic_runs_ahead(spark, sf_dir, tmp_path, ready):
    out = _run_in_parts(sf_dir, tmp_path, ("user_actions", "user_updates"), ready, lambda src, out, end: run_clicks_stream(spark, src, out, 1, end))
    assert_same_rows(rows_of_spark(read_result(spark, out, "totals")), rows_of_spark(regions.clicks_per_region(spark, sf_dir)))


@pytest.mark.parametrize("ready", AHEAD)
def test_leaderboard_stream_whichever_topic_runs_ahead(spark, sf_dir, tmp_path, ready):
    out = _run_in_parts(sf_dir, tmp_path, ("score_events", "players"), ready, lambda src, out, end: run_leaderboard_stream(spark, src, sf_dir, out, end=end))
    got = read_result(spark, out, "board").select(*scores.BOARD_COLUMNS)
    assert_same_rows(rows_of_spark(got), rows_of_spark(scores.leaderboard(spark, sf_dir)))


def test_batch_that_breaks_off_is_applied_once(spark, tmp_path):
    """A batch whose commit fails runs again; one that was committed before the stop isn't repeated."""
    rows = pa.table({"x": pa.array([1, 2, 3], pa.int64())})
    _feed([(str(tmp_path / "t.parquet" / "a.parquet"), rows)], 1)
    out, fail = str(tmp_path / "out"), [True]

    def step(batch, tables):
        tables.write("copied", batch)
        if fail and batch.count():
            fail.pop()
            raise OSError("made up for the test")

    with pytest.raises(Exception, match="made up"):
        run_steps(topic_stream(spark, str(tmp_path), "t"), out, step)
    for _ in range(2):
        run_steps(topic_stream(spark, str(tmp_path), "t"), out, step, end=True)
    assert sorted(r.x for r in read_result(spark, out, "copied").collect()) == [1, 2, 3]


def test_registered_stream_forms_match_batch(spark, sf_dir, duck_sf):
    from tests.compare import rows_of_duck
    from tideline.streaming.accounts import bank_balance_stream
    from tideline.streaming.regions import clicks_per_region_stream
    from tideline.streaming.scores import leaderboard_stream

    assert_same_rows(rows_of_spark(bank_balance_stream(spark, sf_dir)), rows_of_duck(duck_sf, accounts.BANK_BALANCE_SQL))
    assert_same_rows(
        rows_of_spark(clicks_per_region_stream(spark, sf_dir)), rows_of_duck(duck_sf, regions.CLICKS_PER_REGION_SQL)
    )
    assert_same_rows(rows_of_spark(leaderboard_stream(spark, sf_dir)), rows_of_duck(duck_sf, scores.LEADERBOARD_SQL))


def test_word_count_stream_survives_restart(spark, sf_dir, tmp_path):
    from tideline.plans import posts
    from tideline.streaming.posts import run_word_count_stream

    src = tmp_path / "src"
    src.mkdir()
    data = pq.read_table(os.path.join(sf_dir, "post_lines.parquet"))
    n = data.num_rows
    files = [(str(src / "post_lines.parquet" / f"part-{i:02d}.parquet"), data.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3)) for i in range(3)]
    _feed(files, 1)
    out = str(tmp_path / "out")
    run_word_count_stream(spark, str(src), out, files_per_trigger=1)
    _feed(files, 3)
    path = run_word_count_stream(spark, str(src), out, files_per_trigger=1)
    assert_same_rows(rows_of_spark(read_keyed(spark, path)), rows_of_spark(posts.word_count(spark, sf_dir)))


def test_streams_read_a_file_and_a_folder_alike(spark, sf_dir, tmp_path):
    from tideline.plans import posts, vitals

    for table in ("post_lines", "vital_records"):
        data = pq.read_table(os.path.join(sf_dir, f"{table}.parquet"))
        half = data.num_rows // 2
        folder = tmp_path / f"{table}.parquet"
        _feed([(str(folder / "part-0.parquet"), data.slice(0, half)), (str(folder / "part-1.parquet"), data.slice(half))], 2)
    for job in (posts.post_text_archive, vitals.pulse_topic_mirror):
        assert_same_rows(rows_of_spark(job(spark, str(tmp_path))), rows_of_spark(job(spark, sf_dir)))
