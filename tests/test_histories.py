"""Subtitle cues and subscriber periods, against SQL and plain loops."""

from __future__ import annotations

import random
import re

import pytest
from conftest import check_against_sql, data_dir, odd_dir

from courselens.plans import subscriber_history as H
from courselens.plans import subtitles as S

TIMES = "00:00:01,500 --> 01:02:03,004"


@pytest.mark.parametrize("folder", [data_dir("sf0.001"), data_dir("sf0.01"), odd_dir()])
def test_loads_match_sql(spark, folder):
    check_against_sql(S.run_load_subtitle_cues(spark, folder), folder, S.LOAD_SUBTITLE_CUES_SQL)
    check_against_sql(H.run_load_subscriber_history(spark, folder), folder, H.LOAD_SUBSCRIBER_HISTORY_SQL)


def blocks_by_hand(lines):
    """(first line number, lines) of each run of lines that aren't empty."""
    blocks, run = [], []
    for number, line in enumerate([*lines, ""], 1):
        if line:
            run.append(line)
        elif run:
            blocks.append((number - len(run), run))
            run = []
    return blocks


def test_subtitle_files_split_into_cues_and_rejected_blocks(spark, tmp_path):
    pick = random.Random(6)
    # Made-up lines, right and wrong ones in any order.
    options = ["1", "22", "1234567890", "٣", TIMES, TIMES + " ", "00:60:00,000 --> 00:00:00,000", "Hello,", " ", "", "", ""]
    files = {f"{name}.srt": [pick.choice(options) for _ in range(400)] + ["7", TIMES, "Bye", "bye"] for name in "ab"}
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
    out = str(tmp_path / "out")
    cues = {(r.file_name, r.line_no): (r.cue, r.start_ms, r.end_ms, r.text) for r in S.load_subtitle_files(spark, str(tmp_path / "in"), out).collect()}
    rejected = {(r.file_name, r.line_no): r.text for r in S.quarantined_blocks(spark, out).where("reason is not null").collect()}
    expected_cues, expected_rejected = {}, {}
    for name, lines in files.items():
        for number, block in blocks_by_hand(lines):
            if re.fullmatch("[0-9]{1,9}", block[0]) and block[1:2] == [TIMES] and len(block) > 2:
                expected_cues[name, number] = (int(block[0]), 1500, 3_723_004, "\n".join(block[2:]))
            else:
                expected_rejected[name, number] = "\n".join(block)
    assert cues == expected_cues and rejected == expected_rejected and len(cues) > 2


def test_blocks_run_across_stretches(spark):
    lines = ["1", TIMES, "a", "b", "", "", "2", TIMES, "c", "x", "", "3"]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no int, line string")
    found = [sorted(map(str, S.subtitle_blocks(rows, stretch).collect())) for stretch in (1, 3, 1000)]
    assert found[0] == found[1] == found[2] and len(found[0]) == 3


def test_exports_in_any_order_make_the_same_history(spark, tmp_path):
    pick = random.Random(1)
    dates = ["2025-08-31", "2025-09-30", "2025-10-31", "2025-11-30", "2025-12-31"]
    rows = [
        (customer, date, pick.choice([True, False, None]), "card", pick.choice(["GB", "GB", None]), 1)
        for customer in range(60)
        for date in dates
        if pick.random() < 0.8
    ]
    rows += [(99, date, False, "card", "GB", 1) for date in dates]
    kinds = "customer_id long, observation_date string, is_cancelled boolean, payment_method_type string, country string, rebill_period_in_months int"
    subscribers = spark.createDataFrame(rows, kinds)
    once = sorted(map(str, H.load_exports(subscribers, str(tmp_path / "once")).collect()))
    for i, order in enumerate([[4, 0, 2, 2, 1, 3], [2, 0, 4, 3, 1, 0]]):
        for at in order:
            history = H.load_exports(subscribers.where(f"observation_date = '{dates[at]}'"), str(tmp_path / str(i)))
        assert sorted(map(str, history.collect())) == once
    assert [(r.valid_from, r.valid_to, r.snapshots) for r in history.where("customer_id = 99").collect()] == [(dates[0], dates[-1], 5)]
    assert history.agg({"snapshots": "sum"}).first()[0] == len(rows)
