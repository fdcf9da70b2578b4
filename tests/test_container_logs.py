"""Log files that grow while they are read. All lines are made up for the test."""

import json

from riskloom.sources.files import read_log_files
from riskloom.sources.growing_files import GrowingFilesReader
from riskloom.streaming.container_logs import deliver_new_lines, delivered_lines


def entry(text):
    return json.dumps({"log": text + "\n", "stream": "stdout", "time": "2026-03-01T10:00:00.000005Z"})


def test_every_line_of_a_growing_file_comes_once(spark, tmp_path):
    logs, target = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    torn = entry("said {\"a\": 1}")
    (logs / "a.log").write_text(entry("same") + "\n" + entry("same") + "\n" + entry("") + "\n" + torn[:17])
    deliver_new_lines(spark, str(logs), target)
    assert delivered_lines(spark, target).count() == 3
    deliver_new_lines(spark, str(logs), target)
    assert delivered_lines(spark, target).count() == 3
    with open(logs / "a.log", "a") as f:
        f.write(torn[17:] + "\nno json\n" + entry("last") + "\n")
    (logs / "b.log").write_text(entry("other file") + "\n" + entry("not finished"))
    deliver_new_lines(spark, str(logs), target)
    rows = delivered_lines(spark, target).collect()
    got = sorted((r["file_path"][-5:], r["line_no"], r["message"]) for r in rows)
    assert got == [("a.log", 1, "same"), ("a.log", 2, "same"), ("a.log", 3, ""), ("a.log", 4, 'said {"a": 1}'),
                   ("a.log", 5, "no json"), ("a.log", 6, "last"), ("b.log", 1, "other file")]
    assert {r["logged_at"].microsecond for r in rows if r["logged_at"]} == {5}


def test_a_renamed_file_goes_on_and_its_name_starts_anew(spark, tmp_path):
    logs, target = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    (logs / "a.log").write_text(entry("one") + "\n")
    deliver_new_lines(spark, str(logs), target)
    with open(logs / "a.log", "a") as f:
        f.write(entry("two") + "\n")
    (logs / "a.log").rename(logs / "a.log.1")
    (logs / "a.log").write_text(entry("three") + "\n" + entry("four") + "\n")
    deliver_new_lines(spark, str(logs), target)
    got = sorted((r["file_path"][-5:], r["line_no"], r["message"]) for r in delivered_lines(spark, target).collect())
    assert got == [("a.log", 1, "one"), ("a.log", 1, "three"), ("a.log", 2, "four"), ("a.log", 2, "two")]


def test_a_stopped_delivery_is_completed_once(spark, tmp_path):
    logs, target = tmp_path / "logs", tmp_path / "out"
    logs.mkdir()
    (logs / "a.log").write_text(entry("one") + "\n")
    deliver_new_lines(spark, str(logs), str(target))
    # As if the job had been stopped after it wrote the lines, before it noted so.
    for name in ("0", ".0.crc"):
        (target / "checkpoint" / "commits" / name).unlink()
    with open(logs / "a.log", "a") as f:
        f.write(entry("two") + "\n")
    for expected in (["one"], ["one", "two"]):
        deliver_new_lines(spark, str(logs), str(target))
        assert sorted(r["message"] for r in delivered_lines(spark, str(target)).collect()) == expected


def test_appended_bytes_are_read_once_whatever_the_blocks(tmp_path):
    text = [b"x" * (i * 7 % 50) for i in range(300)]
    whole = b"".join(t + b"\n" for t in text)
    got, offset = [], {}
    for size in (0, 1, 700, 701, 5000, len(whole)):       # torn anywhere
        (tmp_path / "a.log").open("ab").write(whole[sum(offset.values()):size])
        reader = GrowingFilesReader(str(tmp_path), block_bytes=97)
        end = reader.latestOffset()
        parts = reader.partitions(offset, end)
        assert sum(p.end - p.start for p in parts) == size - sum(offset.values())
        got += [row for part in parts for row in reader.read(part)]
        offset = end
    assert [row[3].encode() for row in got] == text
    assert [row[2] for row in got] == [sum(len(t) + 1 for t in text[:i]) for i in range(300)]


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, tmp_path):
    (tmp_path / "app").mkdir()
    (tmp_path / "app" / "a.log").write_text("".join(entry(str(i)) + "\n" for i in range(1, 2001)))
    from riskloom.sources.files import numbered_lines, unwrap_lines
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = unwrap_lines(numbered_lines(spark, str(tmp_path / "app"))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(r["line_no"] for r in rows) == list(range(1, 2001))
    assert all(r["message"] == str(r["line_no"]) and r["lines"] == 2000 for r in rows)
    logs = read_log_files(spark, str(tmp_path / "app"))
    assert logs.select("log_id").distinct().count() == 2000
