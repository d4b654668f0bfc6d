"""The tailing source: partial lines wait, restarts neither lose nor repeat, truncation rereads."""

from sluice.sources.tail import TailReader


def _lines(spark, out):
    return sorted((r.source_path, r.byte_offset, bytes(r.line), r.line_bytes) for r in spark.read.parquet(out).collect())


def test_a_batch_planned_again_reads_the_same_bytes(tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_bytes(b"one\ntwo\n")
    options = {"path": str(tmp_path / "logs"), "positionsFile": str(tmp_path / "positions.json")}
    reader = TailReader(options)
    end = reader.latestOffset()
    ranges = [(p.start, p.end) for p in reader.partitions({}, end)]
    assert ranges == [(p.start, p.end) for p in TailReader(options).partitions({}, end)] == [(0, 8)]
    (tmp_path / "positions.json").write_bytes(b'{"end": ')  # as a crash would leave it
    assert ranges == [(p.start, p.end) for p in TailReader(options).partitions({}, end)]


def test_ranges_of_any_size_give_every_line_once(tmp_path):
    content = b"one\n\ntwo\r\na rather long line\nx\nend"
    (tmp_path / "a.log").write_bytes(content)
    for size in range(1, len(content) + 2):
        reader = TailReader({"path": str(tmp_path), "flushPartial": "true", "rangeBytes": str(size)})
        parts = reader.partitions({}, reader.latestOffset())
        rows = [row for part in parts for row in reader.read(part)]
        assert [row[2] for row in rows] == [b"one", b"", b"two", b"a rather long line", b"x", b"end"]
        assert [row[1] for row in rows] == [0, 4, 5, 10, 29, 31]


def test_small_files_share_a_task(tmp_path):
    for i in range(300):
        (tmp_path / f"{i:03}.log").write_bytes(b"one\ntwo\n")
    reader = TailReader({"path": str(tmp_path), "relativePaths": "true"})
    parts = reader.partitions({}, reader.latestOffset())
    assert len(parts) <= 3
    rows = [row[:3] for part in parts for row in reader.read(part)]
    assert rows == [(f"/{i:03}.log", at, line) for i in range(300) for at, line in ((0, b"one"), (4, b"two"))]
