"""Files cut into blocks at any byte give the records of whole files."""

import random

import pytest

from tests.test_csv import BODIES
from tillflow.sources import csv_lines, csv_records


def made_up_files() -> dict[str, str]:
    rng = random.Random(7)
    parts = ['"', '""', ",", "\n", "\r\n", "\r", "a", "b c", 'x"y', '"1 Main St\nTown",', "é"]
    files = {f"junk{i:02d}.csv": "".join(rng.choices(parts, k=rng.randint(1, 40))) for i in range(20)}
    # Without its last line feed a file may end in a carriage return, in a quote or in an empty line.
    return {**BODIES, **files, "open.csv": 'a,"b\nc\n', "cr.csv": "a\nb\r", "empty_lines.csv": "\n\n\na\n\n"}


@pytest.mark.parametrize("block", [1 << 20, 23])
def test_blocks_give_the_records_of_whole_files(spark, tmp_path, block):
    files = made_up_files()
    for name, body in files.items():
        (tmp_path / name).write_bytes(body.encode())
    whole = csv_records.split_records(csv_records.read_landed_files(spark, str(tmp_path)))
    want = {(r.file_name, r.record_no): r.record for r in whole.collect()}
    settings = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": 0}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = csv_lines.read_records(spark, str(tmp_path)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    found = {(r.file_name, r.record_no): r.record for r in rows}
    assert len(rows) == len(found)
    assert sorted(found.items()) == sorted(want.items())
