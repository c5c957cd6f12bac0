"""Reading landed JSON-lines files directly. File contents are made up for the test."""

import os

from churnscope.plans import inputs, warehouse
from churnscope.sources.lines import read_jsonl_folder


def test_folder_lines_are_numbered_exactly(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.jsonl").write_text('{"log_type":"LOGIN"}\n\n   \n{"log_t\n{"account":"x"}\n')
    (folder / "b.jsonl").write_text('{"k":1}\r\n{"k":2}')
    (folder / "empty.jsonl").write_text("")
    (folder / ".hidden.jsonl").write_text('{"k":3}\n')
    rows = sorted((r.source_file, r.line_no, r.raw) for r in read_jsonl_folder(spark, str(folder)).collect())
    assert rows == [("a.jsonl", 1, '{"log_type":"LOGIN"}'), ("a.jsonl", 2, ""), ("a.jsonl", 3, "   "),
                    ("a.jsonl", 4, '{"log_t'), ("a.jsonl", 5, '{"account":"x"}'),
                    ("b.jsonl", 1, '{"k":1}'), ("b.jsonl", 2, '{"k":2}')]
    assert os.path.exists(folder / "empty.jsonl")


def test_numbering_lines_does_not_shuffle_their_text(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"k":1}\n' * 1000)
    plan = read_jsonl_folder(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_inferred_read_merges_fields_by_name(spark, tmp_path):
    from churnscope.sources.lines import read_json_events
    folder = tmp_path / "inferred"
    folder.mkdir()
    (folder / "a.jsonl").write_text('{"log_type":"LOGIN","account":7,"details":{"ip":"1.2.3.4"}}\n'
                                    '{"log_type":"LOGIN","account":7,"details":{"ip":"1.2.3.4"}}\n')
    (folder / "b.jsonl").write_text('{"log_type":"SIGN_UP","account":"x9","plan":"BASIC"}\n{"broken\n')
    rows = sorted((r.source_file, r.log_type, r.account, r.details, r.plan)
                  for r in read_json_events(spark, str(folder)).collect())
    assert rows == [("a.jsonl", "LOGIN", "7", '{"ip":"1.2.3.4"}', None)] * 2 + [("b.jsonl", "SIGN_UP", "x9", None, "BASIC")]


def test_jsonl_folder_splits_files_and_numbers_every_line(spark, tmp_path):
    texts = {"activity-1.jsonl": "".join(f'{{"a":{i}}}\r\n' for i in range(500)), "activity-2.jsonl": "x\n\n\n", "accounts-3.jsonl": "",
             "accounts-4.jsonl": "no end"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_jsonl_folder(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
        got = {(r.source_file, r.line_no): r.raw for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("activity-1.jsonl", i + 1): f'{{"a":{i}}}' for i in range(500)}
    expected |= {("activity-2.jsonl", 1): "x", ("activity-2.jsonl", 2): "", ("activity-2.jsonl", 3): "", ("accounts-4.jsonl", 1): "no end"}
    assert got == expected


def test_jobs_run_on_a_jsonl_folder_and_replace_its_warehouse(spark, tmp_path):
    login = '{"log_type":"LOGIN","account":"a","date":"2019-01-01T08:00:00Z"}\n'
    (tmp_path / "activity-1.jsonl").write_text(login)
    assert {r.table_name: r.row_count for r in warehouse.warehouse_refresh(spark, str(tmp_path)).collect()}["login"] == 1
    (tmp_path / "activity-2.jsonl").write_text(login * 2)
    assert warehouse.dashboard_reports(spark, str(tmp_path)).count() == 5
    assert warehouse.warehouse_of(spark, str(tmp_path)).read("login").count() == 1
    assert {r.table_name: r.row_count for r in warehouse.warehouse_refresh(spark, str(tmp_path)).collect()}["login"] == 3
    assert [r.kind for r in inputs.listing(spark, str(tmp_path)).collect()] == ["activity"] * 2
