"""Key lists, account landing and the transaction page walk."""

from __future__ import annotations

import datetime as dt
import json

from ledgerflow.sources import feed

RUN = "2024-07-01T06:00:00+00:00"
PAGES = ("request_id bigint, run_started_at string, account_id string, page int, status int, "
         "body string, requested_at timestamp")
RESPONSES = ("request_id bigint, run_started_at string, item_id string, status int, body string, "
             "requested_at timestamp")
AT = dt.datetime(2024, 7, 1, 6, 0, 0)


def body(total, ids, omit_total=False):
    page = {"results": [{"id": i, "amount": -1.0} for i in ids]}
    if not omit_total:
        page["total"] = total
    return json.dumps(page)


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(rid, RUN, acc, page, status, text, AT) for rid, acc, page, status, text in rows], PAGES
    )


def walk(spark, rows):
    df = pages_df(spark, rows)
    verdict = {r.account_id: r for r in feed.walk_pages(df).collect()}
    records = feed.assemble_transaction_pages(df).collect()
    return verdict, records


def test_total_reached_over_three_pages(spark):
    ids = [f"x{i}" for i in range(1001)]
    rows = [(1, "a", 1, 200, body(1001, ids[:500])), (2, "a", 2, 200, body(1001, ids[500:1000])),
            (3, "a", 3, 200, body(1001, ids[1000:]))]
    verdict, records = walk(spark, rows)
    assert verdict["a"].ok and verdict["a"].stop_page == 3
    assert len(records) == 1001


def test_exact_total_needs_one_page_and_ignores_later_pages(spark):
    ids = [f"x{i}" for i in range(500)]
    rows = [(1, "a", 1, 200, body(500, ids)), (2, "a", 2, 200, body(500, ["late"]))]
    verdict, records = walk(spark, rows)
    assert verdict["a"].stop_page == 1 and len(records) == 500


def test_missing_total_stops_after_page(spark):
    rows = [(1, "a", 1, 200, body(None, ["p1"], omit_total=True)), (2, "a", 2, 200, body(5, ["p2"]))]
    verdict, records = walk(spark, rows)
    assert verdict["a"].ok and [r.id for r in records] == ["p1"]


def test_zero_total_is_success_without_rows(spark):
    verdict, records = walk(spark, [(1, "a", 1, 200, body(0, []))])
    assert verdict["a"].ok and records == []


def test_failed_second_page_drops_the_account_only(spark):
    rows = [(1, "a", 1, 200, body(3, ["a1", "a2"])), (2, "a", 2, 503, "<html>down</html>"),
            (3, "b", 1, 200, body(1, ["b1"]))]
    verdict, records = walk(spark, rows)
    assert not verdict["a"].ok and verdict["a"].fail_request_id == 2 and verdict["a"].fail_status == 503
    assert [r.id for r in records] == ["b1"]


def test_empty_page_before_total_fails(spark):
    rows = [(1, "a", 1, 200, body(3, ["a1"])), (2, "a", 2, 200, body(3, []))]
    verdict, records = walk(spark, rows)
    assert not verdict["a"].ok and verdict["a"].fail_status == 200 and records == []


def test_missing_page_fails_with_no_request(spark):
    rows = [(1, "a", 1, 200, body(3, ["a1"])), (3, "a", 3, 200, body(3, ["a2", "a3"]))]
    verdict, _ = walk(spark, rows)
    assert not verdict["a"].ok and verdict["a"].fail_request_id is None


def test_running_out_of_pages_fails(spark):
    verdict, _ = walk(spark, [(1, "a", 1, 200, body(9, ["a1"]))])
    assert not verdict["a"].ok and verdict["a"].fail_request_id is None


def test_repeated_record_and_repeated_page(spark):
    rows = [(1, "a", 1, 200, body(2, ["dup"])), (2, "a", 2, 200, body(2, ["dup"])),
            (3, "a", 2, 200, body(2, ["dup2"]))]
    verdict, records = walk(spark, rows)
    assert verdict["a"].ok
    assert sorted(r.id for r in records) == ["dup", "dup2"]


def test_source_keys_trim_and_dedupe(spark):
    df = spark.createDataFrame([(1, RUN, " a, ,b,a"), (2, RUN, "b ,c,"), (3, "other", " , ")],
                               "list_id bigint, run_started_at string, item_ids string")
    got = sorted((r.run_started_at, r.item_id) for r in feed.source_keys(df).collect())
    assert got == [(RUN, "a"), (RUN, "b"), (RUN, "c")]


def test_land_accounts_first_response_and_failures(spark):
    keys = spark.createDataFrame([(RUN, "i1"), (RUN, "i2"), (RUN, "i3"), (RUN, "i4")],
                                 "run_started_at string, item_id string")
    ok_body = json.dumps({"total": 2, "results": [{"id": "acc1"}, {"id": "acc1"}]})
    responses = spark.createDataFrame([
        (10, RUN, "i1", 200, ok_body, AT),
        (11, RUN, "i1", 500, '{"code": 500}', AT),
        (12, RUN, "i2", 401, '{"codeDescription": "UNAUTHORIZED"}', AT),
        (13, RUN, "i3", 200, json.dumps({"total": 0}), AT),
        (14, RUN, "i9", 200, ok_body, AT),
    ], RESPONSES)
    landed = feed.land_accounts(keys, responses).collect()
    assert sorted((r.item_id, r.position, r.account_id) for r in landed) == [("i1", 0, "acc1"), ("i1", 1, "acc1")]
    assert json.loads(landed[0].record) == {"id": "acc1"}
    empty_pages = spark.createDataFrame([], PAGES)
    failed = {(r.kind, r.key): r.status for r in feed.failed_keys(keys, responses, empty_pages).collect()}
    assert failed == {("item", "i2"): 401, ("item", "i4"): None}


def test_record_field_profile_types(spark):
    text = json.dumps({"total": 2, "results": [{"id": "1", "amount": 1.5, "m": None},
                                               {"id": "2", "amount": "n/a", "m": {"x": 1}}, 7]})
    df = pages_df(spark, [(1, "a", 1, 200, text)])
    got = {r.field: (r.records, r.nulls, r.json_types) for r in feed.record_field_profile(df).collect()}
    assert got == {"id": (2, 0, ["string"]), "amount": (2, 0, ["number", "string"]),
                   "m": (2, 1, ["null", "object"])}


def test_running_counts_across_blocks(spark):
    rows = []
    for acc, pages in (("a", [1, 2, 3, 4, 5, 6, 7]), ("b", [1, 2, 4, 5]), ("c", [2])):
        for p in pages:
            rows.append((p * 10 + ord(acc), acc, p, 200, body(99, [f"{acc}{p}-{i}" for i in range(p % 3)])))
    meta = feed.page_metadata(pages_df(spark, rows))
    small = {(r.account_id, r.page): (r._cum, r._rn) for r in feed.running_page_counts(meta, block=2).collect()}
    whole = {(r.account_id, r.page): (r._cum, r._rn) for r in feed.running_page_counts(meta, block=1000).collect()}
    assert small == whole
    assert small[("a", 7)] == (sum(p % 3 for p in range(1, 8)), 7)
    assert small[("b", 4)] == (1 + 2 + 1, 3)


def test_walk_is_the_same_for_any_block_size(spark):
    ids = [f"x{i}" for i in range(1001)]
    rows = [(1, "a", 1, 200, body(1001, ids[:500])), (2, "a", 2, 200, body(1001, ids[500:1000])),
            (3, "a", 3, 200, body(1001, ids[1000:])), (4, "b", 1, 200, body(3, ["b1"])),
            (5, "b", 3, 200, body(3, ["b2", "b3"]))]
    df = pages_df(spark, rows)
    for block in (1, 2, 1024):
        got = {r.account_id: (r.ok, r.stop_page) for r in feed.walk_pages(df, block=block).collect()}
        assert got == {"a": (True, 3), "b": (False, None)}


def test_non_object_elements_do_not_void_a_page(spark):
    text = json.dumps({"total": 4, "results": [{"id": "x1"}, 7, "s", {"id": "x2"}]})
    df = pages_df(spark, [(1, "a", 1, 200, text)])
    got = [(r.position, r.id) for r in feed.assemble_transaction_pages(df).collect()]
    assert sorted(got, key=str) == sorted([(0, "x1"), (1, None), (2, None), (3, "x2")], key=str)
    assert feed.fetch_completeness(df).first().outcome == "complete"
