"""Fetching with a fake transport: each distinct URL once, failures as rows."""

from __future__ import annotations

import os

import pytest

from comparison import scale_dir
from kurslake.jobs.listings import fetch_queued
from kurslake.sources.fetch import fetch_missing, fetch_responses, recorded_answers


def test_fetch_each_url_once_and_keep_failures(spark):
    # Made-up replies keyed by URL, standing in for a web server. The
    # transport is defined here so it is shipped to the workers by value.
    replies = {
        "https://ex.example.com/a": (200, "<html>a</html>", None),
        "https://ex.example.com/b": (404, "not found", None),
    }

    def fake_transport(url):
        if url == "https://ex.example.com/boom":
            raise ConnectionResetError("reset by peer")
        return replies.get(url, (None, None, "timeout"))

    urls = spark.createDataFrame(
        [("https://ex.example.com/a",), ("https://ex.example.com/a",), ("https://ex.example.com/b",),
         ("https://ex.example.com/boom",), ("https://ex.example.com/slow",), (None,)],
        "url string",
    )
    got = {r.url: (r.status, r.body, r.error) for r in fetch_responses(urls, fake_transport, 3).collect()}
    assert got["https://ex.example.com/a"] == (200, "<html>a</html>", None)
    assert got["https://ex.example.com/b"] == (404, "not found", None)
    assert got["https://ex.example.com/boom"][0] is None
    assert got["https://ex.example.com/boom"][2].startswith("ConnectionResetError")
    assert got["https://ex.example.com/slow"] == (None, None, "timeout")
    assert len(got) == 4


# Made-up replies keyed by URL.
RECORDED = [("a", 200, "<html>a</html>", None), ("b", 503, None, None), ("c", None, None, "timeout"), ("z", 200, "never asked for", None)]


def test_a_stopped_run_asks_only_for_what_is_missing(spark, scratch_dir):
    answers = recorded_answers(spark.createDataFrame(RECORDED, "url string, status int, body string, error string"))
    queue = spark.createDataFrame([(u, 1) for u in ["a", "b", "a", "c", "unknown", "d", None]], "url string, extra int")
    saved, asked = os.path.join(scratch_dir, "replies"), []

    def stops_after_two_batches(urls):
        if len(asked) == 2:
            raise InterruptedError("stopped for the test")
        asked.append({r.url for r in urls.collect()})
        return answers(urls)

    with pytest.raises(InterruptedError):
        fetch_missing(queue, saved, stops_after_two_batches)
    first = set().union(*asked)

    def counted(urls):
        asked.append({r.url for r in urls.collect()})
        return answers(urls)

    got = {r.url: (r.status, r.body, r.error) for r in fetch_missing(queue, saved, counted).collect()}
    assert sorted(url for urls in asked for url in urls) == ["a", "b", "c", "d", "unknown"]
    assert first
    assert got == {
        "a": (200, "<html>a</html>", None), "b": (503, None, None), "c": (None, None, "timeout"),
        "d": (None, None, "no reply recorded"), "unknown": (None, None, "no reply recorded"),
    }
    before = len(asked)
    assert fetch_missing(queue.where("url = 'a'"), saved, counted).count() == 1
    assert len(asked) == before


def test_the_queue_is_answered_from_recorded_replies(spark):
    tables = scale_dir()
    queue, replies = (spark.read.parquet(os.path.join(tables, f"{name}.parquet")) for name in ("fetch_queue", "recorded_replies"))
    recorded = {r.url: (r.status, r.body, r.error) for r in replies.collect()}
    expected = {r.url: recorded.get(r.url, (None, None, "no reply recorded")) for r in queue.collect()}
    rows = fetch_queued(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {r.url: (r.status, r.body, r.error) for r in rows} == expected
