"""Fetching a table of URLs into a ``responses`` table.

Fetching is a side effect: a task retry or a second action repeats requests.
The job therefore (1) fetches each distinct URL once, (2) bounds concurrency
by the number of partitions it spreads the URLs over, (3) turns every failure
into a row (status null, error text) instead of failing the task, and
(4) is meant to be saved once -- later steps read the saved responses, never
the fetch itself.

The transport is an argument: a function ``url -> (status, body, error)``.
The default uses the standard library's HTTP client with a timeout.

:func:`fetch_missing` saves answers batch by batch and asks only for URLs that have none
saved, so a run that was stopped goes on where it ended. How it asks is an argument too:
over the network with :func:`fetch_responses`, or offline with :func:`recorded_answers`.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurslake.functions.joins import small_side
from kurslake.session import save_once
from kurslake.sources.tables import read_saved

Transport = Callable[[str], tuple]
Ask = Callable[[DataFrame], DataFrame]  # URLs to their answers, as RESPONSES

RESPONSES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def http_get(url: str, timeout: float = 30.0) -> tuple:
    """GET ``url``: (status, body, error). Non-2xx replies keep their body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, body, None
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def fetch_responses(urls: DataFrame, transport: Transport = http_get, concurrency: int = 8) -> DataFrame:
    """One ``url, status, body, error`` row per distinct non-null URL in ``urls.url``.

    At most ``concurrency`` tasks fetch at the same time, each one URL after
    another; save the result before using it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url in batch["url"]:
                try:
                    status, body, error = transport(url)
                except Exception as exc:
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append((url, status, body, error))
            frame = pd.DataFrame(out, columns=["url", "status", "body", "error"])
            yield frame.astype({"status": "Int32"})

    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    return distinct.repartition(concurrency).mapInPandas(run, RESPONSES)


def recorded_answers(recorded: DataFrame) -> Ask:
    """Answer URLs from ``recorded`` replies (as RESPONSES) instead of the network.

    A URL without a recorded reply gets an error, like a host that can't be reached.
    """
    replies = recorded.select(*RESPONSES.names)

    def ask(urls: DataFrame) -> DataFrame:
        # Bodies stay where they are read as long as the URLs fit into a broadcast.
        wanted = save_once(urls.select("url").distinct())
        found = replies.join(small_side(wanted), "url", "left_semi")
        unknown = wanted.join(replies.select("url"), "url", "left_anti")
        nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in RESPONSES[1:3]]
        return found.unionByName(unknown.select("url", *nothing, F.lit("no reply recorded").alias("error")))

    return ask


def fetch_missing(urls: DataFrame, saved: str, ask: Ask, batches: int = 4) -> DataFrame:
    """One answer for every distinct non-null URL in ``urls.url``, asking only for those that ``saved`` lacks.

    Every batch is added to the folder ``saved`` as Parquet when all its URLs are answered,
    so a stopped run loses one batch at most. Failures are answers too; to ask for them
    again, start a new folder. Answers of URLs that aren't in ``urls`` are left alone.
    """
    spark = urls.sparkSession
    wanted = save_once(urls.where(F.col("url").isNotNull()).select("url").distinct())
    missing = save_once(wanted.join(read_saved(spark, saved, RESPONSES).select("url"), "url", "left_anti"))
    for batch in range(batches if not missing.isEmpty() else 0):
        part = missing.where(F.pmod(F.xxhash64("url"), F.lit(batches)) == batch)
        ask(part).select(*RESPONSES.names).write.mode("append").parquet(saved)
    return read_saved(spark, saved, RESPONSES).join(small_side(wanted), "url", "left_semi")
