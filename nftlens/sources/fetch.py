"""Paged fetch of a key table through a caller-supplied transport.

Each key (a wallet or a contract) is fetched page by page: the first
request sends no cursor, later ones send the cursor of the previous page
(``pageKey`` or ``page_key``). A request whose answer is not 200 is sent again,
up to a number of attempts. Fetching stops when they are used up, at an
unreadable body, an empty cursor, or a cursor already sent for that key.

The key table stays distributed: ``mapInPandas`` runs the fetch loop on the
executors, and the partition count caps how many keys are fetched at once.
Pages come back as rows ``(key, page_no, request_cursor, attempts, status,
fetched_at, body)``, and should be written before they are parsed, so that
task retries never cause a second round of requests to be parsed twice.

``replayed_fetch`` gives what such a fetch would have returned from a provider
that answers with landed pages, without sending anything.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlens.functions.workers import ship_by_value
from nftlens.sources.pages import follow_chains, landings, page_metadata, runs_only

# transport(key, cursor) -> (status, body text)
Transport = Callable[[str, "str | None"], "tuple[int, str]"]

#: How often a request is sent before its key is given up.
ATTEMPTS = 10
COLUMNS = ["key", "page_no", "request_cursor", "attempts", "status", "fetched_at", "body"]
PAGE_SCHEMA = "key string, page_no int, request_cursor string, attempts int, status int, fetched_at timestamp, body string"


def next_cursor(body: str) -> str | None:
    """The cursor a page body returns, or None."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    cursor = doc.get("pageKey")
    if cursor is None:
        cursor = doc.get("page_key")
    return cursor if isinstance(cursor, str) and cursor else None


def fetch_pages(key: str, transport: Transport, attempts: int = ATTEMPTS, pause: float = 0) -> Iterator[tuple]:
    """Every page of one key, following cursors until they end or repeat.
    ``pause`` seconds pass before a request is sent again."""
    sent = set()
    cursor = None
    while True:
        for attempt in range(1, attempts + 1):
            status, body = transport(key, cursor)
            if status == 200:
                break
            if attempt < attempts:
                time.sleep(pause)
        yield key, len(sent), cursor, attempt, int(status), dt.datetime.now(dt.timezone.utc), body
        sent.add(cursor)
        cursor = next_cursor(body) if status == 200 else None
        if cursor is None or cursor in sent:
            return


def paged_fetch(keys: DataFrame, transport: Transport, key_col: str = "key", partitions: int | None = None,
                attempts: int = ATTEMPTS, pause: float = 0) -> DataFrame:
    """Fetch every distinct key of ``keys`` once; returns landed-page rows."""
    distinct = keys.select(key_col).distinct()
    if partitions:
        distinct = distinct.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for key in pdf[key_col]:
                for page in fetch_pages(key, transport, attempts, pause):
                    yield pd.DataFrame([page], columns=COLUMNS)

    return distinct.mapInPandas(run, PAGE_SCHEMA)


def replayed_fetch(keys: DataFrame, pages: DataFrame, key_col: str, run: dt.date, attempts: int = ATTEMPTS) -> DataFrame:
    """The pages a fetch of ``keys(key)`` would return if the provider answered
    as it did on the UTC day ``run``: (key, page_no, request_cursor, attempts, status, body).

    The n-th attempt of a request gets its n-th landing of that day, and later
    attempts the last one; copies of a landing count once. A request that never
    landed gets status 404 and no body. Requests are answered before chains are
    followed, since their answers don't depend on each other.
    """
    wanted = keys.select("key").distinct()
    landed = landings(runs_only(pages, [run]), key_col).join(wanted, "key", "left_semi")
    request = ["run_date", "key", "request"]
    in_time = Window.partitionBy(*request).orderBy("fetched_at")
    tries = page_metadata(landed, "owners").drop("items").dropDuplicates([*request, "fetched_at"]) \
        .withColumn("attempt", F.row_number().over(in_time)).where(F.col("attempt") <= attempts)
    answer = F.struct("attempt", "fetched_at", "status", "request_cursor", "readable", "next_cursor")
    answers = tries.groupBy(*request).agg(F.min(F.when(F.col("status") == 200, answer)).alias("good"), F.max(answer).alias("latest")).select(
        *request, F.coalesce("good.attempt", F.lit(attempts)).alias("attempts"), F.coalesce("good", "latest").alias("a")).select(*request, "attempts", "a.*")
    chains = follow_chains(answers).drop("run_date")
    bodies = landed.groupBy("key", "request", "fetched_at").agg(F.first("body").alias("body"))
    found = chains.join(bodies, ["key", "request", "fetched_at"]).select("key", "page_no", "request_cursor", "attempts", "status", "body")
    beyond = chains.where(F.col("stop_reason") == "missing").select("key", (F.col("page_no") + 1).alias("page_no"), F.col("next_cursor").alias("request_cursor"))
    never = wanted.join(chains, "key", "left_anti").select("key", F.lit(0).alias("page_no"), F.lit(None).cast("string").alias("request_cursor"))
    return found.unionByName(beyond.union(never).select("*", F.lit(attempts).alias("attempts"), F.lit(404).alias("status"), F.lit(None).cast("string").alias("body")))


class StaticTransport:
    """Offline transport serving pages from a mapping ``{(key, cursor): (status,
    body)}``, or to a list of them for successive attempts, the last one for
    all later ones. Unknown requests get a 404."""

    def __init__(self, pages: dict):
        self.pages = {k: v if isinstance(v, list) else [v] for k, v in pages.items()}
        self.asked: Counter = Counter()

    def __call__(self, key: str, cursor: str | None) -> tuple[int, str]:
        answers = self.pages.get((key, cursor), [(404, '{"error": "not found"}')])
        self.asked[key, cursor] += 1
        return answers[min(self.asked[key, cursor], len(answers)) - 1]


ship_by_value(__name__)
