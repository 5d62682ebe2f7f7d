"""Landed paged listings: follow each fetch's cursor chain.

A paged fetch of one key (a wallet for holdings, a contract for owners) in
one run (the UTC date of ``fetched_at``) is a linked list of requests: the
first sends no cursor, each later one sends the cursor the previous page
returned (``pageKey``, or ``page_key`` when that is absent or null).

Bodies are parsed where they are read, into small per-request metadata (status,
next cursor, item count), and chains are followed by pointer doubling:
``log2(pages)`` rounds of joins whose keys are single requests, so a fetch
of any length is spread over many tasks and no task holds a whole fetch. A
fetch leaves the rounds once they have covered as many pages as it landed.
Page bodies move once, to meet the reached requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.functions.columns import utc_date
from nftlens.session import checkpoint_dir

# Parse schema for chain metadata; items stay unparsed JSON text here.
PAGE_META = "struct<pageKey: string, page_key: string, collections: array<string>, owners: array<string>>"


FETCH = ["run_date", "key"]


def request_id(cursor) -> Column:
    """Names a request within its fetch: "" for the first one, which sends no cursor."""
    return F.when(F.col(cursor).isNull(), "").otherwise(F.concat(F.lit("#"), cursor))


def landings(pages: DataFrame, key: str) -> DataFrame:
    """Landed pages as (run_date, key, request_cursor, request, fetched_at, status, body)."""
    return pages.select(utc_date("fetched_at").alias("run_date"), F.col(key).alias("key"), "request_cursor",
                        request_id("request_cursor").alias("request"), "fetched_at", "status", "body")


def latest_landings(pages: DataFrame, key: str) -> DataFrame:
    """One row per (run_date, key, request): its latest landing."""
    latest = F.max(F.struct("fetched_at", "status", "body", "request_cursor")).alias("l")
    return landings(pages, key).groupBy(*FETCH, "request").agg(latest).select(*FETCH, "request", "l.*")


def page_metadata(landed: DataFrame, items_field: str) -> DataFrame:
    """``landed`` with small facts in place of the body: readable, next_cursor and items."""
    meta = F.from_json("body", PAGE_META)
    ok = F.col("status") == 200
    is_object = F.json_object_keys("body").isNotNull()
    return landed.select(
        *[c for c in landed.columns if c != "body"],
        (ok & is_object).alias("readable"),
        F.when(ok, F.coalesce(meta["pageKey"], meta["page_key"])).alias("next_cursor"),
        F.when(ok & meta[items_field].isNotNull(), F.size(meta[items_field])).otherwise(0).cast("int").alias("items"),
    )


def follow_chains(requests: DataFrame) -> DataFrame:
    """Reached requests of every fetch, with ``page_no`` and, on the last one,
    ``stop_reason``.

    ``requests`` has one row per (run_date, key, request) with status, readable
    and next_cursor; further columns are kept. A request continues to the one
    its next cursor names if it is a readable 200 page with a non-empty cursor
    that was requested; otherwise it ends the chain with its reason. Round k
    extends the known positions [0, 2^k) by the 2^k-step jump of each of their
    requests, then squares the jumps. A fetch of n requests repeats one by
    position n at the latest, so it needs no later position or longer jump: many
    short fetches beside a long one cost no more than their own pages. A chain
    whose last new request leads back to an earlier one is a "loop".
    """
    checkpoint_dir(requests.sparkSession)
    known = requests.select(*FETCH, F.col("request").alias("next"), F.lit(True).alias("known"))
    reason = (
        F.when(~((F.col("status") == 200) & F.col("readable")), "error")
        .when(F.col("next_cursor").isNull() | (F.col("next_cursor") == ""), "end")
        .when(F.col("known").isNull(), "missing")
    )
    sizes = requests.groupBy(*FETCH).agg(F.count(F.lit(1)).alias("n"))
    nodes = requests.withColumn("next", F.concat(F.lit("#"), "next_cursor")).join(known, [*FETCH, "next"], "left") \
        .withColumn("reason", reason).drop("known").join(sizes, FETCH).checkpoint()
    longest = nodes.agg(F.max("n")).first()[0] or 0
    jumps = nodes.where(F.col("reason").isNull()).select(*FETCH, "request", F.col("next").alias("to"), "n")
    path = nodes.where(F.col("request") == "").select(*FETCH, "request", F.lit(0).alias("page_no"), "n")
    step = 1
    while step <= longest:
        ahead = path.drop("n").join(jumps, [*FETCH, "request"]).select(*FETCH, F.col("to").alias("request"), (F.col("page_no") + step).alias("page_no"), "n")
        path = path.unionByName(ahead.where(F.col("page_no") <= F.col("n"))).checkpoint()
        step *= 2
        if step <= longest:
            jumps = jumps.where(F.col("n") >= step)
            onward = jumps.select(*FETCH, F.col("request").alias("to"), F.col("to").alias("far"))
            jumps = jumps.join(onward, [*FETCH, "to"]).select(*FETCH, "request", F.col("far").alias("to"), "n").checkpoint()
    # Whatever a path holds is reached, first at its smallest position; the last of these positions ends the chain.
    reached = path.groupBy(*FETCH, "request").agg(F.min("page_no").alias("page_no"))
    last = reached.groupBy(*FETCH).agg(F.max("page_no").alias("last"))
    stop = F.when(F.col("page_no") == F.col("last"), F.coalesce("reason", F.lit("loop")))
    return reached.join(nodes.drop("n", "next"), [*FETCH, "request"]).join(last, FETCH).withColumn("stop_reason", stop).drop("reason", "last")


def cursor_chains(pages: DataFrame, key: str, items_field: str) -> DataFrame:
    """Reached pages of every fetch, in chain order, with the stop reason on
    the last page: 'end', 'loop', 'missing' or 'error'.

    Columns: run_date, key, page_no, request_cursor, status, items, stop_reason.
    """
    facts = ["fetched_at", "status", "request_cursor", "readable", "next_cursor", "items"]
    latest = page_metadata(landings(pages, key), items_field).groupBy(*FETCH, "request").agg(F.max(F.struct(*facts)).alias("l"))
    return follow_chains(latest.select(*FETCH, "request", "l.*")).select(*FETCH, "page_no", "request_cursor", "status", "items", "stop_reason")


def runs_only(pages: DataFrame, runs) -> DataFrame:
    """Landed pages of the given fetch runs (UTC dates) only, as literal
    ``fetched_at`` bounds that reach the Parquet scan as pushed filters."""
    import datetime as dt

    cond = None
    for run in runs:
        lo = dt.datetime.combine(run, dt.time(0), tzinfo=dt.timezone.utc)
        one = (F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(lo + dt.timedelta(days=1)))
        cond = one if cond is None else cond | one
    return pages.where(cond)


def reached_pages(pages: DataFrame, key: str, items_field: str, chains: DataFrame | None = None) -> DataFrame:
    """Reached pages joined back to their bodies.

    Columns: run_date, key, page_no, request_cursor, status, items,
    stop_reason, body. ``chains`` may pass ``cursor_chains`` of the same
    pages when the caller needs them too, so they are followed once. Bodies
    are dealt out by request once, for both the latest landing and the join.
    """
    if chains is None:
        chains = cursor_chains(pages, key, items_field)
    bodies = latest_landings(pages, key).select(*FETCH, "request", "body")
    return chains.withColumn("request", request_id("request_cursor")).join(bodies, [*FETCH, "request"]).select(*chains.columns, "body")


def paged_fetch_chains(holding_pages: DataFrame) -> DataFrame:
    """Reached holdings pages per (run_date, owner_address)."""
    return cursor_chains(holding_pages, "owner_address", "collections").withColumnRenamed("key", "owner_address")


def fetch_failure_report(holding_pages: DataFrame, owner_pages: DataFrame) -> DataFrame:
    """Fetches that did not end cleanly, with how they ended."""

    def one(pages: DataFrame, key: str, items: str, source: str) -> DataFrame:
        fetches = pages.select(utc_date("fetched_at").alias("run_date"), F.col(key).alias("key")).distinct()
        chains = cursor_chains(pages, key, items)
        summary = chains.groupBy("run_date", "key").agg(
            F.count(F.lit(1)).cast("int").alias("pages"),
            F.max(F.struct("page_no", "status", "stop_reason")).alias("_last"),
        )
        j = fetches.join(summary, ["run_date", "key"], "left")
        reason = F.coalesce(F.col("_last.stop_reason"), F.lit("no_first_page"))
        return j.select(
            F.lit(source).alias("source"),
            "run_date",
            "key",
            F.coalesce("pages", F.lit(0)).cast("int").alias("pages"),
            F.col("_last.status").alias("last_status"),
            reason.alias("stop_reason"),
        ).where(F.col("stop_reason") != "end")

    return one(holding_pages, "owner_address", "collections", "holdings").unionByName(
        one(owner_pages, "contract", "owners", "owners")
    )

