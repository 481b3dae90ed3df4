"""Visit bounds against a brute-force ordering of each visitor's views."""

import datetime as dt

import pandas as pd
import pytest

from eventloom.operators.sessions import mark_visit_bounds, visit_page_flows
from eventloom.plans import pages

from helpers import tables

GAP = 30 * 60
VISITOR = ["project", "client_ip", "user_agent"]


def brute_force(pdf: pd.DataFrame, gap: int = GAP) -> dict:
    """view_id -> (opens, closes) by sorting every visitor's views."""
    out = {}
    timed = pdf[pdf["viewed_at"].notna()].copy()
    timed["_t"] = timed["viewed_at"].map(lambda t: int(t.timestamp() * 1_000_000))
    key = timed[VISITOR].astype(object).where(timed[VISITOR].notna(), "<null>")
    timed["_k"] = key.astype(str).agg("|".join, axis=1)
    for _, g in timed.sort_values(["_k", "_t", "view_id"]).groupby("_k", sort=False):
        ts, ids = list(g["_t"]), list(g["view_id"])
        for i, vid in enumerate(ids):
            opens = i == 0 or ts[i] - ts[i - 1] > gap * 1_000_000
            closes = i == len(ids) - 1 or ts[i + 1] - ts[i] > gap * 1_000_000
            out[vid] = (opens, closes)
    for vid in pdf.loc[pdf["viewed_at"].isna(), "view_id"]:
        out[vid] = (None, None)
    return out


def marked_of(df) -> dict:
    return {r["view_id"]: (r["opens_visit"], r["closes_visit"]) for r in df.collect()}


def test_made_up_views(spark):
    base = dt.datetime(2024, 3, 1, 9, 0, tzinfo=dt.timezone.utc)
    rows, vid = [], 0

    def add(project, ip, ua, seconds, page="/"):
        nonlocal vid
        vid += 1
        t = None if seconds is None else base + dt.timedelta(seconds=seconds)
        rows.append((vid, project, ip, ua, t, page))

    # One busy visitor with a third of the views, gaps around the limit.
    for s in [0, 10, 10, 1799, 3599, 3600, 5400 + 3600, 5400 + 3601 + GAP, 20000, 20000 + GAP]:
        add("p1", "10.0.0.1", "ua", s, f"/a{s % 3}")
    for s in range(0, 40 * 60, 61):
        add("p1", "10.0.0.9", "bot", s, "/hot")
    # Null user agent and null project form their own visitors.
    for s in [5, 100, 100 + GAP + 1]:
        add("p1", "10.0.0.1", None, s, "/n")
        add(None, "10.0.0.1", "ua", s, "/n")
    # A view exactly on a bucket edge and one just before it.
    add("p2", "::1", "ua", 1800 - 1, "/e")
    add("p2", "::1", "ua", 1800, "/e")
    add("p2", "::1", "ua", None, "/none")
    add("p3", "10.0.0.2", "ua", -1, "/neg")
    add("p3", "10.0.0.2", "ua", GAP - 1, "/neg")
    schema = "view_id long, project string, client_ip string, user_agent string, viewed_at timestamp, page string"
    df = spark.createDataFrame(rows, schema)
    got = marked_of(mark_visit_bounds(df, VISITOR))
    pdf = pd.DataFrame(rows, columns=["view_id", "project", "client_ip", "user_agent", "viewed_at", "page"])
    assert got == brute_force(pdf)

    flows = {
        (r["project"], r["page"]): (r["views"], r["entries"], r["exits"], r["bounces"])
        for r in visit_page_flows(mark_visit_bounds(df, VISITOR), ["project"], "page").collect()
    }
    assert flows[("p1", "/hot")] == (40, 1, 1, 0)
    assert flows[("p3", "/neg")] == (2, 1, 1, 0)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_page_views_table(spark, sf):
    views = spark.read.parquet(f"{tables(sf)}/page_views.parquet")
    got = marked_of(mark_visit_bounds(views, VISITOR))
    pdf = views.toPandas()
    assert got == brute_force(pdf)


def test_flows_report_counts_every_kept_view(spark):
    d = tables("sf0.01")
    flows = pages.session_page_flows(spark, d).agg({"views": "sum", "entries": "sum", "exits": "sum"}).collect()[0]
    kept = pages.page_path_view_counts(spark, d).agg({"views": "sum"}).collect()[0][0]
    assert flows["sum(views)"] == kept
    assert flows["sum(entries)"] == flows["sum(exits)"]
