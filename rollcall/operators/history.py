"""What each record's page showed over time.

A record is fetched again and again, mostly unchanged.  Every distinct page body is
parsed once; all else works on narrow rows that name a body by its digest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .extract import HOST, ballot_country, decode_ballots, read_records, typed_records, usable_pages
from .graph import checkpointed, stored

VOTES = ("yes", "no", "absent")


def _body() -> Column:
    return F.sha2("html", 256).alias("body")


def page_fetches(pages: DataFrame, host: str = HOST, record_ids: DataFrame | None = None) -> DataFrame:
    """Distinct (record_id, fetched_at, url, body) of usable pages, with ``place``.

    ``place`` orders the bodies that came from one url at one time by their text, and is 1
    otherwise, so that (fetched_at, url, place) orders a record's fetches without comparing
    pages.  Rows without a fetch time are left out.
    """
    usable = usable_pages(pages.where(F.col("fetched_at").isNotNull()), host)
    if record_ids is not None:
        usable = usable.join(record_ids.select("record_id").distinct(), "record_id", "left_semi")
    fetch = ["record_id", "fetched_at", "url"]
    fetches = stored(usable.select(*fetch, _body()).distinct(), "page-fetches")
    # Few fetches need their text.  Stored, they are known to be few, and the pages are not shuffled to meet them.
    several = stored(fetches.groupBy(*fetch).count().where("count > 1").select(*fetch), "ambiguous-fetches")
    by_text = F.row_number().over(Window.partitionBy(*fetch).orderBy("html"))
    places = usable.join(several, fetch, "left_semi").select(*fetch, "html").distinct().select(*fetch, _body(), by_text.alias("place"))
    return fetches.join(places, [*fetch, "body"], "left").fillna(1, ["place"])


def loadable_bodies(pages: DataFrame, host: str = HOST, record_ids: DataFrame | None = None) -> DataFrame:
    """body, title, agenda, vote_date, has_vote and ballots of every distinct usable page body that a load would accept."""
    usable = usable_pages(pages, host)
    if record_ids is not None:
        usable = usable.join(record_ids.select("record_id").distinct(), "record_id", "left_semi")
    parsed = typed_records(read_records(usable.select("html").distinct().select("html", _body())))
    return parsed.where(F.col("reason").isNull()).select("body", "title", "agenda", "vote_date", "has_vote", "ballots")


def body_votes(bodies: DataFrame) -> DataFrame:
    """(body, ballots): each country's first ballot on every body that decides or abstains at all.

    A body keeps its ballots in one row, in order of country; :func:`listed_votes` gives a row for each.
    Codes other than Y, N and A are written as ``-``.
    """
    def known(ballot: Column) -> Column:
        return F.substring_index(ballot, " ", 1).isin("Y", "N", "A")

    # A page counts by all of its ballots, a country's repeated ones included.
    cast = bodies.where("has_vote").where(F.exists("ballots", known))
    ranked = cast.select("body", F.array_sort(F.transform("ballots", lambda b, pos: F.struct(
        ballot_country(b).alias("country"), pos.alias("pos"), F.when(known(b), F.substring(b, 1, 1)).otherwise("-").alias("code")))).alias("ranked"))
    first = F.filter("ranked", lambda b, i: (i == 0) | (b["country"] != F.get("ranked", i - 1)["country"]))
    return ranked.select("body", first.alias("first")).select(
        "body", F.transform("first", lambda b: F.concat_ws(" ", b["code"], b["country"])).alias("ballots"))


def listed_votes(votes: DataFrame) -> DataFrame:
    """A row for each of the ``ballots``, with its country, yes, no and absent."""
    others = [c for c in votes.columns if c != "ballots"]
    return decode_ballots(votes.select(*others, F.explode("ballots").alias("ballot"))).select(*others, "country", *VOTES)


def vote_history(fetches: DataFrame, votes: DataFrame) -> DataFrame:
    """(record_id, country, vote, since, until): the periods in which a record's page showed a country's vote.

    ``until`` is the time of the first page that showed another vote of that country, or no
    longer listed it; null while the latest page still shows it.  Fetches whose body has no
    ``votes`` show nothing and change nothing.
    """
    shown = fetches.join(votes.select("body"), "body", "left_semi")
    order = Window.partitionBy("record_id").orderBy("fetched_at", F.desc("url"), F.desc("place"))
    changes = shown.withColumn("before", F.lag("body").over(order)).where("before is null or before <> body")
    versions = checkpointed(changes.select("record_id", "fetched_at", "body", F.row_number().over(order).alias("n"),
                                           F.lead("fetched_at").over(order).alias("next")))
    vote = F.when(F.col("yes"), "yes").when(F.col("no"), "no").when(F.col("absent"), "abstain").otherwise("nonvote").alias("vote")
    # Only the votes of pages that changed are compared.
    only = F.col("next").isNull() & (F.col("n") == 1)
    unchanged = listed_votes(versions.where(only).join(votes, "body")).select(
        "record_id", "country", vote, F.col("fetched_at").alias("since"), F.col("next").alias("until"))
    listed = listed_votes(versions.where(~only).join(votes, "body")).select("record_id", "country", "n", "fetched_at", "next", vote)
    by_country = Window.partitionBy("record_id", "country").orderBy("n")
    same = (F.lag("vote").over(by_country) == F.col("vote")) & (F.lag("n").over(by_country) == F.col("n") - 1)
    period = F.sum(F.when(same, 0).otherwise(1)).over(by_country)
    periods = listed.withColumn("period", period).groupBy("record_id", "country", "vote", "period").agg(
        F.min("fetched_at").alias("since"), F.max_by("next", "n").alias("until")).drop("period")
    return unchanged.unionByName(periods)


def votes_on(history: DataFrame, day: dt.date) -> DataFrame:
    """(record_id, country, vote, since) of the periods of ``history`` that include the end of ``day``."""
    end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return history.where((F.col("since") < end) & (F.col("until").isNull() | (F.col("until") >= end))).drop("until")
