"""Reference implementations of the report backfill and response archival jobs."""

from copy import copy
from datetime import timedelta

from tests.brute_force import facts, feeds
from tests.brute_force.reports import summarise


def report_backfill(t):
    for day in {row.fetched_at.date() for row in t.weather + t.polls}:
        tables_as_of = copy(t)
        tables_as_of.weather, tables_as_of.polls = (
            [row for row in log if row.fetched_at.date() <= day]
            for log in (t.weather, t.polls)
        )
        pairs = zip(
            facts.weather_refresh(tables_as_of), facts.capacity_replay(tables_as_of)
        )
        for row in summarise(
            [fact._replace(bikes=update[2]) for fact, update in pairs], t.states
        ):
            yield day, *row


def response_archive(t):
    timestamps = [row.fetched_at for log in t.logs.values() for row in log]
    cutoff = max(timestamps) - timedelta(hours=48) if timestamps else None

    def classify_retention(service, log, required_ids):
        for row in log:
            status = "needed" if row[0] in required_ids else "archived"
            yield service, row[0], row.fetched_at, (
                "recent" if row.fetched_at >= cutoff else status
            )

    last = {poll.feed_id: poll.poll_id for poll in t.polls}
    last_ok = {
        poll.feed_id: poll.poll_id
        for poll in feeds.poll_status(t)
        if poll.outcome == "ok"
    }
    polls = list(
        classify_retention("directory", t.polls, {*last.values(), *last_ok.values()})
    )
    retained_polls = {row[1] for row in polls if row[3] != "archived"}
    detail_ids = {
        row[1:3]: row.response_id for row in t.details if row.poll_id in retained_polls
    }
    weather_ids = {
        rows[-1].response_id for rows in feeds.temperatures_by_point(t).values() if rows
    }
    return [
        *polls,
        *classify_retention("detail", t.details, set(detail_ids.values())),
        *classify_retention("weather", t.weather, weather_ids),
    ]
