"""Reference implementations of the reports built from the stored tables."""

import statistics
from datetime import timedelta

from tests.brute_force.common import band, group_by, drop_nulls, mean, total
from tests.brute_force.feeds import temperatures_by_point


def group_by_state(facts, states):
    matched_facts = [fact for fact in facts if fact.state_id in states]
    return sorted(group_by(matched_facts, lambda fact: states[fact.state_id]).items())


def summarise(facts, states):
    return [
        (
            s,
            mean(f.weather for f in rows),
            mean(f.bikes for f in rows),
            total(f.pop for f in rows),
        )
        for s, rows in group_by_state(facts, states)
    ]


def state_summary(t):
    return summarise(t.facts, t.states)


def state_report(t):
    """Yield report fields, omitting the full line because the temperature's last digits may vary."""
    yield 0, None, None, None, None
    for line_no, (state, weather, bikes, pop) in enumerate(state_summary(t), 1):
        yield line_no, state, weather, (
            "None" if bikes is None else format(bikes, ".2f")
        ), str(pop)


def capacity_bars(t):
    return [
        (row[0], n, row[2], row[2] or 0.0) for n, row in enumerate(state_summary(t), 1)
    ]


def population_bars(t):
    served = summarise([fact for fact in t.facts if fact.bikes is not None], t.states)
    return [(row[0], bar_no, row[3]) for bar_no, row in enumerate(served, 1)]


def population_scatter(t):
    return [(state, pop, bikes) for state, _, bikes, pop in state_summary(t)]


def weather_scatter(t):
    return [row[:3] for row in state_summary(t)]


def state_coverage(t):
    def compute_metrics(rows):
        served = [fact for fact in rows if fact.bikes is not None]
        with_weather = [fact for fact in rows if fact.weather is not None]
        pop = total(f.pop for f in rows)
        bikes = total(f.bikes for f in rows)
        weighted_samples = [
            (f.weather, f.pop) for f in with_weather if (f.pop or 0) > 0
        ]
        return (
            *(
                len(rows),
                len(served),
                len(with_weather),
                pop,
                total(f.pop for f in served),
                bikes,
            ),
            100_000 * bikes / pop if served and (pop or 0) > 0 else None,
            statistics.fmean(*zip(*weighted_samples)) if weighted_samples else None,
        )

    groups = group_by_state(t.facts, t.states)
    yield from ((False, state, *compute_metrics(rows)) for state, rows in groups)
    yield True, "ALL", *compute_metrics([fact for _, rows in groups for fact in rows])


def top_cities_per_state(t):
    for state, rows in group_by_state(
        {fact[1:3]: fact for fact in t.facts}.values(), t.states
    ):
        unserved = [f for f in rows if f.bikes is None and f.pop is not None]
        rankings = {
            "most_bikes": [(-f.bikes, f) for f in rows if f.bikes is not None],
            "largest_unserved": [(-f.pop, f) for f in unserved],
        }
        for ranking, scored in rankings.items():
            for rank, (_, fact) in enumerate(sorted(scored)[:10], 1):
                yield state, ranking, rank, fact.id, fact.city, fact.pop, fact.bikes


def capacity_correlations(t):
    samples = {
        ("state", "pop"): [row[1:] for row in population_scatter(t)],
        ("state", "weather"): [row[1:] for row in weather_scatter(t)],
        ("city", "pop"): [(fact.pop, fact.bikes) for fact in t.facts],
        ("city", "weather"): [(fact.weather, fact.bikes) for fact in t.facts],
    }
    for key, points in samples.items():
        xs, ys = (
            [point[axis] for point in points if None not in point] for axis in (0, 1)
        )
        if len(set(xs)) < 2:
            yield *key, len(xs), None, None, None
        else:
            correlation = statistics.correlation(xs, ys) if len(set(ys)) > 1 else None
            yield *key, len(xs), correlation, *statistics.linear_regression(xs, ys)


def population_weather_grid(t):
    valid_rows = [
        fact for fact in t.facts if (fact.pop or 0) > 0 and fact.weather is not None
    ]
    cells = group_by(
        valid_rows, lambda fact: (10 ** (len(str(fact.pop)) - 1), band(fact.weather))
    )
    for cell, rows in cells.items():
        bikes = drop_nulls(fact.bikes for fact in rows)
        yield *cell, len(rows), len(bikes), sum(fact.pop for fact in rows), mean(bikes)


def daily_state_weather(t):
    for state, facts in group_by_state(t.facts, t.states):
        temps_by_day = {}
        for fact in facts:
            responses = temperatures_by_point(t)[fact.lat, fact.lon]
            for day, rows in group_by(
                responses, lambda row: row.fetched_at.date()
            ).items():
                temps_by_day.setdefault(day, []).append(
                    [row.temperature for row in rows]
                )
        means = {
            day: mean(map(mean, city_temps)) for day, city_temps in temps_by_day.items()
        }
        for day, city_temps in temps_by_day.items():
            min_max = min(map(min, city_temps)), max(map(max, city_temps))
            yield state, day, len(city_temps), means[day], *min_max, means.get(
                day - timedelta(1)
            )
