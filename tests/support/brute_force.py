"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import itertools
import json
import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from datetime import date

import numpy as np

MESSAGE_FIELDS = (
    "station_id date tempAvg tempMax tempMin precipitation snowfall snowDepth percentDailySun"
    " averageWindSpeed maxWindSpeed weatherType lat lon elevation name"
).split()


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = set(), set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        result.add(frozenset(component))
    return result


def group_linked_items(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[list]:
    """Group items into connected components by evaluating ``is_linked`` on every pair."""
    indices = range(len(items))
    edges = [
        (a, b)
        for a, b in itertools.combinations(indices, 2)
        if is_linked(items[a], items[b])
    ]
    return [[items[index] for index in group] for group in components(indices, edges)]


def group_by_label(assignments: Iterable[tuple]) -> set[frozenset]:
    """Group ``(member, label)`` pairs into one set of members per label."""
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    )
    return 2 * 6371 * math.asin(min(half_chord, 1))


def within_cluster_sum_of_squares(clusters: Iterable[np.ndarray]) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum()
        for cluster in clusters
        if len(cluster)
    )


def decode_message(text: str) -> tuple | None:
    """Parse a message into its 16 field values, or return ``None`` if it must be rejected."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        body = json.loads(text, parse_constant=reject_constant)
        obs_date = date.fromisoformat(body["date"])
    except (ValueError, TypeError, KeyError):
        return None
    if str(obs_date) != body["date"]:
        return None

    values = []
    for name in MESSAGE_FIELDS:
        value = body.get(name)
        if name in ("station_id", "date", "name"):
            is_valid, default = isinstance(value, str), ""
        elif name in ("lat", "lon", "elevation"):
            is_valid, default = type(value) in (int, float), 0
        else:
            limit = 2**7 if name in ("percentDailySun", "weatherType") else 2**31
            is_valid = type(value) is int and -limit <= value < limit
            default = 0
        if value is not None and not is_valid:
            return None
        values.append(default if value is None else value)
    station_id, _, *measures, lat, lon, elevation, name = values
    with np.errstate(over="ignore"):
        elevation = float(np.float32(elevation))
    return station_id, obs_date, *measures, float(lat), float(lon), elevation, name
