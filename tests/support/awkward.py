"""Edge-case test dataset covering boundary values, duplicates, ties, blanks and nulls."""

import itertools
from datetime import UTC, date, datetime
from pathlib import Path

from skyledger.schemas import OBSERVATION
from tests.support.rows import (
    DAY,
    Record,
    ago,
    date_range,
    dead_letter,
    job_run,
    landed,
    message,
    observation,
    payload,
    delivery_report,
    request,
    snapshot,
    station,
    write_dataset,
)

# Synthetic, deliberately malformed messages. Ingestion must reject all of them.
MALFORMED_MESSAGES = (
    None,
    "",
    "  \n",
    "relay fault",
    "null",
    "17",
    '"text"',
    "{}",
    f"[{payload()}]",
    payload()[:-1],
    payload() + " trailing",
    payload() + payload(),
    payload() + "," + payload(),
    payload() + "]",
    payload().replace('"', "'"),
    payload(date=None),
    payload(date="2021-02-29"),
    payload(date="2020-1-1"),
    payload(date="01/02/2020"),
    payload(date="2020-01-01T00:00:00"),
    payload(date="2020-01-01\n"),
    payload(date=20200101),
    payload(station_id=12),
    payload(name={"first": "HILL"}),
    payload(name=True),
    payload(name=False),
    payload(name=-1.5),
    payload(name=[]),
    payload(tempMax="12"),
    payload(tempMax=""),
    payload(tempMax=12.0),
    payload(tempMax=True),
    payload(tempMax=[12]),
    payload(tempMax=2**31),
    payload(precipitation=10**30),
    payload(weatherType=128),
    payload(percentDailySun=-129),
    payload(lat="1.5"),
    payload(lat="NaN"),
    payload(elevation={"m": 3}),
)

VALID_MESSAGES = (
    '{"date":"2020-02-29"}',
    f" \n{payload()}\n ",
    payload(station_id=None, tempMax=None, name=None, lat=None),
    payload(tempMax=2**31 - 1, tempMin=-(2**31), weatherType=127, percentDailySun=-128),
    payload(name="true", station_id="[1]", qualityFlag="-1"),
    payload(name="", station_id='"quoted"'),
    payload(lat=3, lon=-1e2, elevation=7),
    payload(TEMPMAX="wrong case", sensor={"tempMax": 850, "name": 4}),
    payload(name=' "Żółć" \\ 😀\t', station_id="12"),
    payload(tempMax=450, precipitation=1000, qualityFlag="ok"),
    payload(tempMin=-300, station_id="ZZ001", qualityFlag=7),
    payload(snowfall=300, qualityFlag={"level": "ok"}),
    payload(weatherType=10, qualityFlag=None),
    payload(tempMax=601),
    payload(tempMax=500, date="2025-01-02"),
    payload(tempMax=500, date="2025-01-01"),
    payload(date="1500-03-01"),
)


def write_edge_case_dataset(folder: Path) -> str:
    return write_dataset(
        folder,
        observations_source=_source(),
        observations_historical=_history(),
        observations_streaming=_landed(),
        observation_messages=_messages(),
        dead_letters=[
            dead_letter(62, topic_partition=1, ingested_at=ago(days=30)),
            *[dead_letter(70, topic_partition=1, ingested_at=ago(days=30, seconds=-1))]
            * 2,
            dead_letter(5, topic_partition=9, error_text="cut off"),
        ],
        delivery_reports=[
            *[delivery_report(0, ago(hours=1, seconds=300))] * 2,
            delivery_report(1, ago(hours=1, seconds=300, microseconds=1)),
            delivery_report(2, ago(minutes=30)),
            delivery_report(900, ago(seconds=300)),
            delivery_report(901, ago(seconds=299)),
            delivery_report(902, datetime(2024, 12, 30, 23, 59, 59, 999_999, UTC)),
        ],
        stations_source=_stations(),
        station_snapshots=_snapshots(),
        countries=[
            {"country_code": code, "country_name": name}
            for code, name in (("AS", "Southland"), ("UK", "Isles"), ("IM", "Isles"))
        ],
        request_log=[
            *(request(duration * 250) for duration in range(1, 21)),
            request(10**9, event_time=ago(days=1)),
            request(10**9, database_names=["marts", "raw"]),
            request(10**9, database_names=[]),
            request(
                0,
                event_kind="QueryStart",
                query_kind="Insert",
                event_time=ago(seconds=-5),
            ),
            request(
                30,
                query_kind="Insert",
                event_time=ago(seconds=299),
                database_names=["raw"],
            ),
            request(
                90,
                query_kind="Insert",
                event_time=ago(seconds=300),
                database_names=["raw"],
            ),
        ],
        job_runs=[
            *(job_run(number, "SUCCESS", ago(days=1)) for number in range(99)),
            job_run(99, "STARTED", ago(days=6)),
            job_run(100, "FAILURE", ago(days=7)),
            job_run(101, "success", ago(days=8)),
            job_run(102, "QUEUED", None),
        ],
    )


def _history() -> list[Record]:
    boundary_dates = (
        date(1899, 12, 31),
        date(1900, 1, 1),
        date(2025, 1, 1),
        date(2025, 1, 2),
    )
    rows = [observation(obs_date=day, temp_max=100) for day in boundary_dates]
    boundary_values = {
        "temp_max": (-901, -900, 349, 350, 449, 450, 600, 601, 9999, 9999),
        "temp_min": (-9999, -300, -299, -100, -99),
        "precipitation": (10, 11, 999, 1000, 2**32 - 1),
        "snowfall": (1, 299, 300),
        "snow_depth": (-1, 1),
        "weather_type": (-1, 10, 20, 21),
    }
    rows += [
        observation(**{name: value})
        for name, values in boundary_values.items()
        for value in values
    ]
    for station_id in (
        "",
        " ",
        "A",
        "as001",
        " AS001",
        "É😀1",
        "UK001",
        "IM001",
        "FR001",
    ):
        rows += [
            observation(station_id, day, temp_max=300)
            for day in (DAY, date(1970, 1, 1))
        ]
    rows += [
        observation(name=name, temp_avg=25) for name in (" HILL ", "\tHILL", "hill", "")
    ]
    rows += [
        observation(lon=lon, lat=-0.5, temp_min=-400)
        for lon in (-180, 179.9, 180, 181, 0.0)
    ]

    for count in (29, 30, 99, 100):
        rows += [
            observation(
                f"UK{count}", day, temp_avg=150, temp_max=200, temp_min=count - 200
            )
            | {"precipitation": index % 13}
            for index, day in enumerate(date_range(date(1985, 1, 1), count))
        ]
    for year, lat in itertools.product((1950, 1959, 1960, 2000, 2009), (1.0, 2.0)):
        measures = {
            "temp_avg": year - 1800,
            "temp_max": 320,
            "temp_min": 10,
            "precipitation": 1,
        }
        rows += [observation("NL001", date(year, 7, 1), lat=lat, **measures)] * 100
    hot_days = [*date_range(date(2009, 12, 30), 2), *date_range(date(2010, 3, 1), 2)]
    return rows + [observation("AS002", day, temp_max=360) for day in hot_days * 2]


def _source() -> list[Record]:
    boundary_dates = (
        date(1762, 12, 31),
        date(1763, 1, 1),
        date(2010, 12, 31),
        date(2016, 1, 1),
    )
    published_obs_date = date(2011, 1, 1)
    return [
        *_history()[::3],
        *[dict.fromkeys(OBSERVATION.names)] * 2,
        *(observation(obs_date=day) for day in boundary_dates),
        observation(obs_date=date(1801, 1, 1), max_wind_speed=2**32),
        *(observation(percent_daily_sun=percent) for percent in (-1, 255, 256)),
        observation(obs_date=date(1802, 1, 1), temp_avg=None, lon=None),
        *[
            observation(
                obs_date=published_obs_date,
                name="\xa0\t HILL TOP\n",
                percent_daily_sun=999,
            )
        ]
        * 3,
        observation(
            obs_date=date(2015, 12, 31), location=None, name=None, max_wind_speed=2**40
        ),
        observation(" ", published_obs_date, name='"Żółć" \\ 😀'),
        observation("", published_obs_date, weather_type=21),
        observation(obs_date=published_obs_date, weather_type=-1),
    ]


def _landed() -> list[Record]:
    ages_seconds = (0, 60, 299, 300, 600, 901, -5)
    return [
        *[landed(0, temp_max=200)] * 2,
        landed(0, temp_max=200, ingested_at=ago(minutes=50)),
        landed(1, temp_max=210, ingested_at=ago(hours=1)),
        landed(2, "AS002", date(2010, 1, 1), temp_max=351),
        landed(3, "UK001", temp_max=300),
        landed(4, "", date(2099, 1, 1), precipitation=-1, weather_type=99),
        landed(5, obs_date=date(2011, 1, 1), ingested_at=ago(days=90)),
        landed(6, obs_date=date(2012, 1, 1), ingested_at=ago(days=90)),
        landed(7, obs_date=date(2012, 12, 31), ingested_at=ago(days=90, seconds=-1)),
        landed(
            8, obs_date=date(2013, 1, 1), ingested_at=datetime(2024, 12, 1, tzinfo=UTC)
        ),
        *(
            landed(
                offset,
                obs_date=date(2020, 1, 1),
                topic_partition=1,
                ingested_at=ago(seconds=s),
            )
            for offset, s in zip(
                (60, 63, 64, 127, 129, 2**22, 2**33), ages_seconds, strict=True
            )
        ),
    ]


def _messages() -> list[Record]:
    values = (*MALFORMED_MESSAGES, *VALID_MESSAGES)
    keys = itertools.cycle((None, "", "a", "A", "a ", "a"))
    return [
        message(
            2_000_000 + index,
            value,
            topic_partition=index % 3,
            msg_key=next(keys),
            produced_at=ago(seconds=index * 30),
        )
        for index, value in enumerate(values)
    ]


def _stations() -> list[Record]:
    return [
        station(None, 50.0, 8.0, wmo_id="1"),
        station("", 50.0, 8.0, wmo_id="2"),
        *[
            station(
                "AS001", 0.0, 0.0, country="Southland", state="WEST", name=" HILL\t "
            )
        ]
        * 2,
        station("AS001", 10.0, 179.995, country="Southland", wmo_id=""),
        station("AS002", 10.0, -179.995, country="Southland", wmo_id="1"),
        station("UK001", 0.0, 0.0, wmo_id="1"),
        station("UK002", 0.0, 0.0, wmo_id=""),
        station("NO001", 90.0, 0.0),
        station("NO002", 89.99, 120.0),
        station("NO003", 91.0, 120.0, wmo_id="2"),
        *(station(f"NL00{step}", 52.0 + step * 0.0179, 5.0) for step in range(4)),
        station("NL009", 52.0 - 0.0181, 5.0),
    ]


def _snapshots() -> list[Record]:
    return [
        snapshot(None, 2011),
        snapshot("", 2011),
        *[snapshot("AS001", 2011, name="HILL")] * 2,
        snapshot("AS001", 2012, name=None, state="A"),
        snapshot("AS001", 2012, name="HILL ", state=None),
        snapshot("AS001", 2012, name="HILL ", state="Z"),
        snapshot("AS001", 2012, name="MID", snapshot_date=date(2012, 12, 31)),
        snapshot("AS001", 2015, name="HILL"),
        snapshot("AS001", 2016, name="HILL"),
        snapshot("AS002", 2011),
        snapshot("AS002", 2016),
    ]
