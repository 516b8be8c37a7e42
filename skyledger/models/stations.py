"""The station dimension: current attributes, version history and point-in-time lookups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.schemas import STATION_ATTRIBUTES

ATTRIBUTES = tuple(STATION_ATTRIBUTES.names)


def station_regions(stations: DataFrame) -> DataFrame:
    """Deduplicate staged stations, keeping the smallest (``country``, ``region``) pair for each."""
    country_region = F.min(F.struct("country", F.col("state").alias("region"))).alias(
        "place"
    )
    return (
        stations.groupBy("station_id")
        .agg(country_region)
        .select("station_id", "place.*")
    )


def with_region(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``country`` and ``region`` by station. Unmatched rows are kept, with nulls."""
    return lookup_join(df, station_regions(stations), ["station_id"])


def with_country_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_name`` by ``country_code``, or null if the code is not in the lookup table."""
    return df.join(countries, "country_code", "left")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the first row per station and snapshot date, ordered by attributes with nulls last."""
    sort_keys = [
        key for name in ATTRIBUTES for key in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    return (
        snapshots.filter(F.col("station_id") != "")
        .groupBy("station_id", "snapshot_date")
        .agg(F.min(F.struct(*sort_keys)).alias("chosen"))
        .select(
            "station_id", "snapshot_date", *(f"chosen.{name}" for name in ATTRIBUTES)
        )
    )


def station_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per station and period of unchanged attributes.

    ``valid_to`` is exclusive and null for the current version; ``last_seen`` is the date of the
    latest snapshot containing the version. Snapshots are deduplicated first, so each station's
    window partition has one row per snapshot.
    """
    snapshot_window = Window.partitionBy("station_id").orderBy("snapshot_date")
    has_changed = (
        ~F.lag("attributes").over(snapshot_window).eqNullSafe(F.col("attributes"))
    )
    version_window = Window.partitionBy("station_id").orderBy("version_number")
    return (
        deduplicate_snapshots(snapshots)
        .withColumn("attributes", F.struct(*ATTRIBUTES))
        .withColumn("changed", has_changed)
        .withColumn(
            "version_number", F.count_if("changed").over(snapshot_window).cast("int")
        )
        .groupBy("station_id", "version_number", *ATTRIBUTES)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(
            "station_id",
            "valid_from",
            "valid_to",
            "version_number",
            F.isnull("valid_to").alias("is_current"),
            *ATTRIBUTES,
            "last_seen",
        )
    )


def with_listing_as_of(observations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add a ``listing`` struct with the station's latest snapshot on or before ``obs_date``.

    The as-of join runs as an equi-join on station and year. Each observation is compared only with
    snapshots valid during its year, and a skewed station's rows are distributed by year.
    """
    last_snapshot_year = F.lit(
        snapshots.agg(F.year(F.max("snapshot_date"))).first()[0]
    ).cast("int")
    snapshot_window = Window.partitionBy("station_id").orderBy("snapshot_date")

    def get_capped_year(date_col: Column) -> Column:
        return F.least(F.year(date_col), last_snapshot_year)

    valid_years = F.sequence(F.year("snapshot_date"), get_capped_year(F.col("_until")))
    snapshots_by_year = (
        deduplicate_snapshots(snapshots)
        .withColumn(
            "_until", F.date_sub(F.lead("snapshot_date").over(snapshot_window), 1)
        )
        .select(
            F.col("station_id").alias("_station"),
            F.explode(valid_years).alias("_year"),
            "_until",
            F.struct("snapshot_date", *ATTRIBUTES).alias("listing"),
        )
    )
    obs_date = F.col("obs_date")
    join_condition = (
        (F.col("station_id") == F.col("_station"))
        & (get_capped_year(obs_date) == F.col("_year"))
        & obs_date.between(
            F.col("listing.snapshot_date"), F.coalesce("_until", obs_date)
        )
    )
    return lookup_join(observations, snapshots_by_year, join_condition).select(
        *observations.columns, "listing"
    )
