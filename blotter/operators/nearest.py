"""Finding what lies near on the WGS-84 ellipsoid, through joins on grid cells.

Positions are placed in space (km from the earth's centre) and space is cut into
cubes. So cells have the same size everywhere, and neither poles nor the
180th meridian need care. A straight line is never longer than the geodesic
between its ends, so sites whose straight distance is too long need no geodesic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geodesic import WGS84_A_KM, WGS84_B_KM, WGS84_F, with_geodesic_km
from blotter.session import ensure_checkpointing

CELL_KM = 8.0
#: Each level's cells are so many times as long as those of the level below.
GROWTH = 6
#: The smallest radius of curvature of any arc through the earth's centre plane, and the longest geodesic.
LEAST_RADIUS_KM = WGS84_B_KM**2 / WGS84_A_KM
LONGEST_KM = 20_100.0
AXES = ("x", "y", "z")
#: Length of the cells in which rows look for earlier ones, as a multiple of the distance.
FOLLOWING_CELLS = 10


def in_space(lat: Column, lon: Column) -> list[Column]:
    """x, y and z in km of a position on the ellipsoid."""
    e2 = WGS84_F * (2 - WGS84_F)
    phi, lam = F.radians(lat), F.radians(lon)
    n = WGS84_A_KM / F.sqrt(1 - e2 * F.sin(phi) * F.sin(phi))
    return [n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam), n * (1 - e2) * F.sin(phi)]


def _placed(df: DataFrame, lat: str, lon: str, cell_km: float) -> DataFrame:
    """``df`` with x, y, z and their cell numbers cx, cy, cz."""
    placed = df.withColumns(dict(zip(AXES, in_space(F.col(lat), F.col(lon)))))
    return placed.withColumns({f"c{a}": F.floor(F.col(a) / cell_km) for a in AXES})


def _cell(step: Column, shift: str | None = None) -> list[Column]:
    """Numbers ux, uy, uz of the cell ``step`` times as long that holds cell cx, cy, cz, or of one beside it."""
    return [(F.floor(F.col(f"c{a}") / step) + (F.col(f"{shift}.{a}") if shift else 0)).alias(f"u{a}") for a in AXES]


def _around() -> Column:
    """The 27 steps from a cell to itself and its neighbours, one a row."""
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    return F.explode(F.array(*[F.struct(*[F.lit(v).alias(a) for a, v in zip(AXES, s)]) for s in steps]))


def _straight(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(sum((p - q) * (p - q) for p, q in zip(a, b)))


def _longest_geodesic(straight: Column) -> Column:
    """No geodesic between points so far apart in a straight line is longer."""
    bent = straight / (2 * LEAST_RADIUS_KM)
    return F.when(bent < 0.94, straight * (1 + 0.571 * bent * bent)).otherwise(LONGEST_KM)


def nearest_sites(points: DataFrame, sites: DataFrame, tie_km: float = 0.0, cell_km: float = CELL_KM) -> DataFrame:
    """(lat, lon, site, distance_km): the nearest of ``sites`` for each different position of ``points``.

    ``points`` has lat and lon, ``sites`` has site_lat, site_lon and ``site``, a
    struct. Of sites at most ``tie_km`` farther than the nearest, the one with
    the smallest struct counts. Positions with a NULL have no nearest site.
    The different positions are checkpointed when this is called.

    The search is exact, however far or many the sites are. For each occupied
    cell, the smallest cubes are looked up that have a site in them or beside
    them; one level up, the cubes around the cell must hold the nearest sites of all its
    points. Only sites that may be nearest to some point of the cell, by their
    straight distance from its centre, get geodesics. ``cell_km`` should be about the distance
    between sites, and ``tie_km`` less than half of it.
    """
    top = 0
    while cell_km * GROWTH**top < 2 * WGS84_A_KM:
        top += 1
    step = F.pow(F.lit(float(GROWTH)), F.col("level"))
    ensure_checkpointing(points.sparkSession)
    different = points.select("lat", "lon").where("lat is not null and lon is not null").distinct()
    positions = _placed(different, "lat", "lon", cell_km).drop(*AXES).checkpoint()  # used in several places, and far smaller than its input
    own, up = [f"c{a}" for a in AXES], [f"u{a}" for a in AXES]
    cells = positions.select(*own).distinct()
    levelled = _placed(sites.where("site_lat is not null and site_lon is not null"), "site_lat", "site_lon", cell_km).withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(top)))).select("level", *_cell(step), *AXES, "site", "site_lat", "site_lon")
    tried = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top - 1)))).withColumn("by", _around()).select(
        *own, "level", *_cell(step, "by"))
    hits = tried.join(levelled.select("level", *up).distinct(), ["level", *up], "left_semi").groupBy(*own).agg(F.min("level").alias("hit"))
    reach = cells.join(hits, own, "left").withColumn("level", F.coalesce(F.col("hit") + 1, F.lit(top))).withColumn("by", _around()).select(
        *own, "level", *_cell(step, "by"))
    centre = [(F.col(c) + 0.5) * cell_km for c in own]
    seen = reach.join(levelled, ["level", *up]).withColumn("_far", _straight(centre, [F.col(a) for a in AXES])).select(
        *own, "_far", "site", "site_lat", "site_lon")
    radius = cell_km * 3**0.5 / 2
    closest = F.min("_far").over(Window.partitionBy(*own))
    candidates = seen.withColumn("_limit", _longest_geodesic(closest + radius) + radius + tie_km + 1e-6).where("_far <= _limit").drop("_far", "_limit")
    measured = with_geodesic_km(positions.select("lat", "lon", *own).join(candidates, own), "lat", "lon", "site_lat", "site_lon")
    least = F.min("distance_km").over(Window.partitionBy("lat", "lon"))
    tied = measured.select("lat", "lon", "site", "distance_km", least.alias("_least")).where(F.col("distance_km") <= F.col("_least") + tie_km)
    return tied.groupBy("lat", "lon").agg(F.min(F.struct("site", "distance_km")).alias("_n")).select("lat", "lon", "_n.site", "_n.distance_km")


def _following(points: DataFrame, km: float, alike: list[str], day: str, days: int) -> DataFrame:
    """Rows of ``points`` with another up to ``km`` away, equal in ``alike`` and 1 to ``days`` days before.

    Rows meet in wide cells of space and time. Each goes once into its own, and a second time only into those
    that it can reach, so what is shuffled grows with the rows and not with how close they lie.
    """
    cell, span, reach = FOLLOWING_CELLS * km, 2 * days, km + 1e-6
    placed = points.withColumns(dict(zip(AXES, in_space(F.col("lat"), F.col("lon")))))
    later = placed.withColumns({f"u{a}": F.floor(F.col(a) / cell) for a in AXES} | {"span": F.floor(F.col(day) / span)})
    earlier = placed.select(*[F.col(c).alias(f"n_{c}") for c in (*alike, *AXES)], F.col(day).alias("n_day"))
    for a in AXES:
        at = F.col(f"n_{a}")
        earlier = earlier.withColumn(f"n_u{a}", F.explode(F.sequence(F.floor((at - reach) / cell), F.floor((at + reach) / cell))))
    earlier = earlier.withColumn("n_span", F.explode(F.sequence(F.floor((F.col("n_day") + 1) / span), F.floor((F.col("n_day") + days) / span))))
    meet = [F.col(c) == F.col(f"n_{c}") for c in (*[f"u{a}" for a in AXES], "span")] + [F.col(c).eqNullSafe(F.col(f"n_{c}")) for c in alike]
    close = _straight([F.col(a) for a in AXES], [F.col(f"n_{a}") for a in AXES]) <= km
    before = F.col("n_day").between(F.col(day) - days, F.col(day) - 1)
    return later.join(earlier, [*meet, before, close], "left_semi").select(*points.columns)


def positions_within(points: DataFrame, km: float, alike: Sequence[str] = (), after: tuple[str, int] | None = None) -> DataFrame:
    """(lat, lon, near_lat, near_lon): all pairs of different positions of ``points`` up to ``km`` apart, and each with itself.

    With ``after``, a column of day numbers and a number of days, no pairs are made: the result is those rows of
    ``points`` that have another within ``km``, equal in the columns ``alike`` and at least one and at most so many days before.

    For short distances only: up to a few km, a straight line is as long as the
    geodesic to well below a millimetre.
    """
    if after:
        return _following(points, km, list(alike), *after)
    placed = _placed(points.select("lat", "lon").distinct(), "lat", "lon", km)
    beside = placed.withColumn("by", _around()).select("lat", "lon", *AXES, *_cell(F.lit(1), "by"))
    others = placed.select(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), *[F.col(a).alias(f"n{a}") for a in AXES],
                           *_cell(F.lit(1)))
    close = _straight([F.col(a) for a in AXES], [F.col(f"n{a}") for a in AXES]) <= km
    return beside.join(others, [f"u{a}" for a in AXES]).where(close).select("lat", "lon", "near_lat", "near_lon")


def sites_within(points: DataFrame, sites: DataFrame, km: float) -> DataFrame:
    """(lat, lon, reach, site, distance_km): every point with each of the ``sites`` nearer than its own ``reach``, ``km`` at most.

    ``points`` has different positions (lat, lon) and their ``reach`` in km; sites are as for ``nearest_sites``. Each
    site is looked up from its cell and those beside it, and geodesics are only
    worked out where the straight distance is short enough.
    """
    others = [F.col(f"s{a}") for a in AXES]
    known = _placed(sites.where("site_lat is not null and site_lon is not null"), "site_lat", "site_lon", km).withColumn("by", _around()).select(
        *_cell(F.lit(1), "by"), *[F.col(a).alias(f"s{a}") for a in AXES], "site", "site_lat", "site_lon")
    placed = _placed(points, "lat", "lon", km).select("lat", "lon", "reach", *AXES, *_cell(F.lit(1)))
    near = placed.join(known, [f"u{a}" for a in AXES]).where(_straight([F.col(a) for a in AXES], others) < F.col("reach"))
    measured = with_geodesic_km(near.select("lat", "lon", "reach", "site", "site_lat", "site_lon"), "lat", "lon", "site_lat", "site_lon")
    return measured.where("distance_km < reach").select("lat", "lon", "reach", "site", "distance_km")
