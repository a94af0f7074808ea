"""Places where many devices are seen close together (density-based clustering on the sphere).

The earth is cut into cells small enough that any two points of a cell are near each
other. A cell with enough devices is therefore dense as a whole, however many points it has,
and all dense points of a cell belong to one place. Distances are only needed between
neighbouring cells, and there a few points of each cell mostly settle the matter: one
sighting of each of a block's first devices, or a cell's outermost points. All points are
compared only where those leave it open.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.devices import device_key
from bidlens.operators.components import component_labels
from bidlens.session import shared_root
from bidlens.sources.tables import read_events

EARTH_KM = 6_371.0
NEAR_KM = 5.0
MIN_DEVICES = 5
# Blocks along each side of a cell.
BLOCKS = 5
# Cells along each side of a tile, whose sparse points are compared in one task.
TILE = 4
# A little less than the full size, so that rounding never puts two far points into one cell.
_SAFE = 0.999
_POINT = ["lon", "lat"]


def distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


class Grid:
    """Cells whose diagonal is at most ``km``: bands of equal height, cut into columns of about that width.

    A cell's number is ``band * width + column``; a block's is its cell's times ``BLOCKS ** 2`` plus its place there.
    """

    def __init__(self, spark: SparkSession, km: float):
        self.km = km
        self.height = math.degrees(km * _SAFE / math.sqrt(2) / EARTH_KM)
        self.bands = math.ceil(180 / self.height)
        self.width = math.ceil(360 / self.height)
        # No two points of a block are farther apart than this.
        self.block_km = km / BLOCKS
        self.rings = self._rings(spark)

    def _rings(self, spark: SparkSession) -> DataFrame:
        """``band, columns, narrow``: how many columns each band has, and the cosine of its edge nearest to a pole.

        A table, so that these are worked out once for a band and not for each of its points.
        """
        band = F.col("id")
        south = F.radians(F.greatest(band * self.height - 90, F.lit(-90.0)))
        north = F.radians(F.least((band + 1) * self.height - 90, F.lit(90.0)))
        wide = F.when((south < 0) & (north > 0), 1.0).otherwise(F.greatest(F.cos(south), F.cos(north)))
        return spark.range(self.bands).select(
            band.alias("band"),
            F.greatest(F.ceil(wide * (360 / self.height)), F.lit(1)).cast("long").alias("columns"),
            F.greatest(F.least(F.cos(south), F.cos(north)), F.lit(0.0)).alias("narrow"),
        )

    def place(self, points: DataFrame) -> DataFrame:
        """``points`` (with ``lon, lat``) with the cell and block that each lies in."""
        up = (F.col("lat") + 90) / self.height
        found = points.withColumn("band", F.least(F.floor(up), F.lit(self.bands - 1))).join(self.rings, "band")
        across = (F.col("lon") + 180) / 360 * F.col("columns")
        row = F.least(F.floor((up - F.col("band")) * BLOCKS), F.lit(BLOCKS - 1))
        # Longitude 180 is the same line as -180 and starts the first column.
        cell = F.col("band") * self.width + F.floor(across) % F.col("columns")
        block = cell * BLOCKS**2 + row * BLOCKS + F.floor((across - F.floor(across)) * BLOCKS)
        return found.select(*points.columns, cell.alias("cell"), block.alias("block"))

    def tile(self, cell: Column) -> Column:
        """The number of the tile that a cell lies in."""
        return F.floor(cell / self.width / TILE) * self.width + F.floor(cell % self.width / TILE)

    def around(self, cells: DataFrame) -> DataFrame:
        """``cell, near_cell`` for each cell that may hold a point near one of ``cells``, itself included."""
        bands = self.rings.withColumn("near_band", F.explode(F.sequence(F.col("band") - 2, F.col("band") + 2)))
        steps = bands.join(_renamed(self.rings, self.rings.columns), "near_band")
        narrow = F.col("narrow") * F.col("near_narrow")
        reach = math.sin(self.km / EARTH_KM / 2) / F.sqrt(narrow)
        # Close to a pole every longitude is near.
        turn = F.when((narrow > 0) & (reach < 1), F.degrees(2 * F.asin(reach)) / 360).otherwise(0.5) + 1e-9
        steps = steps.select("band", "near_band", "columns", "near_columns", turn.alias("turn"))
        column, own, there = F.col("cell") % self.width, F.col("columns"), F.col("near_columns")
        first = F.floor((column / own - F.col("turn")) * there)
        last = F.least(F.floor(((column + 1) / own + F.col("turn")) * there), first + there - 1)
        near = cells.select("cell", F.floor(F.col("cell") / self.width).alias("band")).join(steps, "band")
        near = near.select("cell", "near_band", "near_columns", F.explode(F.sequence(first, last)).alias("near_column"))
        return near.select("cell", (F.col("near_band") * self.width + F.pmod("near_column", "near_columns")).alias("near_cell"))


def _renamed(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"near_{c}") for c in columns])


def _apart() -> Column:
    return distance_km(F.col("lon"), F.col("lat"), F.col("near_lon"), F.col("near_lat"))


def _first_devices(sightings: DataFrame, keys: list[str], devices: int) -> DataFrame:
    """One sighting each of up to ``devices`` devices for each key: enough to tell whether a union of keys has that many."""
    order = Window.partitionBy(*keys).orderBy("device")
    seen = sightings.groupBy("cell", *keys, "device").agg(F.min("lon").alias("x"), F.min_by("lat", "lon").alias("y"))
    first = seen.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= devices)
    return first.select("cell", "block", "device", F.col("x").alias("lon"), F.col("y").alias("lat"))


def _block_points(sightings: DataFrame) -> DataFrame:
    """One point of each block."""
    points = sightings.groupBy("cell", "block").agg(F.min("lon").alias("x"), F.min_by("lat", "lon").alias("y"))
    return points.select("cell", "block", F.col("x").alias("lon"), F.col("y").alias("lat"))


def _dense_sightings(sightings: DataFrame, grid: Grid, devices: int) -> DataFrame:
    """The sightings that have enough devices near them."""
    enough = F.count("*") >= devices
    cells = sightings.select("cell", "device").distinct().groupBy("cell").agg(enough.alias("full")).checkpoint()
    sparse = cells.where("not full").select("cell")
    thin = sightings.join(sparse, "cell", "left_semi").checkpoint()
    key = ["tile", *_POINT]
    points = thin.select(grid.tile(F.col("cell")).alias("tile"), *_POINT, "cell").distinct()
    around = grid.around(sparse)
    # The neighbours of a tile's sparse cells are brought to the tile, which then counts by itself.
    wanted = around.select(grid.tile(F.col("cell")).alias("tile"), F.col("near_cell").alias("cell")).distinct().checkpoint()
    beside = sightings.join(wanted.select("cell").distinct(), "cell", "left_semi")
    first = _first_devices(beside, ["block"], devices).join(wanted, "cell")
    level = F.abs(F.col("lat") - F.col("near_lat")) <= math.degrees(grid.km / EARTH_KM) + 1e-9
    seen = points.join(first.select("tile", *[F.col(c).alias(f"near_{c}") for c in [*_POINT, "device"]]), "tile").where(level & (_apart() <= grid.km))
    clear = seen.select(*key, "near_device").distinct().groupBy(*key).agg(enough.alias("dense")).where("dense").select(*_POINT).checkpoint()
    # The others are compared with every point of the blocks that they may reach.
    rest = points.join(clear, _POINT, "left_anti").select(*_POINT, "cell").checkpoint()
    near = grid.around(rest.select("cell").distinct()).checkpoint()
    beside = sightings.join(near.select(F.col("near_cell").alias("cell")).distinct(), "cell", "left_semi").checkpoint()
    blocks = _renamed(_block_points(beside), ["cell", "block", *_POINT])
    reached = rest.join(near, "cell").join(blocks, "near_cell").where(_apart() <= grid.km + grid.block_km).select(*_POINT, "near_block")
    every = _renamed(_first_devices(beside, ["block", *_POINT], devices), ["block", "device", *_POINT])
    found = reached.join(every, "near_block").where(_apart() <= grid.km).select(*_POINT, "near_device").distinct()
    close = found.groupBy(*_POINT).agg(enough.alias("dense")).where("dense").select(*_POINT)
    return sightings.join(cells.where("full"), "cell", "left_semi").unionByName(thin.join(clear.unionByName(close), _POINT, "left_semi").select(*sightings.columns))


def _merged(places: DataFrame, links: DataFrame) -> DataFrame:
    """``places`` (``cell, place``) with those made one that ``links`` (``cell, near_cell``) connect."""
    joined = links.join(places, "cell").join(_renamed(places, places.columns), "near_cell")
    edges = joined.where(F.col("place") != F.col("near_place")).select(F.col("place").alias("a"), F.col("near_place").alias("b"))
    names = component_labels(places.select(F.col("place").alias("node")), edges)
    return places.join(names.withColumnRenamed("node", "place"), "place").select("cell", F.col("component").alias("place")).checkpoint()


def _cell_places(dense: DataFrame, grid: Grid) -> DataFrame:
    """``cell, place`` for every cell with dense sightings: linked cells share a place."""
    ends = dense.groupBy("cell").agg(
        F.min("lon").alias("west"), F.min_by("lat", "lon").alias("west_lat"), F.max("lon").alias("east"), F.max_by("lat", "lon").alias("east_lat"),
        F.min("lat").alias("south"), F.min_by("lon", "lat").alias("south_lon"), F.max("lat").alias("north"), F.max_by("lon", "lat").alias("north_lon"),
    ).checkpoint()
    pairs = grid.around(ends.select("cell")).where(F.col("cell") < F.col("near_cell"))
    pairs = pairs.join(ends, "cell").join(_renamed(ends, ends.columns), "near_cell")
    c = F.col
    # The outermost points that face each other; the cell with the greater number is never the southern one.
    linked = (
        (distance_km(c("east"), c("east_lat"), c("near_west"), c("near_west_lat")) <= grid.km)
        | (distance_km(c("west"), c("west_lat"), c("near_east"), c("near_east_lat")) <= grid.km)
        | (distance_km(c("north_lon"), c("north"), c("near_south_lon"), c("near_south")) <= grid.km)
    )
    # Between cells of one point each that was the only distance.
    single = (c("west") == c("east")) & (c("south") == c("north")) & (c("near_west") == c("near_east")) & (c("near_south") == c("near_north"))
    pairs = pairs.select("cell", "near_cell", linked.alias("linked"), single.alias("single")).where("linked or not single").checkpoint()
    # Linked cells that lie side by side share a place from the start, so that the search has few places to join.
    beside = pairs.where(c("linked") & (c("near_cell") == c("cell") + 1) & (c("near_cell") % grid.width != 0))
    rows = ends.select("cell").join(beside.select(c("near_cell").alias("cell"), F.lit(True).alias("follows")), "cell", "left")
    start = F.last(F.when(c("follows").isNull(), c("cell")), ignorenulls=True)
    runs = rows.select("cell", start.over(Window.partitionBy(F.floor(c("cell") / grid.width)).orderBy("cell")).alias("place")).checkpoint()
    places = _merged(runs, pairs.where("linked"))
    # Cells that are still in different places are compared by blocks, and by points where those leave it open.
    apart = pairs.where("not linked").join(places, "cell").join(_renamed(places, places.columns), "near_cell")
    apart = apart.where(c("place") != c("near_place")).select("cell", "near_cell").checkpoint()
    cells = apart.select("cell").union(apart.select("near_cell")).distinct()
    points = dense.join(cells, "cell", "left_semi").select("cell", "block", *_POINT).distinct().checkpoint()
    anchors = _block_points(points)
    blocks = apart.join(anchors, "cell").join(_renamed(anchors, anchors.columns), "near_cell").where(_apart() <= grid.km + 2 * grid.block_km)
    blocks = blocks.select("cell", "near_cell", "block", "near_block", (_apart() <= grid.km).alias("linked")).checkpoint()
    sure = blocks.where("linked").select("cell", "near_cell").distinct()
    left = blocks.join(sure, ["cell", "near_cell"], "left_anti").join(points.drop("cell"), "block")
    compared = left.join(_renamed(points, ["block", *_POINT]), "near_block").where(_apart() <= grid.km)
    return _merged(places, sure.unionByName(compared.select("cell", "near_cell").distinct()))


def find_dense_places(events: DataFrame, km: float = NEAR_KM, devices: int = MIN_DEVICES) -> DataFrame:
    """One row for each place: its bounds, its dense sightings and their devices.

    A sighting is a device at a point; repeats count once. It is dense if at least ``devices``
    devices, its own included, were seen within ``km``. Dense sightings up to ``km`` apart belong
    to one place. Rows without a device or without valid coordinates are left out.
    """
    shared_root(events.sparkSession)
    grid = Grid(events.sparkSession, km)
    # Adding zero turns -0.0 into 0.0.
    degrees = events.select(
        device_key().alias("device"), (F.col("long").try_cast("double") + 0.0).alias("lon"), (F.col("lat").try_cast("double") + 0.0).alias("lat")
    )
    valid = degrees.where(F.col("device").isNotNull() & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    sightings = grid.place(valid.distinct()).checkpoint()
    dense = _dense_sightings(sightings, grid, devices).checkpoint()
    places = _cell_places(dense, grid)
    # Counted per cell first, and per place and device after that, so that no place is gathered in one task.
    bounds = dense.groupBy("cell").agg(
        F.min("lon").alias("west"), F.max("lon").alias("east"), F.min("lat").alias("south"), F.max("lat").alias("north"), F.count("*").alias("sightings")
    )
    extents = bounds.join(places, "cell").groupBy("place").agg(
        F.min("west").alias("west"), F.max("east").alias("east"), F.min("south").alias("south"), F.max("north").alias("north"), F.sum("sightings").alias("sightings")
    )
    seen = dense.select("cell", "device").join(places, "cell").select("place", "device").distinct()
    return extents.join(seen.groupBy("place").agg(F.count("*").alias("devices")), "place").drop("place")


def dense_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places where at least five devices were seen within five kilometres."""
    return find_dense_places(read_events(spark, folder))
