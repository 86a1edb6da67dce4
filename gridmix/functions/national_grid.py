"""Convert British National Grid (EPSG:27700) to WGS84 (EPSG:4326) using Spark SQL expressions.

The inverse projection uses the Krueger series (Karney, *Transverse Mercator with an accuracy of a
few nanometers*, 2011), the datum shift uses a seven-parameter Helmert transformation, and latitude
is computed with Bowring's formula (1976). All steps are non-iterative. The Helmert transformation
is accurate to within a few metres.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Semi-axes, in metres, of the Airy 1830 and WGS84 ellipsoids.
AIRY_MAJOR, AIRY_MINOR = 6377563.396, 6356256.909
WGS84_MAJOR = 6378137.0
WGS84_MINOR = 6356752.314245

# Central meridian scale factor, true origin (degrees), and false easting and northing (metres).
GRID_SCALE = 0.9996012717
ORIGIN_LATITUDE, ORIGIN_LONGITUDE = 49.0, -2.0
FALSE_EASTING = 400000.0
FALSE_NORTHING = -100000.0

# Helmert parameters to WGS84 (position vector convention), in metres, arc seconds and ppm.
TRANSLATION_METRES = (446.448, -125.157, 542.060)
ROTATION_ARCSECONDS = (0.150, 0.247, 0.842)
SCALE_PPM = -20.489

Step = dict[str, str]


def _build_series_sql(coefficients: tuple[float, ...], template: str) -> str:
    """Build SQL for a series over the even multiples ``k`` = 2, 4, 6 of an angle."""
    terms = (
        f"{c}D * {template.format(k=2 * j)}"
        for j, c in enumerate(coefficients, start=1)
    )
    return f"({' + '.join(terms)})"


def _inverse_projection_steps(x_col: str, y_col: str) -> list[Step]:
    """Return steps converting grid metres to Airy latitude ``_phi`` and longitude ``_lambda``."""
    n = (AIRY_MAJOR - AIRY_MINOR) / (AIRY_MAJOR + AIRY_MINOR)
    radius = GRID_SCALE * AIRY_MAJOR / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    to_rectifying = (-3 * n / 2 + 9 * n**3 / 16, 15 * n**2 / 16, -35 * n**3 / 48)
    to_conformal = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96,
        n**2 / 48 + n**3 / 15,
        17 * n**3 / 480,
    )
    to_geodetic = (
        2 * n - 2 * n**2 / 3 - 2 * n**3,
        7 * n**2 / 3 - 8 * n**3 / 5,
        56 * n**3 / 15,
    )
    origin_lat = math.radians(ORIGIN_LATITUDE)
    origin_lat += sum(
        c * math.sin(2 * j * origin_lat) for j, c in enumerate(to_rectifying, start=1)
    )
    eta_sql = f"(`{x_col}` - {FALSE_EASTING}D) / {radius}D"
    return [
        {
            "_xi": f"(`{y_col}` - ({FALSE_NORTHING}D)) / {radius}D + {origin_lat}D",
            # Clamp eastings thousands of kilometres outside the grid to keep results finite.
            "_eta": f"if(abs({eta_sql}) > 1, sign({eta_sql}), {eta_sql})",
        },
        {
            "_xi": f"_xi - {_build_series_sql(to_conformal, 'sin({k} * _xi) * cosh({k} * _eta)')}",
            "_eta": f"_eta - {_build_series_sql(to_conformal, 'cos({k} * _xi) * sinh({k} * _eta)')}",
        },
        {
            "_chi": "asin(sin(_xi) / cosh(_eta))",
            "_lambda": f"radians({ORIGIN_LONGITUDE}D) + atan2(sinh(_eta), cos(_xi))",
        },
        {"_phi": f"_chi + {_build_series_sql(to_geodetic, 'sin({k} * _chi)')}"},
    ]


def _datum_transform_steps() -> list[Step]:
    """Return steps converting Airy coordinates to geocentric WGS84 ``_x``, ``_y`` and ``_z``."""
    axis_ratio_sq = (AIRY_MINOR / AIRY_MAJOR) ** 2
    tx, ty, tz = TRANSLATION_METRES
    rx, ry, rz = (math.radians(arcseconds / 3600) for arcseconds in ROTATION_ARCSECONDS)
    scale = 1 + SCALE_PPM / 1e6
    return [
        {
            "_normal": f"{AIRY_MAJOR}D / sqrt(1 - {1 - axis_ratio_sq}D * sin(_phi) * sin(_phi))"
        },
        {
            "_x": "_normal * cos(_phi) * cos(_lambda)",
            "_y": "_normal * cos(_phi) * sin(_lambda)",
            "_z": f"_normal * {axis_ratio_sq}D * sin(_phi)",
        },
        {
            "_x": f"{tx}D + {scale}D * (_x - {rz}D * _y + {ry}D * _z)",
            "_y": f"{ty}D + {scale}D * (_y + {rz}D * _x - {rx}D * _z)",
            "_z": f"{tz}D + {scale}D * (_z - {ry}D * _x + {rx}D * _y)",
        },
    ]


def _cartesian_to_geodetic_steps() -> list[Step]:
    """Return steps converting geocentric coordinates to WGS84 ``_latitude`` and ``_longitude``."""
    linear_ecc_sq = WGS84_MAJOR**2 - WGS84_MINOR**2
    numerator = f"_z + {linear_ecc_sq / WGS84_MINOR}D * pow(sin(_reduced), 3)"
    denominator = (
        f"hypot(_x, _y) - {linear_ecc_sq / WGS84_MAJOR}D * pow(cos(_reduced), 3)"
    )
    return [
        {"_reduced": f"atan2(_z * {WGS84_MAJOR}D, hypot(_x, _y) * {WGS84_MINOR}D)"},
        {
            "_latitude": f"degrees(atan2({numerator}, {denominator}))",
            "_longitude": "degrees(atan2(_y, _x))",
        },
    ]


def with_lat_lon(
    df: DataFrame, x_col: str = "x_coordinate", y_col: str = "y_coordinate"
) -> DataFrame:
    """Add ``latitude`` and ``longitude`` in degrees. Both are null if either coordinate is null."""
    passthrough_cols = [
        name for name in df.columns if name not in ("latitude", "longitude")
    ]
    for step in (
        _inverse_projection_steps(x_col, y_col)
        + _datum_transform_steps()
        + _cartesian_to_geodetic_steps()
    ):
        df = df.withColumns({name: F.expr(formula) for name, formula in step.items()})
    # The generator blocks predicate pushdown, which would expand a filter into a huge expression.
    lat_lon = F.struct(
        F.col("_latitude").alias("latitude"), F.col("_longitude").alias("longitude")
    )
    return df.select(*passthrough_cols, F.inline(F.array(lat_lon)))
