"""Geospatial expressions for polar coordinates, grid cells and covariance ellipses."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import atan2, col, degrees, hypot, least, lit, sqrt, when


def polar_coordinates(
    centre_latitude: float | None, centre_longitude: float | None
) -> dict[str, Column]:
    """Compute ``radius`` (squared distance from the centre) and ``polar_angle`` (radians anticlockwise from east)."""
    dy = col("latitude") - lit(centre_latitude)
    dx = col("longitude") - lit(centre_longitude)
    return {"radius": dy * dy + dx * dx, "polar_angle": atan2(dy, dx)}


@dataclass(frozen=True)
class MapGrid:
    """A square raster grid over a bounding box in unscaled coordinates. The defaults cover the three counties."""

    west: float = -119_447_900
    width: float = 1_893_000
    south: float = 33_339_300
    height: float = 1_476_710
    size: int = 516

    def cell(self) -> dict[str, Column]:
        """Compute ``cell_x`` and ``cell_y`` in image coordinates (y increases downward); null if out of bounds."""
        x = ((col("longitude") - self.west) / self.width * self.size).try_cast("int")
        y_from_south = (
            (col("latitude") - self.south) / self.height * self.size
        ).try_cast("int")
        return {
            "cell_x": when(x.between(0, self.size - 1), x),
            "cell_y": when(
                y_from_south.between(1, self.size), self.size - y_from_south
            ),
        }


def covariance_ellipse(
    var_east: Column, var_north: Column, covariance: Column
) -> dict[str, Column]:
    """Compute the ellipse's axis lengths, 2 * sqrt(2 * eigenvalue), and angle in degrees from east, in [0, 180)."""
    major_eigenvalue = (var_east + var_north) / 2 + hypot(
        (var_east - var_north) / 2, covariance
    )
    minor_eigenvalue = (
        var_east * var_north - covariance * covariance
    ) / major_eigenvalue
    angle = degrees(atan2(2 * covariance, var_east - var_north)) / 2
    return {
        "major_axis": 2 * sqrt(2 * major_eigenvalue),
        "minor_axis": 2 * sqrt(2 * least(minor_eigenvalue, major_eigenvalue)),
        "angle": (angle + 180) % 180,
    }
