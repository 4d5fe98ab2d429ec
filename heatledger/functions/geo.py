"""Geospatial SQL expressions. Coordinates are in degrees."""

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(latitude: str, longitude: str) -> str:
    """Check that latitude and longitude are within their valid ranges."""
    return f"({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180)"


def great_circle_km(start: str, end: str) -> str:
    """Compute the great-circle distance in km between two ``latitude``/``longitude`` structs.

    The arctangent formula is accurate both for points a few metres apart and for antipodal points.
    """
    lat1 = f"radians({start}.latitude)"
    lat2 = f"radians({end}.latitude)"
    delta_lon = f"radians({end}.longitude - {start}.longitude)"
    east = f"cos({lat2}) * sin({delta_lon})"
    north = f"cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_lon})"
    cos_angle = (
        f"sin({lat1}) * sin({lat2}) + cos({lat1}) * cos({lat2}) * cos({delta_lon})"
    )
    return f"({EARTH_RADIUS_KM} * atan2(hypot({east}, {north}), {cos_angle}))"
