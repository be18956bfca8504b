"""Distances in metres on the WGS84 ellipsoid."""

import numpy as np

# The WGS84 ellipsoid: equatorial radius in metres, and flattening.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563

_E2 = FLATTENING * (2 - FLATTENING)

# Up to this length the local approximation is within 0.01 mm of the geodesic distance.
_SHORT_LINE_M = 5000
_CONVERGENCE_TOLERANCE_RAD = 1e-10
_NEWTON_AIMS, _MAX_AIMS = 8, 64


def geodesic_m(
    lng1: np.ndarray, lat1: np.ndarray, lng2: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Return the geodesic distance in metres between each pair of points, at any separation."""
    d_lng = np.abs(lng2 - lng1)
    d_lng_rad = np.radians(np.minimum(d_lng, 360 - d_lng))
    distances = _short_geodesic_lengths(lat1, lat2, d_lng_rad)
    long_idx = np.flatnonzero(distances > _SHORT_LINE_M)
    if len(long_idx):
        distances[long_idx] = _long_geodesic_lengths(
            lat1[long_idx], lat2[long_idx], d_lng_rad[long_idx]
        )
    return distances


def to_ecef(lng: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Convert to ECEF (x, y, z) rows in metres. ECEF distance never exceeds geodesic distance."""
    lng, lat = np.radians(lng), np.radians(lat)
    normal_radius = EQUATORIAL_RADIUS_M / np.sqrt(1 - _E2 * np.sin(lat) ** 2)
    axes = (
        np.cos(lat) * np.cos(lng),
        np.cos(lat) * np.sin(lng),
        (1 - _E2) * np.sin(lat),
    )
    return np.column_stack(axes) * normal_radius[:, None]


def _short_geodesic_lengths(
    lat1: np.ndarray, lat2: np.ndarray, d_lng_rad: np.ndarray
) -> np.ndarray:
    """Apply the haversine formula using the ellipsoid's radii of curvature at the mean latitude."""
    cos2_mean_lat = np.cos(np.radians(lat1 + lat2) / 2) ** 2
    lat_term = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    lng_term = np.maximum(cos2_mean_lat - lat_term, 0) * np.sin(d_lng_rad / 2) ** 2
    w = 1 - _E2 * (1 - cos2_mean_lat)
    haversine = (lat_term * ((1 - _E2) / w) ** 2 + lng_term) / w
    return 2 * EQUATORIAL_RADIUS_M * np.sqrt(haversine) * (1 + haversine / 6)


def _long_geodesic_lengths(
    lat1: np.ndarray, lat2: np.ndarray, d_lng_rad: np.ndarray
) -> np.ndarray:
    """Solve the inverse geodesic problem by iterating on the initial azimuth.

    Vincenty's own iteration diverges near the antipode, and a GPS outlier can be anywhere. Starting
    from the endpoint farther from the equator, mirrored into the southern hemisphere, the longitude
    difference increases with the azimuth (Karney, 2013), so Newton's method can fall back on
    bisection and always converges.
    """
    outer_lat = np.maximum(np.maximum(np.abs(lat1), np.abs(lat2)), 1e-9)
    inner_lat = np.minimum(np.abs(lat1), np.abs(lat2)) * np.where(
        lat1 * lat2 > 0, -1, 1
    )
    u1, u2 = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(lat)))
        for lat in (-outer_lat, inner_lat)
    )
    azimuth = np.arctan2(
        np.sin(d_lng_rad), np.cos(u1) * np.tan(u2) - np.sin(u1) * np.cos(d_lng_rad)
    )
    low = np.zeros_like(d_lng_rad)
    high = np.full_like(d_lng_rad, np.pi)
    distances = np.empty_like(d_lng_rad)
    active = np.arange(len(d_lng_rad))
    for iteration in range(_MAX_AIMS):
        traced_d_lng, length, azimuth_rate = _trace_geodesics(
            u1[active], u2[active], azimuth
        )
        residual = d_lng_rad[active] - traced_d_lng
        # Apply a first-order length correction for the longitude residual.
        sin_alpha = np.sin(azimuth) * np.cos(u1[active])
        distances[active] = length + EQUATORIAL_RADIUS_M * sin_alpha * residual

        low = np.where(residual > 0, azimuth, low)
        high = np.where(residual > 0, high, azimuth)
        azimuth = azimuth + residual * azimuth_rate
        use_newton = (low < azimuth) & (azimuth < high) & (iteration < _NEWTON_AIMS)
        azimuth = np.where(use_newton, azimuth, (low + high) / 2)
        unconverged = np.abs(residual) > _CONVERGENCE_TOLERANCE_RAD
        if not unconverged.any():
            break
        active = active[unconverged]
        azimuth = azimuth[unconverged]
        low = low[unconverged]
        high = high[unconverged]
    return distances


def _trace_geodesics(
    u1: np.ndarray, u2: np.ndarray, azimuth: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Trace geodesics between two reduced latitudes using Vincenty's (1975) series.

    Returns the longitude difference, the length, and the rate of change of azimuth with longitude.
    """
    f = FLATTENING
    sin_alpha = np.sin(azimuth) * np.cos(u1)
    north1 = np.cos(azimuth) * np.cos(u1)
    cos2_alpha = 1 - sin_alpha**2
    north2 = np.sqrt(north1**2 + np.maximum(np.sin(u1 - u2) * np.sin(u1 + u2), 0))
    sigma1 = np.arctan2(np.sin(u1), north1)
    sigma2 = np.arctan2(np.sin(u2), north2)
    sigma = sigma2 - sigma1
    cos_2sigma_m = np.cos(sigma1 + sigma2)
    term2 = np.cos(sigma) * (2 * cos_2sigma_m**2 - 1)
    term3 = cos_2sigma_m * (4 * np.sin(sigma) ** 2 - 3) * (4 * cos_2sigma_m**2 - 3)

    spherical_d_lng = np.arctan2(sin_alpha * np.sin(u2), north2)
    spherical_d_lng -= np.arctan2(sin_alpha * np.sin(u1), north1)
    c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
    correction = (
        (1 - c)
        * f
        * sin_alpha
        * (sigma + c * np.sin(sigma) * (cos_2sigma_m + c * term2))
    )

    k = 1 - 2 / (1 + np.sqrt(1 + cos2_alpha * _E2 / (1 - _E2)))
    a = (1 + k**2 / 4) / (1 - k)
    b = k * (1 - 3 * k**2 / 8)
    arc = sigma - b * np.sin(sigma) * (cos_2sigma_m + b / 4 * (term2 - b / 6 * term3))
    azimuth_rate = north2 / np.maximum(np.sin(sigma), 1e-300)
    return (
        spherical_d_lng - correction,
        EQUATORIAL_RADIUS_M * (1 - f) * a * arc,
        azimuth_rate,
    )
