"""Ellipsoidal measures and the UTM projection on GRS80, vectorized with NumPy.

- UTM forward projection by the Krüger series in the third flattening
  (Karney, J. Geodesy 85, 2011), to sixth order.
- Area through the ellipsoidal Lambert azimuthal equal-area projection
  centred on the outline (Snyder, Map Projections: A Working Manual, 1987),
  which preserves area exactly; over outlines a few kilometres across the
  straight edges of the projected outline stand for the geodesic edges to
  far better than one part in a million.
- Edge lengths by Vincenty's inverse formula (Survey Review 23, 1975).
"""

from __future__ import annotations

import numpy as np

# GRS80 ellipsoid: semi-major axis (m) and flattening.
A_GRS80 = 6378137.0
F_GRS80 = 1 / 298.257222101
B_GRS80 = A_GRS80 * (1 - F_GRS80)
E2_GRS80 = F_GRS80 * (2 - F_GRS80)
E_GRS80 = np.sqrt(E2_GRS80)

# UTM: central scale factor and false easting (m); northern hemisphere.
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0

_N = F_GRS80 / (2 - F_GRS80)
_RECT = A_GRS80 / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)
# Krüger series coefficients alpha_1..alpha_6 (forward projection).
_ALPHA = np.array([
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180
    - 127 * _N**5 / 288 + 7891 * _N**6 / 37800,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440
    + 281 * _N**5 / 630 - 1983433 * _N**6 / 1935360,
    61 * _N**3 / 240 - 103 * _N**4 / 140 + 15061 * _N**5 / 26880
    + 167603 * _N**6 / 181440,
    49561 * _N**4 / 161280 - 179 * _N**5 / 168 + 6601661 * _N**6 / 7257600,
    34729 * _N**5 / 80640 - 3418889 * _N**6 / 1995840,
    212378941 * _N**6 / 319334400,
])


class GeodesyError(ValueError):
    """An outline outside the range the projection supports."""


def utm_zone(lon) -> np.ndarray:
    """UTM zone number (1..60) of longitudes in degrees."""
    z = np.floor((np.asarray(lon, dtype=np.float64) + 180.0) / 6.0).astype(np.int64) + 1
    return np.clip(z, 1, 60)


def utm_forward(lon, lat, zone: int) -> tuple[np.ndarray, np.ndarray]:
    """Easting and northing (m) of points in UTM ``zone`` (northern hemisphere)."""
    lon = np.asarray(lon, dtype=np.float64)
    lat = np.asarray(lat, dtype=np.float64)
    lam = np.radians(lon - (6.0 * zone - 183.0))
    phi = np.radians(lat)
    s = np.sin(phi)
    t = np.sinh(np.arctanh(s) - E_GRS80 * np.arctanh(E_GRS80 * s))
    xi = np.arctan2(t, np.cos(lam))
    eta = np.arctanh(np.sin(lam) / np.sqrt(1 + t * t))
    x = eta.copy()
    y = xi.copy()
    for j, a in enumerate(_ALPHA, start=1):
        x += a * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
        y += a * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
    return UTM_FALSE_EASTING + UTM_K0 * _RECT * x, UTM_K0 * _RECT * y


def utm_inverse(x, y, zone: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Longitude and latitude (degrees) of points in UTM ``zone``, to well below a millimetre.

    Each step moves the points by what is missing in the plane, turned by the angle between
    the plane's north and true north. A few steps suffice.
    """
    x, y = np.asarray(x, dtype=np.float64), np.asarray(y, dtype=np.float64)
    lat = np.degrees(y / (UTM_K0 * _RECT))
    lon = 6.0 * zone - 183.0 + np.degrees((x - UTM_FALSE_EASTING) / (A_GRS80 * np.cos(np.radians(lat))))
    for _ in range(steps):
        found_x, found_y = utm_forward(lon, lat, zone)
        dx, dy = x - found_x, y - found_y
        phi = np.radians(lat)
        turn = np.arctan(np.tan(np.radians(lon - (6.0 * zone - 183.0))) * np.sin(phi))
        bend = 1 - E2_GRS80 * np.sin(phi) ** 2
        lat = lat + np.degrees((dy * np.cos(turn) - dx * np.sin(turn)) * bend ** 1.5 / (A_GRS80 * (1 - E2_GRS80)))
        lon = lon + np.degrees((dx * np.cos(turn) + dy * np.sin(turn)) * np.sqrt(bend) / (A_GRS80 * np.cos(phi)))
        if max(np.abs(dx).max(initial=0), np.abs(dy).max(initial=0)) < 1e-5:  # the step just made leaves far less
            break
    return lon, lat


def check_projectable(lon, lat) -> None:
    """Reject outlines the UTM plane cannot hold well."""
    lon = np.asarray(lon)
    lat = np.asarray(lat)
    if lon.size and (np.nanmax(lon) - np.nanmin(lon) > 180.0):
        raise GeodesyError("outline crosses the antimeridian")
    if lat.size and (np.nanmax(lat) > 84.0 or np.nanmin(lat) < -80.0):
        raise GeodesyError("outline lies outside UTM latitudes")


def _q(sinphi):
    e = E_GRS80
    return (1 - E2_GRS80) * (sinphi / (1 - E2_GRS80 * sinphi**2)
                             - np.log((1 - e * sinphi) / (1 + e * sinphi)) / (2 * e))


_QP = float(_q(1.0))
_RQ = A_GRS80 * np.sqrt(_QP / 2)


def laea_forward(lon, lat, lon0: float, lat0: float) -> tuple[np.ndarray, np.ndarray]:
    """Ellipsoidal Lambert azimuthal equal-area coordinates (m) about (lon0, lat0)."""
    lam = np.radians(np.asarray(lon, dtype=np.float64) - lon0)
    beta = np.arcsin(np.clip(_q(np.sin(np.radians(np.asarray(lat, dtype=np.float64)))) / _QP, -1, 1))
    phi1 = np.radians(lat0)
    beta1 = np.arcsin(_q(np.sin(phi1)) / _QP)
    m1 = np.cos(phi1) / np.sqrt(1 - E2_GRS80 * np.sin(phi1) ** 2)
    d = A_GRS80 * m1 / (_RQ * np.cos(beta1))
    cb, sb = np.cos(beta), np.sin(beta)
    cl = np.cos(lam)
    b = _RQ * np.sqrt(2 / (1 + np.sin(beta1) * sb + np.cos(beta1) * cb * cl))
    x = b * d * cb * np.sin(lam)
    y = (b / d) * (np.cos(beta1) * sb - np.sin(beta1) * cb * cl)
    return x, y


def cylinder_forward(lon, lat) -> tuple[np.ndarray, np.ndarray]:
    """Ellipsoidal cylindrical equal-area coordinates (m): x follows longitude alone, y latitude alone."""
    return A_GRS80 * np.radians(np.asarray(lon, dtype=np.float64)), A_GRS80 / 2 * _q(np.sin(np.radians(lat)))


def vincenty_distance(lon1, lat1, lon2, lat2, iterations: int = 12) -> np.ndarray:
    """Geodesic distance (m) on GRS80 between point arrays; 0 for equal points."""
    f = F_GRS80
    L = np.radians(np.asarray(lon2, dtype=np.float64) - np.asarray(lon1, dtype=np.float64))
    U1 = np.arctan((1 - f) * np.tan(np.radians(np.asarray(lat1, dtype=np.float64))))
    U2 = np.arctan((1 - f) * np.tan(np.radians(np.asarray(lat2, dtype=np.float64))))
    sU1, cU1, sU2, cU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    lam = L.copy()
    for _ in range(iterations):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cU2 * sl) ** 2 + (cU1 * sU2 - sU1 * cU2 * cl) ** 2)
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = np.arctan2(ss, cs)
        with np.errstate(invalid="ignore", divide="ignore"):
            sa = np.where(ss > 0, cU1 * cU2 * sl / np.where(ss > 0, ss, 1), 0.0)
            c2a = 1 - sa * sa
            c2sm = np.where(c2a > 0, cs - 2 * sU1 * sU2 / np.where(c2a > 0, c2a, 1), 0.0)
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        before, lam = lam, L + (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm**2)))
        if np.abs(lam - before).max(initial=0) < 1e-14:  # far below a micrometre; short edges get there in a few steps
            break
    u2 = c2a * (A_GRS80**2 - B_GRS80**2) / B_GRS80**2
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm**2)
                                  - B / 6 * c2sm * (-3 + 4 * ss**2) * (-3 + 4 * c2sm**2)))
    return np.where(ss > 0, B_GRS80 * A * (sig - ds), 0.0)
