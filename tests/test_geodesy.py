import math

import numpy as np
import pyarrow as pa

from wildedge.functions import geodesy, kernels, wkb


def _meridian_arc(lat_deg):
    a, e2 = geodesy.A_GRS80, geodesy.E2_GRS80
    ph = np.linspace(0, math.radians(lat_deg), 400001)
    return np.trapezoid(a * (1 - e2) / (1 - e2 * np.sin(ph) ** 2) ** 1.5, ph)


def test_utm_northing_on_central_meridian():
    for lat in (28.0, 40.0, 60.0):
        _, n = geodesy.utm_forward(np.array([-3.0]), np.array([lat]), 30)
        assert abs(n[0] - 0.9996 * _meridian_arc(lat)) < 1e-3


def test_utm_is_conformal():
    # scale along the parallel and along the meridian agree at a point off the meridian
    lon, lat, h = 1.5, 40.0, 1e-5
    e0, n0 = geodesy.utm_forward(np.array([lon]), np.array([lat]), 30)
    e1, n1 = geodesy.utm_forward(np.array([lon + h]), np.array([lat]), 30)
    e2, n2 = geodesy.utm_forward(np.array([lon]), np.array([lat + h]), 30)
    a, e2_ = geodesy.A_GRS80, geodesy.E2_GRS80
    s = math.sin(math.radians(lat))
    nu = a / math.sqrt(1 - e2_ * s * s)
    rho = a * (1 - e2_) / (1 - e2_ * s * s) ** 1.5
    k_par = math.hypot((e1 - e0)[0], (n1 - n0)[0]) / (math.radians(h) * nu * math.cos(math.radians(lat)))
    k_mer = math.hypot((e2 - e0)[0], (n2 - n0)[0]) / (math.radians(h) * rho)
    assert abs(k_par - k_mer) < 1e-6


def _box(lon0, lat0, dlon, dlat):
    xs = np.array([lon0, lon0 + dlon, lon0 + dlon, lon0, lon0])
    ys = np.array([lat0, lat0, lat0 + dlat, lat0 + dlat, lat0])
    return wkb.Outline(xs, ys, np.array([5]), np.array([1]))


def test_small_box_area_against_closed_form():
    # area between two parallels and two meridians on the ellipsoid
    a, e = geodesy.A_GRS80, geodesy.E_GRS80

    def zone(phi):
        s = math.sin(phi)
        return (1 - e * e) * (s / (1 - e * e * s * s) / 2 + math.atanh(e * s) / (2 * e))

    for lat in (28.0, 40.0, 60.0):
        d = 0.005
        outline = pa.array([wkb.encode(_box(-3.0, lat, d, d))])
        area = kernels.outline_measures(outline, kernels.GEODETIC_SRID)["area_m2"][0].as_py()
        want = a * a * math.radians(d) * (zone(math.radians(lat + d)) - zone(math.radians(lat)))
        # edges along parallels are geodesics in the measure but not in the closed
        # form; over 500 m the difference stays far below one part in a million
        assert abs(area - want) / want < 1e-6


def test_vincenty_meridian_and_parallel_arcs():
    s = geodesy.vincenty_distance(np.array([-3.0]), np.array([40.0]), np.array([-3.0]), np.array([40.01]))
    want = _meridian_arc(40.01) - _meridian_arc(40.0)
    assert abs(s[0] - want) / want < 1e-9
    assert geodesy.vincenty_distance(np.array([1.0]), np.array([2.0]), np.array([1.0]), np.array([2.0]))[0] == 0
