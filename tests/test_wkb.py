import struct

import numpy as np
import pyarrow as pa
import pytest

from wildedge.functions import wkb
from tests.fixture_a import box_outline


def test_round_trip_both_byte_orders():
    o = box_outline((0, 0, 10, 10), (2, 2, 4, 4))
    for big in (False, True):
        back = wkb.decode(wkb.encode(o, big_endian=big))
        assert np.array_equal(back.xs, o.xs) and np.array_equal(back.ys, o.ys)
        assert list(back.ring_sizes) == [5, 5] and list(back.part_sizes) == [2]


def test_multipolygon_round_trip():
    a, b = box_outline((0, 0, 1, 1)), box_outline((5, 5, 6, 6), (5.2, 5.2, 5.4, 5.4))
    m = wkb.Outline(np.concatenate([a.xs, b.xs]), np.concatenate([a.ys, b.ys]),
                    np.array([5, 5, 5]), np.array([1, 2]))
    back = wkb.decode(wkb.encode(m))
    assert back.n_parts == 2 and back.n_rings == 3 and back.n_vertices == 15


def test_validation_reasons():
    good = wkb.encode(box_outline((0, 0, 1, 1)))
    assert wkb.validation_reason(good) is None
    assert wkb.validation_reason(None) == "null"
    assert wkb.validation_reason(good + b"\x00") == "unreadable"
    assert wkb.validation_reason(good[:-3]) == "unreadable"
    point = b"\x01" + struct.pack("<I", 1) + struct.pack("<dd", 0, 0)
    assert wkb.validation_reason(point) == "unreadable"
    empty = b"\x01" + struct.pack("<II", 3, 0)
    assert wkb.validation_reason(empty) == "empty"
    short = b"\x01" + struct.pack("<III", 3, 1, 3) + np.zeros(6).tobytes()
    assert wkb.validation_reason(short) == "short_ring"
    pts = np.array([0, 0, 1, 0, 1, 1, 0, 1], dtype="<f8").tobytes()
    open_ring = b"\x01" + struct.pack("<III", 3, 1, 4) + pts
    assert wkb.validation_reason(open_ring) == "open_ring"


def test_try_decode_never_raises():
    for junk in (b"", b"\x07", b"\x01\x03", b"\x01\x03\x00\x00\x00\xff\xff\xff\xff"):
        assert wkb.try_decode(junk) is None
    with pytest.raises(wkb.WKBError):
        wkb.decode(b"\x02")


def test_many_outlines_are_read_as_each_alone():
    a, holed = box_outline((0, 0, 10, 10)), box_outline((0, 0, 9, 9), (2, 2, 4, 4))
    good = wkb.encode(a)
    geoms = [good, None, wkb.encode(a, big_endian=True), good[:-1], b"", wkb.encode(holed), good + b"\x00", good]
    for g, o in zip(geoms[1:], wkb.try_decode_all(pa.array(geoms).slice(1)), strict=True):
        one = wkb.try_decode(g)
        assert (o is None) == (one is None)
        if o is not None:
            assert all(np.array_equal(getattr(o, c), getattr(one, c)) for c in ("xs", "ys", "ring_sizes", "part_sizes"))
    assert wkb.try_decode_all([]) == [] and wkb.try_decode_all([None]) == [None]
