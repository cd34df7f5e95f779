import math

from hypothesis import given, settings
from hypothesis import strategies as st

from changeweave.functions.render import java_double


def test_known_values():
    assert java_double(12.25) == "12.25"
    assert java_double(900.0) == "900.0"
    assert java_double(1e7) == "1.0E7"
    assert java_double(1e-4) == "1.0E-4"
    assert java_double(0.001) == "0.001"
    assert java_double(9999999.999) == "9999999.999"
    assert java_double(123456789.0) == "1.23456789E8"
    assert java_double(0.002) == "0.002"
    assert java_double(0.0) == "0.0"
    assert java_double(-3.5) == "-3.5"
    assert java_double(None) is None


@settings(max_examples=500, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_round_trip_and_shortest(x):
    text = java_double(x)
    assert float(text) == x
    if x != 0:
        mantissa = text.lstrip("-").split("E")[0].replace(".", "").strip("0")
        shortest = repr(abs(x)).split("e")[0].replace(".", "").strip("0")
        assert len(mantissa) <= len(shortest)
        plain = 1e-3 <= abs(x) < 1e7
        assert ("E" not in text) == plain
        assert "." in text
    assert not math.isnan(float(text))
